import numpy as np
import pytest
from pyspark.sql.functions import col

from aeromart.llm.host_rules import apply_host_rules, host_failure_rates
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    make_dirty_df,
)
from tests.support import collect_sorted_rows


def test_rejects_all_pages_of_high_failure_host_unless_sample_is_small(
    spark, no_broadcast
):
    host_counts = {f"fine{n}": (n % 7, 30) for n in range(40)} | {
        "spam": (54, 60),
        "small": (2, 3),
        None: (9, 10),
    }
    pages = [
        (host, page < n_failed)
        for host, (n_failed, n_pages) in host_counts.items()
        for page in range(n_pages)
    ]
    rows = [
        (n, "too short" if failed else generate_text(n, 40), None, host)
        for n, (host, failed) in enumerate(pages)
    ]
    result = apply_host_rules(documents(spark, rows), col("source")).collect()
    assert {row.host for row in result if row.host_rejected} == {"spam"}
    assert [row.kept for row in sorted(result)] == [
        not failed and host != "spam" for host, failed in pages
    ]


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    failures = rng.binomial(40, rng.beta(2, 8, 3000)).tolist()
    hosts = spark.createDataFrame(list(enumerate(failures)), "host int, failures int")
    pages = hosts.selectExpr("*", "explode(sequence(1, 40)) AS page")
    pages = pages.selectExpr("host", "page <= failures AS any_failed")
    rates = [rate for _, rate in collect_sorted_rows(host_failure_rates(pages))]
    assert rates == pytest.approx(
        [(count + 2) / (40 + 10) for count in failures], abs=0.01
    )


def test_preserves_edge_case_and_duplicate_rows(spark):
    result = apply_host_rules(
        make_dirty_df(spark, make_edge_case_rows()), col("source")
    )
    assert result.count() == len(make_edge_case_rows()) + 5
    metrics = {
        doc_id: tuple(row)[2:8]
        for doc_id, row in collect_by_id(result.distinct()).items()
    }
    assert metrics[-(2**63)] == (0, 0, 0, 0, 0, True) and metrics[None] == (
        2,
        12,
        0,
        0,
        0,
        True,
    )
    assert metrics[5] == (9, 27, 4, 1, 0, True) and metrics[6] == (
        80,
        400,
        0,
        0,
        80,
        True,
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, []), col("source")).isEmpty()
