import re
from hashlib import sha256

from pyspark.sql import DataFrameWriter

from aeromart.llm.exact_dedup import exact_duplicates
from tests.llm.corpora import documents, make_edge_case_rows, make_dirty_df
from tests.support import get_executed_plan, collect_sorted_rows


def brute_force_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_handles_edge_case_and_duplicate_rows_without_python_udfs(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or write_parquet(writer, path),
    )
    result = exact_duplicates(make_dirty_df(spark, make_edge_case_rows()))
    assert collect_sorted_rows(result) == brute_force_exact_dedup(make_edge_case_rows())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(result)]),
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, no_broadcast):
    rows = [
        (n, f"text {n % 700}" if n % 3 else "a third of all rows") for n in range(3000)
    ]
    assert collect_sorted_rows(
        exact_duplicates(documents(spark, rows), hash_bytes=1)
    ) == brute_force_exact_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
