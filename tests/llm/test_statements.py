"""Check queries that have a SQL equivalent against DuckDB's results."""

import pytest

from aeromart.llm import queries
from aeromart.llm.plain_sql import statement
from tests.llm.corpora import (
    collect_by_id,
    make_edge_case_rows,
    run_duckdb_query,
    write_corpus,
)

RESULT_TYPES = {
    "exact_copies": "bigint bigint bigint boolean string",
    "repeated_passages": "bigint bigint bigint string",
    "rule_verdicts": "bigint bigint bigint bigint bigint bigint boolean boolean string double",
}


@pytest.mark.parametrize("name", RESULT_TYPES)
@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, corpus, name):
    corpus_dir = (
        sample_dir
        if corpus == "sample"
        else write_corpus(tmp_path, make_edge_case_rows())
    )
    result_df = getattr(queries, name)(spark, corpus_dir)
    actual = collect_by_id(result_df)
    expected = run_duckdb_query(corpus_dir, statement(name))
    assert result_df.dtypes == list(
        zip(expected[0], RESULT_TYPES[name].split(), strict=True)
    )
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row["doc_id"]].asDict() == {
            column: pytest.approx(value) if isinstance(value, float) else value
            for column, value in row.items()
        }
