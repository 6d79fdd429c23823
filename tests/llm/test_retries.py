"""Results are unchanged when a task fails mid-partition and its retry reads the rows in a different order."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from aeromart.llm.exact_dedup import exact_duplicates
from aeromart.llm.host_rules import apply_host_rules
from aeromart.llm.kneser_ney import KneserNey
from aeromart.llm.mixing import mix_sources
from aeromart.llm.perplexity import classify_quality
from aeromart.llm.simhash import near_duplicates
from aeromart.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted_rows, settings

OPERATORS = {
    "exact dedup": exact_duplicates,
    "near dedup": near_duplicates,
    "substring dedup": lambda df: remove_repeated_spans(df, 6),
    "host rules": lambda df: apply_host_rules(df, col("source")),
    "mixing": lambda df: mix_sources(df, {"s": 1, "t": 3}, 1.5, 2).documents,
    "quality": lambda df: classify_quality(df, KneserNey.fit(df, 2)),
}


def inject_task_failure(df):
    def fail_once_then_reverse(batches):
        context = TaskContext.get()
        batches = list(batches)
        for batch_index, batch in enumerate(
            batches[::-1] if context.attemptNumber() else batches
        ):
            if (context.partitionId(), context.attemptNumber(), batch_index) == (
                0,
                0,
                3,
            ):
                raise RuntimeError("lost")
            yield batch

    return df.mapInArrow(fail_once_then_reverse, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retry_does_not_change_results(spark, operator):
    rows = [
        (
            n,
            (
                f"{generate_text(n % 7, 200)} {generate_text(n, n % 3)}"
                if n % 10
                else None
            ),
            "aa",
            "st"[n % 2],
        )
        for n in range(80)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs_df = documents(spark, rows).coalesce(2)
        flaky_df = inject_task_failure(docs_df)
        assert flaky_df.collect() != docs_df.collect()
        assert collect_sorted_rows(operator(flaky_df)) == collect_sorted_rows(
            operator(docs_df)
        )
