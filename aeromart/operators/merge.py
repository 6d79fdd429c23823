"""Key-based deduplication, change detection and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from aeromart.operators.joins import find_hot_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def align_by_key(dfs: Sequence[DataFrame], key: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames that have one row per key and share no non-key columns.

    Equivalent to a chain of full outer joins, but requires only one shuffle.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in key)
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` and then the remaining columns, nulls first.

    Uses an aggregate rather than a window, so partial aggregation removes duplicates before the shuffle.
    """
    first_rows = rows.groupBy(*key).agg(
        F.min(struct(*_ordering_columns(rows, key, order))).alias("winner")
    )
    return first_rows.selectExpr(*key, "winner.*").selectExpr(*rows.columns)


def first_per_key_in_groups(
    rows: DataFrame,
    key: Sequence[str],
    group_columns: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`first_per_key` and partition by ``group_columns``, so grouping by them needs no further shuffle.

    ``group_columns`` must be a subset of the key. One shuffle normally covers both steps. If a group is too large
    for one task, the rows are deduplicated before repartitioning.
    """
    if find_hot_keys(
        rows.select(xxhash64(*group_columns).alias("group_hash")), "group_hash"
    ):
        return first_per_key(rows, key, order).repartition(*group_columns)
    return first_per_key(rows.repartition(*group_columns), key, order)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order`` and then the remaining columns."""
    last_rows = rows.groupBy(*key).agg(
        F.max(struct(*_ordering_columns(rows, key, order))).alias("winner")
    )
    return last_rows.selectExpr(*key, "winner.*").selectExpr(*rows.columns)


def _ordering_columns(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [
        *order,
        *(name for name in rows.columns if name not in key and name not in order),
    ]


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return rows.join(other.select(*key), list(key), "left_anti").selectExpr(
        *rows.columns
    )


def replace_by_key(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``stored`` with ``rows`` upserted by key."""
    return anti_join(stored, rows, key).unionByName(rows.select(*stored.columns))


def get_changed_keys(
    stored: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of new or changed ``rows``. Shuffles a row hash instead of the values."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in stored.columns for expr in (col(name), col(name).isNull())
    ]
    key_and_hash = [*key, xxhash64(*hash_inputs).alias("fingerprint")]
    return anti_join(
        rows.select(*key_and_hash), stored.select(*key_and_hash), [*key, "fingerprint"]
    ).select(*key)


def get_changed_rows(
    stored: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows an upsert must write, each with an ``outcome`` of inserted or updated.

    When a key matches, only ``update_columns`` (default: all) take the new values, including nulls. Values are
    compared exactly, and unchanged rows are omitted.
    """
    value_columns = [name for name in stored.columns if name not in key]
    overwrite_columns = list(update_columns or value_columns)
    existing = stored.select(*key, struct(*value_columns).alias("before"))
    is_new = col("before").isNull()
    is_changed = struct(*overwrite_columns) != struct(
        *(f"before.{name}" for name in overwrite_columns)
    )
    preserved_columns = {
        name: when(is_new, col(name)).otherwise(col("before")[name])
        for name in value_columns
        if name not in overwrite_columns
    }
    return (
        rows.join(existing, list(key), "left")
        .filter(is_new | is_changed)
        .withColumns(preserved_columns)
        .select(
            *stored.columns,
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )
