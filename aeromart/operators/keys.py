"""Surrogate key generation and foreign key validation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from aeromart.operators.joins import salted_join

KEY_BUCKETS = 4096


def with_surrogate_key(
    rows: DataFrame, natural_key: Sequence[str], key_column: str, above: int = 0
) -> DataFrame:
    """Assign surrogate keys greater than ``above``, the highest key in use, to rows with distinct natural keys.

    Rows are hashed into buckets with interleaved key sequences, which avoids a global sort. Unlike hashes of
    the natural key, these keys cannot collide; unlike row ids, they are deterministic across task retries.
    """
    bucket = pmod(xxhash64(*natural_key), lit(KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("long")
    )
    return rows.withColumn(
        key_column, (row_number - 1) * KEY_BUCKETS + bucket + above + 1
    )


class ForeignKey(NamedTuple):
    """A foreign key column, a single-column DataFrame of distinct parent keys, and the violation flag's name."""

    column: str
    parent_keys: DataFrame
    flag: str


def flag_missing_parents(
    rows: DataFrame, foreign_keys: Sequence[ForeignKey], row_id: str | None = None
) -> DataFrame:
    """Add a flag column per foreign key that is true where the parent does not exist.

    If a foreign key may be skewed, whether or not its parent exists, pass a ``row_id`` column to salt the join.
    """
    flagged = rows
    for column, parent_keys, flag in foreign_keys:
        parents = parent_keys.toDF(column).withColumn(flag, lit(False))
        if row_id:
            flagged = salted_join(flagged, parents, column, row_id, "left")
        else:
            flagged = flagged.join(parents, column, "left")
        flagged = flagged.withColumn(flag, col(flag).isNull())
    return flagged.select(*rows.columns, *(key.flag for key in foreign_keys))


def has_missing_parent(foreign_keys: Sequence[ForeignKey]) -> Column:
    """Return a predicate matching rows from :func:`flag_missing_parents` with at least one missing parent."""
    return reduce(or_, (col(key.flag) for key in foreign_keys))


def split_orphans(
    rows: DataFrame, foreign_keys: Sequence[ForeignKey], row_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into valid rows and orphans. Orphans include a violation flag per foreign key."""
    flagged = flag_missing_parents(rows, foreign_keys, row_id)
    is_orphan = has_missing_parent(foreign_keys)
    return flagged.filter(~is_orphan).select(*rows.columns), flagged.filter(is_orphan)
