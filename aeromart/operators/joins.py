"""Join utilities for very large tables with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

# One million 8-byte keys make a hash table of a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

SAMPLE_FRACTION = 0.001
MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 50_000


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, column: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter out rows whose integer ``column`` cannot match ``keys``, without shuffling them.

    The key range is pushed down to the scan. If there are at most ``max_keys`` keys, they are also
    broadcast as an exact filter. Otherwise some unmatched rows remain, so an exact join must follow.
    """
    key_count, min_key, max_key = keys.agg(
        count("*"), F.min(column), F.max(column)
    ).first()
    if key_count == 0:
        return rows.limit(0)
    candidates = rows.filter(col(column).between(min_key, max_key))
    if key_count > max_keys:
        return candidates
    return candidates.join(broadcast(keys.select(column)), column, "left_semi")


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> list:
    """Return the most frequent keys with at least ``min_rows`` rows, as estimated from a sample."""
    counts = rows.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= min_rows * SAMPLE_FRACTION)
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the broadcast threshold, without running a job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def salted_join(
    rows: DataFrame, parents: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting hot keys to spread their rows across all tasks.

    Rows with a hot key are salted by a hash of ``row_id``, and the parent row is replicated once per salt. The
    choice of hot keys affects only partitioning, never the result. Salting is skipped for streams, which
    cannot be sampled in advance, and when ``parents`` is broadcast, since ``rows`` is then not shuffled.
    """
    hot_keys = (
        [] if rows.isStreaming or fits_broadcast(parents) else find_hot_keys(rows, key)
    )
    if not hot_keys:
        return rows.join(parents, key, how)
    is_hot = col(key).isin(hot_keys)
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "salt", when(is_hot, pmod(F.hash(row_id), lit(num_salts))).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_parents = parents.withColumn("salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated_parents, [key, "salt"], how).drop("salt")
