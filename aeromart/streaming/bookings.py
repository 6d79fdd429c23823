"""Streaming jobs for bookings and booking corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, shiftright

from aeromart.functions.dates import date_from_key
from aeromart.functions.money import MONEY_TYPE, PRICE_TYPE, money_sum
from aeromart.operators.joins import prefilter_by_keys
from aeromart.operators.merge import anti_join, replace_by_key
from aeromart.schema import Field, TableSchema
from aeromart.sources.changes import is_deletion, latest_booking_corrections
from aeromart.sources.tables import BOOKING_CORRECTION
from aeromart.star.facts import average_price, booking_measures, with_sales
from aeromart.star.model import StarSchema
from aeromart.star.tables import BOOKING_MEASURE_FIELDS
from aeromart.storage.scratch import materialize, materialize_with_metrics
from aeromart.storage.table import Table
from aeromart.streaming.inbox import ingest_delivery

# Contiguous id ranges share a bucket, so a delivery for recent bookings touches only a few buckets.
BUCKETS, RUN_BITS = 1024, 16

# Measures for flights that are not loaded yet are held in the null date partition.
BOOKING_ROLLUP = TableSchema(
    "booking_rollup",
    (
        Field("flight_id", "bigint"),
        Field("departure_date_key", "int", nullable=True),
        *BOOKING_MEASURE_FIELDS,
    ),
    key=("flight_id",),
    day_column="departure_date_key",
)

# The latest correction for each booking, with the booking's original values. Deleted bookings are kept
# as tombstones so that an older, out-of-order correction cannot restore them.
CORRECTED_BOOKING_STATE = BOOKING_CORRECTION.extended(
    Field("original_flight_id", "bigint", nullable=True),
    Field("original_price", PRICE_TYPE, nullable=True),
    Field("bucket", "int"),
    name="corrected_booking_state",
    key=("booking_id",),
    bucket_column="bucket",
)

# ``mentions`` is a reference count: the number of latest corrections and original rows that refer to the flight.
CORRECTED_FLIGHT_TOTALS = TableSchema(
    "corrected_flight_totals",
    (
        Field("flight_id", "bigint"),
        Field("bookings", "bigint"),
        Field("revenue", MONEY_TYPE),
        Field("booking_change", "bigint"),
        Field("revenue_change", MONEY_TYPE),
        Field("mentions", "bigint"),
        Field("bucket", "int"),
    ),
    key=("flight_id",),
    bucket_column="bucket",
)


def update_booking_rollup(
    bookings: DataFrame, star: StarSchema, folder: str
) -> DataFrame:
    """Merge new bookings into the per-flight rollup and return the measures for flights in ``star``.

    All six measures can be updated incrementally, so old bookings are never rescanned. Bookings usually arrive
    before their flight is loaded; their totals stay pending until the first run that finds the flight.
    """
    table = Table(star.spark, folder, BOOKING_ROLLUP)
    inbox = ingest_delivery(
        bookings.select("flight_id", "seat", "price"), folder, table
    )
    new_measures = booking_measures(inbox.pending).withColumn(
        "departure_date_key", lit(None).cast("int")
    )
    pending_measures = materialize(
        _merge_measures(table.read({None}), new_measures).drop("departure_date_key")
    )
    flights = prefilter_by_keys(star.flights(), pending_measures, "flight_id").select(
        "flight_id", "departure_date_key"
    )
    dated_measures, metrics = materialize_with_metrics(
        pending_measures.join(flights, "flight_id", "left"),
        days=collect_set(date_from_key("departure_date_key")),
    )
    if metrics["days"] or inbox.handled < inbox.last_delivery:
        days = set(metrics["days"])
        table.replace(
            _merge_measures(table.read(days), dated_measures),
            days | {None},
            inbox.last_delivery,
        )
    return table.read(table.stored_days() - {None})


def _merge_measures(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy("flight_id", "departure_date_key")
        .agg(
            F.sum("booking_count").alias("booking_count"),
            F.sum("booked_seat_count").alias("booked_seat_count"),
            money_sum("total_revenue").alias("total_revenue"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .withColumn("average_price", average_price())
    )


def apply_booking_corrections(
    corrections: DataFrame, bookings: DataFrame, folder: str
) -> DataFrame:
    """Update the corrected bookings and the totals of their original and current flights, and return the totals.

    ``bookings`` is the uncorrected table. It is never copied or rewritten, and each booking or flight is looked up
    in it only once. Each delivery adds its deltas to the totals and rewrites only the affected buckets.
    """
    state = Table(bookings.sparkSession, folder, CORRECTED_BOOKING_STATE)
    totals = Table(bookings.sparkSession, folder, CORRECTED_FLIGHT_TOTALS)
    inbox = ingest_delivery(corrections, folder, state)
    # Totals are committed first. After a failure between the commits, the state catches up before any new delivery.
    for delivery in (totals.last_delivery(), inbox.last_delivery):
        if state.last_delivery() < delivery:
            before, after = _resolve_corrections(
                inbox.deliveries(state.last_delivery(), delivery), state, bookings
            )
            if totals.last_delivery() < delivery:
                totals.merge(
                    _compute_flight_deltas(before, after, totals, bookings),
                    _apply_deltas,
                    delivery,
                )
            state.merge(after, partial(replace_by_key, key=state.schema.key), delivery)
    return totals.read().filter("mentions > 0").drop("mentions", "bucket")


def _bucket_id(key: str) -> Column:
    return pmod(shiftright(key, RUN_BITS), lit(BUCKETS)).cast("int")


def _lookup_stored_rows(rows: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with a bucket column added, and the rows in ``table`` with matching keys."""
    [key] = table.schema.key
    rows, stats = materialize_with_metrics(
        rows.withColumn("bucket", _bucket_id(key)), buckets=collect_set("bucket")
    )
    return rows, table.read(set(stats["buckets"])).join(rows, key, "left_semi")


def _resolve_corrections(
    corrections: DataFrame, state: Table, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the state of the affected bookings before and after applying ``corrections``."""
    incoming, before = _lookup_stored_rows(
        latest_booking_corrections(corrections), state
    )
    new_ids = anti_join(incoming, before, ["booking_id"]).select("booking_id")
    source_bookings = prefilter_by_keys(bookings, new_ids, "booking_id").join(
        new_ids, "booking_id", "left_semi"
    )
    originals = before.select("booking_id", "original_flight_id", "original_price")
    originals = originals.union(
        source_bookings.select("booking_id", "flight_id", "price")
    )
    candidates = before.unionByName(incoming.join(originals, "booking_id", "left"))
    return before, materialize(latest_booking_corrections(candidates))


def _compute_flight_deltas(
    before: DataFrame, after: DataFrame, totals: Table, bookings: DataFrame
) -> DataFrame:
    """Compute per-flight deltas, adding uncorrected sales as the baseline for flights not yet in ``totals``."""

    def compute_signed_deltas(state: DataFrame, sign: int) -> DataFrame:
        added = state.select(
            "flight_id", lit(sign), sign * (~is_deletion()).cast("int"), "price"
        )
        removed = state.select(
            "original_flight_id", lit(sign), lit(-sign), "original_price"
        )
        return (
            added.union(removed)
            .toDF("flight_id", "mentions", "bookings", "price")
            .dropna(subset=["flight_id"])
        )

    deltas = (
        compute_signed_deltas(after, 1)
        .union(compute_signed_deltas(before, -1))
        .groupBy("flight_id")
    )
    deltas, stored_totals = _lookup_stored_rows(
        deltas.agg(
            F.sum("bookings").alias("booking_change"),
            money_sum(col("bookings") * col("price")).alias("revenue_change"),
            F.sum("mentions").alias("mentions"),
        ),
        totals,
    )
    new_ids = anti_join(deltas, stored_totals, ["flight_id"]).select("flight_id")
    baseline = booking_measures(prefilter_by_keys(bookings, new_ids, "flight_id")).join(
        new_ids, "flight_id", "left_semi"
    )
    sales_exprs = {
        "bookings": expr("bookings + booking_change"),
        "revenue": expr("revenue + revenue_change"),
    }
    return totals.schema.conform(with_sales(deltas, baseline).withColumns(sales_exprs))


def _apply_deltas(stored: DataFrame, differences: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in stored.columns
        if name not in ("flight_id", "bucket")
    ]
    return (
        stored.unionByName(differences).groupBy("flight_id", "bucket").agg(*sum_exprs)
    )
