"""Min/max statistics that let loads prune flight fact partitions by flight id or arrival date."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from aeromart.days import Days, key_of
from aeromart.star.tables import FACT_FLIGHT
from aeromart.star.warehouse import Warehouse
from aeromart.storage.journal import Journal

RANGE_STATS_COLUMNS = ("flight_id", "arrival_date_key")


def find_overlapping_days(
    warehouse: Warehouse, column: str, min_value: int, max_value: int
) -> Days:
    """Return the stored departure dates whose min/max range for ``column`` overlaps the given inclusive range."""
    table = warehouse.table(FACT_FLIGHT)
    return Days.of(
        table.partition_of(folder)
        for folder, stats in _get_folder_range_stats(warehouse).items()
        if stats[column][0] <= max_value and min_value <= stats[column][1]
    )


def _get_folder_range_stats(warehouse: Warehouse) -> dict[str, dict[str, list[int]]]:
    """Return min/max statistics per flight fact folder. Folders are immutable, so their statistics are cached."""
    table = warehouse.table(FACT_FLIGHT)
    journal = Journal(warehouse.spark, f"{table.path}/_ranges")
    cached = journal.read().get("folders", {})
    stats = {
        folder: cached.get(folder)
        for folder in (path.removeprefix(f"{table.path}/") for path in table.folders())
    }
    if uncached := {
        folder: table.partition_of(folder) for folder in stats if not stats[folder]
    }:
        min_max = struct(
            *(
                array(F.min(name), F.max(name)).alias(name)
                for name in RANGE_STATS_COLUMNS
            )
        )
        stats_by_day = dict(
            table.read(set(uncached.values()))
            .groupBy(FACT_FLIGHT.day_column)
            .agg(min_max)
            .collect()
        )
        stats |= {
            folder: stats_by_day[key_of(day)].asDict()
            for folder, day in uncached.items()
        }
        journal.update(folders=stats)
    return stats
