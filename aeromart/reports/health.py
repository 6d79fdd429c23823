"""ETL pipeline health reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from aeromart.functions.dates import SECOND, elapsed_units
from aeromart.star.tables import CONTROL, FACTS, RUN_LOG
from aeromart.star.warehouse import Warehouse

_ROW_COUNT_COLUMNS = [f"rows_{fact.name}" for fact in FACTS]


def etl_current_status(warehouse: Warehouse) -> DataFrame:
    """Return the control row and the backlog of closed days (negative if the watermark is ahead of the source)."""
    return warehouse.read(CONTROL).select(
        "load_name",
        "as_of",
        "closed_until_date",
        "last_loaded_date",
        datediff("closed_until_date", "last_loaded_date").alias("closed_days_waiting"),
        "initial_load_months",
        "batch_days",
        "safety_delay_hours",
        "last_status",
        "last_message",
        "updated_at",
    )


def etl_run_history(warehouse: Warehouse) -> DataFrame:
    """Return all runs in order, with duration (null while running), loaded date range and row counts per fact."""
    return (
        warehouse.read(RUN_LOG)
        .select(
            "run_id",
            "started_at",
            "finished_at",
            elapsed_units("started_at", "finished_at", SECOND).alias(
                "duration_seconds"
            ),
            "loaded_from_date",
            "loaded_to_date",
            "status",
            "message",
            *_ROW_COUNT_COLUMNS,
        )
        .orderBy("run_id")
    )


def run_audit(warehouse: Warehouse) -> DataFrame:
    """Return the run history without timings and messages, so that identical loads produce identical output."""
    return etl_run_history(warehouse).select(
        "run_id", "status", "loaded_from_date", "loaded_to_date", *_ROW_COUNT_COLUMNS
    )
