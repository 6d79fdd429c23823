"""Read and write the control row, which tracks the load watermark, and the run log."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from enum import StrEnum

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aeromart.days import SAFETY_DELAY_HOURS, Days
from aeromart.star.tables import CONTROL, RUN_LOG
from aeromart.star.warehouse import Warehouse

LOAD_NAME = "closed_day_refresh"


class RunStatus(StrEnum):
    INITIALIZING = "INITIALIZING"
    RUNNING = "RUNNING"
    SUCCESS = "SUCCESS"
    SKIPPED = "SKIPPED"
    FAILED = "FAILED"


class NotInitialized(RuntimeError):
    """Raised when the warehouse has no control row and needs an initial load."""


@dataclass(frozen=True)
class ControlState:
    """Refresh settings and the watermark: every day up to and including ``last_loaded_date`` is loaded."""

    as_of: datetime
    closed_until_date: date
    last_loaded_date: date
    initial_load_months: int
    batch_days: int = 1
    safety_delay_hours: int = SAFETY_DELAY_HOURS
    last_status: str = RunStatus.INITIALIZING
    last_message: str = "Waiting for the first load"

    def __post_init__(self) -> None:
        if self.batch_days < 1:
            raise ValueError(f"batch_days must be at least 1, not {self.batch_days}")
        if self.safety_delay_hours < 0:
            raise ValueError(
                f"the safety delay cannot be negative: {self.safety_delay_hours}"
            )


@dataclass(frozen=True)
class RowCounts:
    """The number of rows a run inserted or updated in each fact table."""

    rows_fact_flight: int = 0
    rows_fact_booking_by_flight: int = 0
    rows_fact_daily_airport_traffic: int = 0
    rows_fact_weather: int = 0


@dataclass(frozen=True)
class Run:
    """A run log entry. ``requested`` covers all pending days; ``loaded`` is the subset this run attempted."""

    run_id: int
    requested: Days
    loaded: Days
    status: RunStatus
    message: str
    started_at: datetime
    finished_at: datetime | None = None
    counts: RowCounts = RowCounts()

    def ended(self, status: RunStatus, message: str) -> "Run":
        return replace(self, status=status, message=message, finished_at=_utc_now())


def read_control(warehouse: Warehouse) -> ControlState:
    row = (
        warehouse.read(CONTROL)
        .drop("load_name", "rolling_window_months", "updated_at")
        .first()
    )
    if row is None:
        raise NotInitialized(
            f"{warehouse.folder} has no control row; run an initial load first"
        )
    return ControlState(**row.asDict())


def write_control(warehouse: Warehouse, control: ControlState) -> None:
    values = {
        **asdict(control),
        "load_name": LOAD_NAME,
        "rolling_window_months": control.initial_load_months,
        "updated_at": datetime.now(UTC),
    }
    warehouse.table(CONTROL).replace(CONTROL.single_row(warehouse.spark, values))


def create_run(
    warehouse: Warehouse, requested_days: Days, loaded_days: Days, message: str
) -> Run:
    """Create a run with the next id, starting now, without writing it to the run log."""
    last_id = warehouse.read(RUN_LOG).agg(F.max("run_id")).first()[0] or 0
    return Run(
        last_id + 1, requested_days, loaded_days, RunStatus.RUNNING, message, _utc_now()
    )


def record_run(warehouse: Warehouse, run: Run) -> Run:
    """Upsert the run into the run log. Any other run still RUNNING was killed and is marked FAILED."""
    values = {
        **asdict(run.counts),
        "run_id": run.run_id,
        "load_name": LOAD_NAME,
        "started_at": run.started_at,
        "finished_at": run.finished_at,
        "requested_from_date": run.requested.first,
        "requested_to_date": run.requested.last,
        "loaded_from_date": run.loaded.first if run.loaded else None,
        "loaded_to_date": run.loaded.last if run.loaded else None,
        "status": run.status,
        "message": run.message,
    }
    previous_runs = warehouse.read(RUN_LOG).filter(col("run_id") != run.run_id)
    previous_runs = previous_runs.replace(
        RunStatus.RUNNING.value, RunStatus.FAILED.value, "status"
    )
    run_log = previous_runs.unionByName(RUN_LOG.single_row(warehouse.spark, values))
    warehouse.table(RUN_LOG).replace(run_log)
    return run


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
