"""Command-line interface: ``python -m aeromart <command> --help``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aeromart.catalog import SOURCE_WAREHOUSE_REPORTS, SOURCE_CHECKS, WAREHOUSE_REPORTS
from aeromart.days import SAFETY_DELAY_HOURS, Days
from aeromart.plans import refresh, repair, restate
from aeromart.plans.control import NotInitialized, Run
from aeromart.quality.quarantine import Quarantine
from aeromart.quality.validation import validate_load
from aeromart.reports import views
from aeromart.reports.export import export_flight_performance
from aeromart.session import build_session
from aeromart.sources.database import DatabaseSource, extract_snapshot
from aeromart.sources.dump import DumpImport
from aeromart.sources.landing import LandingZone, land_events, land_master_data
from aeromart.sources.readers import (
    CatalogSource,
    FileSource,
    SchemaMismatchError,
    Source,
)
from aeromart.sources.tables import DUMP_LINE, FLIGHT, OPERATIONAL_TABLES
from aeromart.star.tables import WAREHOUSE_TABLES, WORKING_TABLES
from aeromart.star.warehouse import Warehouse
from aeromart.streaming.warehouse import refresh_from_stream

FILE_FORMATS = ("parquet", "orc", "csv", "json")

_OPTIONS = {
    "--conf": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    ),
    "--source": dict(help="the source's folder, catalog database or JDBC URL"),
    "--source-kind": dict(
        choices=(*FILE_FORMATS, "landed", "catalog", "jdbc"), default="parquet"
    ),
    "--source-options": dict(
        type=Path, help="a JSON file of reader options, such as JDBC credentials"
    ),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--publish-to": dict(
        metavar="DATABASE",
        help="from now on, publish tables and views in this catalog database",
    ),
    "--database": dict(
        default="default", help="the catalog database in which the export gets its name"
    ),
    "--to": dict(required=True, metavar="FOLDER", help="where to write"),
    "--months": dict(type=int, default=refresh.INITIAL_MONTHS),
    "--batch-days": dict(
        type=int, default=1, help="the most days that one refresh loads"
    ),
    "--delay-hours": dict(
        type=int,
        default=SAFETY_DELAY_HOURS,
        help="hours from midnight until a day closes",
    ),
    "--as-of": dict(
        type=datetime.fromisoformat, help="the clock (default: now, in UTC)"
    ),
    "--since": dict(
        type=datetime.fromisoformat,
        default=datetime.min,
        help="ignore earlier corrections",
    ),
    "--first": dict(type=date.fromisoformat, help="the first business day"),
    "--last": dict(
        type=date.fromisoformat, help="the last business day (default: the first)"
    ),
    "--state": dict(
        required=True, metavar="FOLDER", help="where the stream keeps its progress"
    ),
    "--output": dict(
        metavar="FOLDER",
        help="write the result to this new Parquet folder instead of showing it",
    ),
    "--rows": dict(type=int, default=40, help="how many rows to show"),
    "name": dict(
        choices=sorted(WAREHOUSE_REPORTS | SOURCE_WAREHOUSE_REPORTS),
        metavar="NAME",
        help="one of %(choices)s",
    ),
    "check": dict(choices=sorted(SOURCE_CHECKS)),
    "statement": dict(help="a Spark SQL query"),
    "database": dict(help="the catalog database for the tables and views"),
}
_SOURCE_OPTIONS = ("--source", "--source-kind", "--source-options")
_LOAD_OPTIONS = (*_SOURCE_OPTIONS, "--warehouse", "--publish-to")
_REFRESH_OPTIONS = ("--batch-days", "--delay-hours")
_DATE_RANGE_OPTIONS = ("--first", "--last")


class CommandContext:
    """Holds a command's parsed arguments and builds the source, warehouse and dates from them."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark = spark
        self.arguments = arguments

    def source(self, *allowed_kinds: str) -> Source:
        location = self.arguments.source
        kind = self.arguments.source_kind
        options_file = self.arguments.source_options
        if location is None:
            raise SystemExit("this command needs --source")
        if allowed_kinds and kind not in allowed_kinds:
            raise SystemExit(
                f"this command needs --source-kind {' or '.join(allowed_kinds)}"
            )
        options = json.loads(options_file.read_text()) if options_file else {}
        if kind == "landed":
            return LandingZone(self.spark, location)
        if kind == "catalog":
            return CatalogSource(self.spark, location)
        if kind == "jdbc":
            return DatabaseSource(self.spark, location, options)
        return FileSource(self.spark, location, kind, options)

    def warehouse(self) -> Warehouse:
        """Return the target warehouse for a load, enabling auto-publish if requested."""
        warehouse = Warehouse(self.spark, self.arguments.warehouse)
        if self.arguments.publish_to:
            for kind in ("tables", "views"):
                views.enable_auto_publish(warehouse, kind, self.arguments.publish_to)
        return warehouse

    def loaded_warehouse(self) -> Warehouse:
        """Return an existing warehouse or exit, so a mistyped path is not read as an empty warehouse."""
        warehouse = Warehouse(self.spark, self.arguments.warehouse)
        if not warehouse.exists():
            raise SystemExit(f"there is no warehouse in {warehouse.folder}")
        return warehouse

    def clock(self) -> datetime:
        return self.arguments.as_of or datetime.now(UTC).replace(tzinfo=None)

    def days(self, required: bool = False) -> Days | None:
        first = self.arguments.first
        last = self.arguments.last
        if first is None and (required or last):
            raise SystemExit("this command needs --first")
        return Days(first, last or first) if first else None


Command = Callable[[CommandContext], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(run: Command) -> Command:
        _COMMANDS[name] = run, options
        return run

    return decorator


@_register_command("init", *_LOAD_OPTIONS, "--months", *_REFRESH_OPTIONS)
def _init(call: CommandContext) -> None:
    """Reset the warehouse and run the initial load of the first months."""
    load_args = (
        call.arguments.months,
        call.arguments.batch_days,
        call.arguments.delay_hours,
    )
    _print_run(refresh.initial_load(call.source(), call.warehouse(), *load_args))


@_register_command("rebuild", *_LOAD_OPTIONS, *_REFRESH_OPTIONS)
def _rebuild(call: CommandContext) -> None:
    """Reset the warehouse and reload the full source history."""
    load_args = call.arguments.batch_days, call.arguments.delay_hours
    _print_run(refresh.full_rebuild(call.source(), call.warehouse(), *load_args))


@_register_command("refresh", *_LOAD_OPTIONS, "--as-of")
def _refresh(call: CommandContext) -> None:
    """Load the next batch of closed business days."""
    _print_run(refresh.refresh(call.source(), call.warehouse(), call.clock()))


@_register_command("catch-up", *_LOAD_OPTIONS, "--as-of")
def _catch_up(call: CommandContext) -> None:
    """Refresh until all closed business days are loaded."""
    refresh.catch_up(call.source(), call.warehouse(), call.clock(), _print_run)


@_register_command("backfill", *_LOAD_OPTIONS, *_DATE_RANGE_OPTIONS)
def _backfill(call: CommandContext) -> None:
    """Load or reprocess a date range without advancing the watermark."""
    _print_run(
        refresh.backfill(call.source(), call.warehouse(), call.days(required=True))
    )


@_register_command("repair", *_LOAD_OPTIONS)
def _repair(call: CommandContext) -> None:
    """Reprocess loaded days that have late-arriving flights or weather readings."""
    if run := repair.repair_late_rows(call.source(), call.warehouse()):
        _print_run(run)
    else:
        print("every loaded day is complete")


@_register_command("correct", *_LOAD_OPTIONS, "--since")
def _correct(call: CommandContext) -> None:
    """Reprocess loaded days affected by booking corrections."""
    if run := repair.replay_corrected_days(
        call.source(), call.warehouse(), call.arguments.since
    ):
        _print_run(run)
    else:
        print("no correction affects a loaded day")


@_register_command("restate", *_LOAD_OPTIONS)
def _restate(call: CommandContext) -> None:
    """Apply flight revisions to the flight, booking and traffic fact tables."""
    if run := restate.restate_flights(call.source(), call.warehouse()):
        _print_run(run)
    else:
        print("no revision changes a loaded day")


@_register_command("stream", *_LOAD_OPTIONS, "--state")
def _stream(call: CommandContext) -> None:
    """Ingest new flight files and load the business days that close as a result."""
    source = call.source(*FILE_FORMATS)
    for run in refresh_from_stream(
        source.stream(FLIGHT), source, call.warehouse(), call.arguments.state
    ):
        _print_run(run)


@_register_command("validate", *_SOURCE_OPTIONS, "--warehouse")
def _validate(call: CommandContext) -> None:
    """Validate the warehouse against the source; exit with status 1 if flights are missing."""
    warehouse = call.loaded_warehouse()
    result = validate_load(warehouse.amend(call.source()), warehouse).first()
    for name, value in result.asDict().items():
        print(f"{name}: {value}")
    if not result.passed:
        raise SystemExit(1)


@_register_command(
    "report", "name", "--warehouse", *_SOURCE_OPTIONS, "--output", "--rows"
)
def _report(call: CommandContext) -> None:
    """Run a report or check against the warehouse."""
    name = call.arguments.name
    warehouse = call.loaded_warehouse()
    if name in WAREHOUSE_REPORTS:
        result_df = WAREHOUSE_REPORTS[name](warehouse)
    else:
        result_df = SOURCE_WAREHOUSE_REPORTS[name](
            warehouse.amend(call.source()), warehouse
        )
    _write_or_show(result_df, call.arguments)


@_register_command("inspect", "check", *_SOURCE_OPTIONS, "--output", "--rows")
def _inspect(call: CommandContext) -> None:
    """Run a data quality check on the source before loading."""
    _write_or_show(SOURCE_CHECKS[call.arguments.check](call.source()), call.arguments)


@_register_command(
    "sql", "statement", "--warehouse", *_SOURCE_OPTIONS, "--output", "--rows"
)
def _sql(call: CommandContext) -> None:
    """Run Spark SQL against the warehouse tables, dashboard views and, if given, the source tables."""
    warehouse = call.loaded_warehouse()
    views.name_tables(warehouse)
    views.name_views(warehouse)
    if call.arguments.source:
        for table in OPERATIONAL_TABLES:
            call.source().read(table).createOrReplaceTempView(table.name)
    _write_or_show(call.spark.sql(call.arguments.statement), call.arguments)


@_register_command("publish", "database", "--warehouse")
def _publish(call: CommandContext) -> None:
    """Publish the tables and dashboard views to a catalog database, now and after each subsequent load."""
    views.publish_tables(call.loaded_warehouse(), call.arguments.database)
    views.publish_views(call.loaded_warehouse(), call.arguments.database)


@_register_command("unpublish", "database", "--warehouse")
def _unpublish(call: CommandContext) -> None:
    """Disable auto-publishing of tables and views to a catalog database."""
    views.disable_auto_publish(call.loaded_warehouse(), call.arguments.database)


@_register_command("export", "--warehouse", "--to", "--database")
def _export(call: CommandContext) -> None:
    """Export one wide row per flight under the name flight_performance, and print the folder that holds them."""
    print(
        *export_flight_performance(
            call.loaded_warehouse(), call.arguments.to, call.arguments.database
        ).folders()
    )


@_register_command("unused", "--warehouse")
def _list_unused(call: CommandContext) -> None:
    """List folders superseded by later writes. They are safe to delete once no job or reader is running."""
    warehouse = call.loaded_warehouse()
    for schema in WAREHOUSE_TABLES + WORKING_TABLES:
        for folder in warehouse.table(schema).unused_folders():
            print(folder)


@_register_command("quarantine", *_SOURCE_OPTIONS, "--to")
def _quarantine(call: CommandContext) -> None:
    """Quarantine the flights and bookings that a load would drop."""
    quarantine = Quarantine(call.spark, call.arguments.to)
    quarantine.screen_flights(call.source())
    quarantine.screen_bookings(call.source())
    for table in (quarantine.rejected_flights, quarantine.orphan_bookings):
        print(f"{table.schema.name}: {table.read().count()} rows", *table.folders())


@_register_command("land", *_SOURCE_OPTIONS, "--to", *_DATE_RANGE_OPTIONS)
def _land(call: CommandContext) -> None:
    """Copy the source, or a date range of it, to a landing zone partitioned by business day."""
    landing_zone = LandingZone(call.spark, call.arguments.to)
    land_events(call.source(), landing_zone, call.days())
    land_master_data(call.source(), landing_zone)


@_register_command("extract", *_SOURCE_OPTIONS, "--to", *_DATE_RANGE_OPTIONS)
def _extract(call: CommandContext) -> None:
    """Extract a snapshot to a landing zone from a JDBC database with concurrent inserts."""
    extract_snapshot(
        call.source("jdbc"), LandingZone(call.spark, call.arguments.to), call.days()
    )


@_register_command("import-dump", *_SOURCE_OPTIONS, "--to")
def _import_dump(call: CommandContext) -> None:
    """Parse the source's text dump into typed tables and quarantine invalid lines."""
    dump_import = DumpImport(call.spark, call.arguments.to)
    dump_import.run(call.source().read(DUMP_LINE))
    dump_import.report().groupBy("outcome").count().orderBy("outcome").show()


def _print_run(run: Run) -> None:
    counts = ", ".join(f"{name}={count}" for name, count in vars(run.counts).items())
    print(f"run {run.run_id} {run.status}: {run.message} ({counts})")


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="aeromart",
        description="A flight-operations data warehouse on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (run, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    arguments = parser.parse_args(argv)
    spark_conf = {
        name: value
        for name, _, value in (setting.partition("=") for setting in arguments.conf)
    }
    try:
        arguments.run(
            CommandContext(
                SparkSession.getActiveSession() or build_session(spark_conf), arguments
            )
        )
    except (NotInitialized, SchemaMismatchError, FileNotFoundError) as exc:
        raise SystemExit(str(exc)) from exc
