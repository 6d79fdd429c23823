"""Helpers for building source directories and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from aeromart.plain_sql import with_shared_ctes
from aeromart.session import build_session
from aeromart.sources import tables

SOURCE_TABLES = (
    *tables.OPERATIONAL_TABLES,
    tables.AIRPORT_REVISION,
    tables.FLIGHT_REVISION,
    tables.BOOKING_CORRECTION,
    tables.DUMP_LINE,
)

_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def start_session(work_dir):
    """Start a local SparkSession that retries a failed task once. Its time zone observes DST, which must not affect results."""
    java_options = f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Dderby.system.home={work_dir}"
    spark = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": f"{work_dir}/catalog",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def add_file(source_dir, schema, rows):
    """Add one Parquet file to a source table. Dates, timestamps and decimals may be passed as strings."""
    columns = {}
    for position, field in enumerate(schema.fields):
        if field.type.startswith("decimal"):
            arrow_type, parse = (
                pa.decimal128(*map(int, field.type[8:-1].split(","))),
                Decimal,
            )
        else:
            arrow_type, parse = _ARROW_TYPES[field.type]
        values = [
            None if row[position] is None else parse(str(row[position])) for row in rows
        ]
        columns[field.name] = pa.array(values, arrow_type)
    table_dir = Path(source_dir) / f"{schema.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{uuid4().hex}.parquet")


def write_tables(source_dir, rows_by_table):
    """Write every source table to ``source_dir``. Tables missing from ``rows_by_table`` are created empty."""
    for schema in SOURCE_TABLES:
        add_file(source_dir, schema, rows_by_table.get(schema.name, []))
    return str(source_dir)


def run_sql(source_dir, sql):
    """Run SQL in DuckDB over a source directory and return the schema, as (name, Spark type) pairs, and the rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(sql)
        columns = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
        ], result.fetchall()


def sql_rows(source_dir, query):
    return run_sql(source_dir, with_shared_ctes(query))[1]


def sort_rows(rows):
    """Return rows as tuples in a deterministic order, with nulls first and floats used only as tie-breakers."""

    def sort_key(row):
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_key), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_row_strings(df, *columns):
    """Like :func:`collect_sorted_rows`, but format each row as a space-separated string."""
    return [" ".join(map(str, row)) for row in collect_sorted_rows(df, *columns)]


def assert_matches_sql(df, source_dir, sql, ignored_columns=()):
    """Assert that the DataFrame matches the SQL result's columns, exact types and rows, excluding ``ignored_columns``."""
    expected_dtypes, expected = run_sql(source_dir, sql)
    df = df.drop(*ignored_columns)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = df.collect()
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted):
    if type(got) is not type(wanted):
        return False
    return (
        math.isclose(got, wanted, rel_tol=1e-12)
        if isinstance(got, float)
        else got == wanted
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
