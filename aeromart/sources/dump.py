"""Import a text dump of the source: one tab-delimited record per line, with ``\\N`` for null.

Spark's CSV reader accepts padding and excess digits, and does not report which field failed to parse. Lines
are therefore split and validated with column expressions derived from the declared schemas.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    nullif,
    split,
    struct,
    when,
)

from aeromart.functions.money import PRICE_TYPE
from aeromart.operators.merge import union_all
from aeromart.schema import Field, TableSchema
from aeromart.session import run_concurrently
from aeromart.sources.tables import BOOKING, DUMP_LINE, EVENT_TABLES, FLIGHT, WEATHER
from aeromart.storage.table import Table

NULL_MARKER = "\\N"

QUARANTINED_LINE = DUMP_LINE.extended(
    Field("outcome", "string"),
    Field("bad_column", "string", nullable=True),
    name="quarantined_line",
)

# Required text format for each type. Value validity and range checks are left to the cast.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

# SQL expressions for each table's record ID, business date and amount in the import report.
_REPORT_EXPRESSIONS = {
    FLIGHT: ("flight_id", "departure", "NULL"),
    BOOKING: ("booking_id", "NULL", "price"),
    WEATHER: ("station", "log_date", "temp_c"),
}


class DumpImport:
    """Imports a text dump into three typed tables and a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine = Table(spark, folder, QUARANTINED_LINE)
        self.tables = {
            schema: Table(
                spark,
                folder,
                schema.extended(Field("line_id", "bigint"), key=("line_id",)),
            )
            for schema in EVENT_TABLES
        }

    def run(self, lines: DataFrame) -> None:
        """Write each line to its target table or the quarantine table, skipping lines already imported."""
        unknown_table_lines = lines.filter(
            ~col("source_table").isin([schema.name for schema in EVENT_TABLES])
        )
        rejected = [
            unknown_table_lines.withColumns(
                {"outcome": lit("unknown_table"), "bad_column": lit(None)}
            )
        ]
        write_steps = []
        for schema, table in self.tables.items():
            valid_records, invalid_lines = parse_lines(
                lines.filter(col("source_table") == schema.name), schema
            )
            write_steps.append(partial(table.insert_absent, valid_records))
            rejected.append(invalid_lines)
        run_concurrently(
            self.spark,
            *write_steps,
            partial(self.quarantine.insert_absent, union_all(rejected)),
        )

    def report(self) -> DataFrame:
        """Return each line's import outcome, read from the stored tables."""
        accepted = union_all(
            self.tables[schema]
            .read()
            .selectExpr(
                "line_id",
                f"'{schema.name}' AS source_table",
                "'ok' AS outcome",
                f"{id_expr} AS record_id",
                f"CAST({date_expr} AS date) AS business_date",
                f"CAST({amount_expr} AS {PRICE_TYPE}) AS amount",
            )
            for schema, (id_expr, date_expr, amount_expr) in _REPORT_EXPRESSIONS.items()
        )
        return (
            self.quarantine.read()
            .drop("line_text")
            .unionByName(accepted, allowMissingColumns=True)
        )


def parse_lines(lines: DataFrame, schema: TableSchema) -> tuple[DataFrame, DataFrame]:
    """Split one table's lines into valid typed records and invalid lines with ``outcome`` and ``bad_column``."""
    raw_values = {
        field: get("texts", index) for index, field in enumerate(schema.fields)
    }
    parsed_values = [
        _parse_field(raw_value, field).alias(field.name)
        for field, raw_value in raw_values.items()
    ]
    field_errors = [
        when(
            col(field.name).isNull()
            & ~(lit(field.nullable) & (raw_value == NULL_MARKER)),
            field.name,
        )
        for field, raw_value in raw_values.items()
    ]
    field_count_matches = array_size("texts").eqNullSafe(len(schema.fields))
    # inline blocks predicate pushdown, which would otherwise re-parse each line for every filter condition.
    validated = (
        lines.withColumn("texts", split("line_text", "\t"))
        .select("*", struct(*parsed_values).alias("record"))
        .select(*lines.columns, "texts", inline(array("record")))
        .withColumn("bad_column", when(field_count_matches, coalesce(*field_errors)))
        .withColumn(
            "outcome",
            when(~field_count_matches, "field_count")
            .when(col("bad_column").isNull(), "ok")
            .otherwise("bad_value"),
        )
    )
    is_valid = col("outcome") == "ok"
    valid_records = validated.filter(is_valid).select("line_id", *schema.columns)
    return valid_records, validated.filter(~is_valid).select(*QUARANTINED_LINE.columns)


def _parse_field(raw_value: Column, field: Field) -> Column:
    """Parse ``raw_value`` as the field's type, returning null for the null marker or an invalid value."""
    if field.type == "string":
        return nullif(raw_value, lit(NULL_MARKER))
    return when(
        raw_value.rlike(rf"\A{_get_type_pattern(field.type)}\z"),
        raw_value.try_cast(field.type),
    )


def _get_type_pattern(type_name: str) -> str:
    if type_name.startswith("decimal"):
        scale = type_name.rstrip(")").rpartition(",")[2]
        return rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{scale}}})?"
    return _TYPE_PATTERNS[type_name]
