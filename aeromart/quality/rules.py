"""Audits of the rules declared in the table schemas, which file storage does not enforce.

The rule types are ``required``, ``length``, ``unsigned``, ``domain``, ``parent`` and ``unique``.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from aeromart.operators.merge import align_by_key, union_all
from aeromart.schema import Field, TableSchema
from aeromart.sources.readers import Source
from aeromart.sources.tables import OPERATIONAL_TABLES, WEATHER
from aeromart.star.tables import STAR_TABLES, WAREHOUSE_TABLES
from aeromart.star.warehouse import Warehouse

TableReader = Callable[[TableSchema], DataFrame]


def audit_source(source: Source) -> DataFrame:
    """Count source rows that would violate each warehouse rule. The source enforces ID and null constraints."""
    results = [_check_duplicate_keys(source.read, WEATHER)]
    for table in OPERATIONAL_TABLES:
        results += [
            *_check_column_values(source.read, table, ["length", "unsigned"]),
            *_check_foreign_keys(source.read, table),
        ]
    return union_all(results)


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Count the rows violating each declared rule across all twelve warehouse tables."""
    read_table = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}.get
    results = []
    for table in WAREHOUSE_TABLES:
        results += _check_column_values(
            read_table, table, ["required", "length", "unsigned", "domain"]
        )
        results += [
            *_check_foreign_keys(read_table, table),
            _check_duplicate_keys(read_table, table),
        ]
    return union_all(results)


def constraint_summary(warehouse: Warehouse) -> DataFrame:
    """Count the rows with at least one violation, per rule type, in each dimension and fact table."""
    read_table = {table: warehouse.read(table) for table in STAR_TABLES}.get
    metric_names = {
        "required": "null_rows",
        "unsigned": "negative_capacity",
        "length": "overlong_rows",
    }
    matched_count = coalesce(F.sum("count"), lit(0)).alias("with_parents")
    results = []
    for table in STAR_TABLES:
        table_name = lit(table.name).alias("table_name")
        violation_counts = [
            count_if(
                reduce(
                    or_, _violation_conditions(table, rule_type).values(), lit(False)
                )
            ).alias(name)
            for rule_type, name in metric_names.items()
        ]
        results.append(read_table(table).agg(table_name, *violation_counts))
        results.append(
            _check_duplicate_keys(read_table, table).select(
                table_name, "rows_checked", "violations"
            )
        )
        if _foreign_keys(table):
            results.append(
                _check_referential_integrity(read_table, table).agg(
                    table_name, matched_count
                )
            )
    return align_by_key(results, ["table_name"]).select(
        "table_name",
        "rows_checked",
        col("violations").alias("duplicate_keys"),
        coalesce(col("rows_checked") - col("with_parents"), lit(0)).alias(
            "orphan_rows"
        ),
        *metric_names.values(),
    )


def _violation_conditions(table: TableSchema, rule_type: str) -> dict[str, Column]:
    """Map each column with a rule of this type to a predicate that is true for violating rows."""
    conditions = {}
    for field in table.fields:
        value = col(field.name)
        if rule_type == "required" and not field.nullable:
            conditions[field.name] = value.isNull()
        elif rule_type == "length" and field.max_length:
            conditions[field.name] = length(value) > field.max_length
        elif rule_type == "unsigned" and field.unsigned:
            conditions[field.name] = value < 0
        elif rule_type == "domain" and field.allowed:
            conditions[field.name] = ~value.isin(*field.allowed)
    return conditions


def _audit_result_columns(
    rule_type: str, subject: str, rows_checked: Column, violations: Column
) -> list[Column]:
    return [
        lit(rule_type).alias("kind"),
        lit(subject).alias("subject"),
        coalesce(rows_checked, lit(0)).alias("rows_checked"),
        coalesce(violations, lit(0)).alias("violations"),
    ]


def _check_column_values(
    read_table: TableReader, table: TableSchema, rule_types: Sequence[str]
) -> Iterator[DataFrame]:
    """Check all column-level rules of the given types in a single scan."""
    result_structs = [
        struct(
            *_audit_result_columns(
                rule_type, f"{table.name}.{column}", count("*"), count_if(condition)
            )
        )
        for rule_type in rule_types
        for column, condition in _violation_conditions(table, rule_type).items()
    ]
    if result_structs:
        yield read_table(table).agg(array(*result_structs).alias("findings")).select(
            inline("findings")
        )


def _check_foreign_keys(
    read_table: TableReader, table: TableSchema
) -> Iterator[DataFrame]:
    """Count orphan rows per foreign key, pre-aggregating by key so that a hot key is looked up only once."""
    for field in _foreign_keys(table):
        parent_keys = (
            _read_parent_keys(read_table, field)
            .distinct()
            .withColumn("found", lit(True))
        )
        counts = (
            read_table(table)
            .groupBy(field.name)
            .count()
            .join(parent_keys, field.name, "left")
        )
        orphan_count = F.sum(when(col("found").isNull(), col("count")))
        yield counts.agg(
            *_audit_result_columns(
                "parent", f"{table.name}.{field.name}", F.sum("count"), orphan_count
            )
        )


def _check_duplicate_keys(read_table: TableReader, table: TableSchema) -> DataFrame:
    """Count duplicates (rows beyond the first) by natural key and by surrogate key, and report the larger count."""
    keys = [table.key, (table.surrogate_key,)] if table.surrogate_key else [table.key]
    distinct_count = array_min(array(*(count_distinct(struct(*key)) for key in keys)))
    return read_table(table).agg(
        *_audit_result_columns(
            "unique", table.name, count("*"), count("*") - distinct_count
        )
    )


def _check_referential_integrity(
    read_table: TableReader, table: TableSchema
) -> DataFrame:
    """Count rows per foreign key combination whose parents all exist, pre-aggregating to avoid join skew."""
    counts = (
        read_table(table)
        .groupBy(*(field.name for field in _foreign_keys(table)))
        .count()
    )
    for field in _foreign_keys(table):
        counts = counts.join(
            _read_parent_keys(read_table, field), field.name, "left_semi"
        )
    return counts


def _foreign_keys(table: TableSchema) -> list[Field]:
    return [field for field in table.fields if field.parent]


def _read_parent_keys(read_table: TableReader, field: Field) -> DataFrame:
    return read_table(field.parent).select(
        col(field.parent.primary_key).alias(field.name)
    )
