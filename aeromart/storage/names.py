"""Register tables in the Spark catalog so that clients can query them without knowing the storage layout."""

from pyspark.sql import SparkSession

from aeromart.storage.table import Table


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )


def register_table(table: Table, database: str | None) -> None:
    """Register the table's current snapshot as a view in ``database``, or as a temporary view if that is None.

    No data is copied. Each folder is added as a partition of the external table ``<name>_files``, and the view
    selects the active ones. This makes switching snapshots atomic and preserves partition pruning on date filters.
    """
    spark, schema = table.spark, table.schema
    if database is None:
        table.read().createOrReplaceTempView(schema.name)
        return
    view_name = f"{database}.{schema.name}"
    external_table = f"{database}.{schema.name}_files"
    partition_cols = ", ".join(filter(None, ("write", schema.partition_column)))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.ddl}, write string) USING parquet"
        f" PARTITIONED BY ({partition_cols}) LOCATION {_quote_sql_string(table.path)}"
    )
    existing_partitions = {
        partition
        for (partition,) in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    active_partitions, partition_clauses = ["''"], []
    for folder in table.folders():
        partition = folder.removeprefix(f"{table.path}/")
        values = dict(part.split("=") for part in partition.split("/"))
        active_partitions.append(_quote_sql_string("/".join(values.values())))
        if partition not in existing_partitions:
            partition_spec = ", ".join(
                f"{column} = {_quote_sql_string(value)}"
                for column, value in values.items()
            )
            partition_clauses.append(
                f"PARTITION ({partition_spec}) LOCATION {_quote_sql_string(folder)}"
            )
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(schema.columns)} FROM {external_table}"
        f" WHERE concat_ws('/', {partition_cols}) IN ({', '.join(active_partitions)})"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
