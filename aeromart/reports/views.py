"""Publish the eight dashboard reports and twelve warehouse tables for SQL and BI clients.

Publish targets are stored in the warehouse metadata, and every later run republishes them, whichever process
starts it. During a run, clients continue to see the previous run's data, never a partially loaded day.

Without ``database``, objects are session-scoped temporary views. With it, they are visible to any catalog client.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from aeromart.reports import dashboard, health
from aeromart.session import run_concurrently
from aeromart.star.tables import WAREHOUSE_TABLES
from aeromart.star.warehouse import Warehouse
from aeromart.storage.names import create_database, register_table

VIEWS = {
    "vw_top20_airport_map_traffic": dashboard.top_airport_map_traffic,
    "vw_top20_revenue_airports_map": dashboard.top_revenue_airports_map,
    "vw_top_countries_by_revenue": dashboard.top_countries_by_revenue,
    "vw_top_airlines_by_revenue": dashboard.top_airlines_by_revenue,
    "vw_monthly_revenue_trend": dashboard.monthly_revenue_trend,
    "vw_price_range_distribution": dashboard.price_range_distribution,
    "vw_etl_current_status": health.etl_current_status,
    "vw_etl_run_history": health.etl_run_history,
}


def publish_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Publish the reports now and after every run. Catalog views read materialized results, not fact tables."""
    name_views(warehouse, database)
    enable_auto_publish(warehouse, "views", database)


def publish_tables(warehouse: Warehouse, database: str | None = None) -> None:
    """Publish the tables now and after every run, without copying data."""
    name_tables(warehouse, database)
    enable_auto_publish(warehouse, "tables", database)


def enable_auto_publish(
    warehouse: Warehouse, object_type: str, database: str | None
) -> None:
    """Configure later runs to publish ``object_type`` (``"views"`` or ``"tables"``) to ``database``."""
    targets = warehouse.notes.read().get("published", [])
    if [object_type, database] not in targets:
        warehouse.notes.update(published=[*targets, [object_type, database]])


def disable_auto_publish(warehouse: Warehouse, database: str | None) -> None:
    """Stop republishing to ``database``, leaving its existing views and tables in place."""
    targets = warehouse.notes.read().get("published", [])
    warehouse.notes.update(
        published=[target for target in targets if target[1] != database]
    )


def republish(warehouse: Warehouse) -> None:
    for object_type, database in warehouse.notes.read().get("published", []):
        {"views": name_views, "tables": name_tables}[object_type](warehouse, database)


def name_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the report views against the current data, without enabling auto-publish."""

    def replace_view(name: str) -> None:
        report_df = VIEWS[name](warehouse)
        if database:
            _replace_catalog_view(
                report_df,
                f"{warehouse.folder}/published/{name}/{uuid4().hex}",
                f"{database}.{name}",
            )
        else:
            report_df.createOrReplaceTempView(name)

    if database:
        create_database(warehouse.spark, database)
    run_concurrently(warehouse.spark, *(partial(replace_view, name) for name in VIEWS))


def name_tables(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the tables against the current data, without enabling auto-publish."""
    if database:
        create_database(warehouse.spark, database)
    for schema in WAREHOUSE_TABLES:
        register_table(warehouse.table(schema), database)


def _replace_catalog_view(rows: DataFrame, path: str, view_name: str) -> None:
    rows.write.parquet(path)
    rows.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path}`"
    )
