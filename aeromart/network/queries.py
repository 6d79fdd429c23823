"""Standalone entry points that run the network analyses over all source days."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.network import journeys, routes
from aeromart.star.model import DerivedStar


def airport_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each airport's importance as a hub using traffic-weighted PageRank."""
    return routes.airport_importance(DerivedStar.of_files(spark, source_dir))


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the route network, exposing isolated networks and unserved airports."""
    return routes.route_network_components(DerivedStar.of_files(spark, source_dir))


def fewest_legs_from_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum number of legs from each airline's base to every airport reachable on its own routes."""
    return routes.fewest_legs_from_base(DerivedStar.of_files(spark, source_dir))


def earliest_arrival_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest arrival at each airport reachable from the busiest one."""
    return journeys.earliest_arrival_from_hub(DerivedStar.of_files(spark, source_dir))


def onward_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the feasible same-airline onward connections for each flight."""
    return journeys.onward_connections(DerivedStar.of_files(spark, source_dir))
