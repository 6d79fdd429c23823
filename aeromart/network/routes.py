"""Route network topology. Flights are aggregated by route first, so the graph is small relative to the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aeromart.operators.graph import connected_components, shortest_path_costs, pagerank
from aeromart.star.model import StarSchema
from aeromart.star.tables import ROUTE_KEY_COLUMNS
from aeromart.storage.scratch import materialize


def airport_importance(star: StarSchema, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count and excluding self-loops."""
    routes = _build_route_edges(star).filter(col("src") != col("dst"))
    departures = routes.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("departure_flights")
    )
    ranked = (
        pagerank(routes, damping)
        .join(departures, "node", "left")
        .fillna(0, ["departure_flights"])
    )
    return ranked.selectExpr(
        "node AS airport_id", "departure_flights", "score AS importance"
    )


def route_network_components(star: StarSchema) -> DataFrame:
    """Assign each airport to its connected component, identified by the component's smallest airport id."""
    routes = _build_route_edges(star)
    members = connected_components(
        star.airports().selectExpr("airport_id AS node"), routes
    )
    departures = routes.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("flights")
    )
    components = (
        members.join(departures, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            count("*").alias("component_airports"),
            coalesce(F.sum("flights"), lit(0)).alias("component_flights"),
        )
    )
    return (
        members.join(components, "component")
        .drop("component")
        .withColumnRenamed("node", "airport_id")
    )


def fewest_legs_from_base(star: StarSchema) -> DataFrame:
    """Return the minimum number of legs from each airline's base to every airport reachable on its own routes."""
    key = ["airline_id", "airport_id"]
    routes = materialize(
        star.flights()
        .select("airline_id", *ROUTE_KEY_COLUMNS)
        .distinct()
        .toDF(*key, "next_airport_id")
    )
    bases = (
        star.airlines()
        .selectExpr("airline_id", "base_airport_id AS airport_id", "0 AS legs")
        .join(star.airports(), "airport_id", "left_semi")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return frontier.join(routes, key).selectExpr(
            "airline_id", "next_airport_id AS airport_id", "legs + 1 AS legs"
        )

    return shortest_path_costs(bases, expand_frontier, key, "legs")


def _build_route_edges(star: StarSchema) -> DataFrame:
    return materialize(
        star.flights().groupBy(*ROUTE_KEY_COLUMNS).count().toDF("src", "dst", "weight")
    )
