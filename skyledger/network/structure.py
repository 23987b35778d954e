"""Graph metrics for each year's route network. Flights are first aggregated to one row per edge."""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from skyledger.functions.expressions import named
from skyledger.functions.punctuality import FLOWN
from skyledger.operators.graphs import connected_components, page_rank, shortest_paths
from skyledger.plans.flights import load_flights
from skyledger.queries import query

# Only well-formed codes are included, which also bounds a network at 26**3 airports.
_AIRPORT_CODE_PATTERN = r"r'^[A-Z]{3}\z'"


def group_by_edge(flights: DataFrame, *graph_key: str) -> GroupedData:
    """Group flown, dated flights by ``graph_key``, ``src`` and ``dst``, excluding self-loops."""
    return (
        flights.selectExpr("*", "trim(origin_code) AS src", "trim(dest_code) AS dst")
        .filter(f"{FLOWN} AND flight_date IS NOT NULL AND src <> dst")
        .filter(
            f"src RLIKE {_AIRPORT_CODE_PATTERN} AND dst RLIKE {_AIRPORT_CODE_PATTERN}"
        )
        .groupBy(*graph_key, "src", "dst")
    )


def rank_airports(flights: DataFrame) -> DataFrame:
    """Compute each airport's departure count and traffic-weighted PageRank, per year."""
    edges = group_by_edge(flights, "flight_year").agg(*named(weight="count(*)"))
    return page_rank(edges, ["flight_year"]).selectExpr(
        "flight_year", "node AS airport_code", "out_weight AS departures", "score"
    )


def find_network_components(flights: DataFrame) -> DataFrame:
    """Find each airport's connected component and its size, per year and airline."""
    graph_key = ["flight_year", "airline_code"]
    edges = (
        group_by_edge(flights.filter("airline_code IS NOT NULL"), *graph_key)
        .count()
        .drop("count")
    )
    return connected_components(edges, graph_key).selectExpr(
        *graph_key,
        "node AS airport_code",
        "component",
        "count(*) OVER (PARTITION BY flight_year, airline_code, component) AS component_size",
    )


def find_shortest_itineraries(flights: DataFrame) -> DataFrame:
    """Find the minimum legs and scheduled time from each airport to every reachable airport."""
    edges = group_by_edge(flights.filter("crs_elapsed_time > 0"), "flight_year").agg(
        *named(length="avg(crs_elapsed_time)")
    )
    return shortest_paths(edges, ["flight_year"]).selectExpr(
        "flight_year",
        "src AS from_code",
        "dst AS to_code",
        "hops AS fewest_legs",
        "length AS least_minutes",
    )


@query
def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's yearly PageRank. Traffic from central airports carries more weight."""
    return rank_airports(load_flights(spark, data_dir, "is_cancelled"))


@query
def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's yearly route network.

    Returns one row per year, airline and airport. More than one component means the airline
    operated disconnected subnetworks.
    """
    return find_network_components(load_flights(spark, data_dir, "is_cancelled"))


@query
def shortest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths in each year's network, by legs and by scheduled time.

    Returns one row per year and ordered pair of airports connected by a path.
    """
    return find_shortest_itineraries(
        load_flights(spark, data_dir, "is_cancelled", "crs_elapsed_time")
    )
