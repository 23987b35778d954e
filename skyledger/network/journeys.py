"""Daily airport reachability, based on actual departure and arrival times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.passengers import MIN_TRANSFER
from skyledger.functions.expressions import all_not_null, named
from skyledger.functions.punctuality import FLOWN
from skyledger.functions.times import (
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    day_start_minute,
)
from skyledger.operators.graphs import propagate_min_labels
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.sources.scratch import materialize


def flown_legs(flights: DataFrame) -> DataFrame:
    """Return flown legs with their actual times, in minutes since the start of the flight date.

    Flights with the same route and departure time are aggregated, since only the earliest arrival
    matters. This bounds the output at one row per route and minute. The ``flights`` column holds
    the original flight count.
    """
    day_start = day_start_minute("flight_date")
    return (
        flights.filter(FLOWN)
        .selectExpr(
            "flight_date",
            "trim(origin_code) AS origin",
            "trim(dest_code) AS airport_code",
            f"{SCHEDULED_DEPARTURE} - {day_start} + dep_delay AS departure_min",
            f"{SCHEDULED_ARRIVAL} - {day_start} + arr_delay AS arrival_min",
        )
        .filter(
            all_not_null(
                "flight_date", "origin", "airport_code", "departure_min", "arrival_min"
            )
        )
        .groupBy("flight_date", "origin", "airport_code", "departure_min")
        .agg(*named(arrival_min="min(arrival_min)", flights="count(*)"))
    )


def compute_earliest_arrivals(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Compute the earliest arrival per day and airport from ``hub`` (default: the busiest origin).

    Each iteration adds one leg, for all days at once, until no arrival improves. Times are local,
    so an arrival time can precede its departure time, which rules out a single time-ordered scan.
    """
    legs = materialize(flown_legs(flights))
    if hub is None:
        origin_counts = legs.groupBy("origin").agg(*named(flights="sum(flights)"))
        busiest = origin_counts.orderBy(F.desc("flights"), "origin").first()
        hub = busiest.origin if busiest else ""
    legs = legs.filter(F.col("airport_code") != hub)
    connecting_legs = legs.filter(F.col("origin") != hub)

    def find_connections(arrivals: DataFrame) -> DataFrame:
        ready_times = arrivals.selectExpr(
            "flight_date",
            "airport_code AS origin",
            f"arrival_min + {MIN_TRANSFER} AS ready_min",
        )
        return connecting_legs.join(ready_times, ["flight_date", "origin"]).filter(
            "departure_min >= ready_min"
        )

    direct_legs = legs.filter(F.col("origin") == hub)
    earliest = propagate_min_labels(
        direct_legs, ["flight_date", "airport_code"], ["arrival_min"], find_connections
    )
    hub_code = F.lit(hub).alias("hub_code")
    return earliest.select("flight_date", hub_code, "airport_code", "arrival_min")


@query
def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival from the busiest hub, per day and airport.

    Only connections that were feasible given the actual delays are used.
    """
    columns = ["crs_dep_min", "crs_arr_min", "is_cancelled", "dep_delay", "arr_delay"]
    return compute_earliest_arrivals(load_flights(spark, data_dir, *columns))
