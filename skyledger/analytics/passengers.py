"""Passenger impact of disruptions: missed connections and wait times after cancellations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import all_not_null, named
from skyledger.functions.punctuality import FLOWN
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
)
from skyledger.operators.range_counts import count_in_range
from skyledger.operators.timeline import forward_asof_join
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY

# Layover bounds for a bookable connection and the time needed to change planes, in minutes.
MIN_LAYOVER = 45
MAX_LAYOVER = 180
MIN_TRANSFER = 30


def _build_timetable(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(
            all_not_null("flight_date", "airline_code", "origin_code", "dest_code")
        )
        .selectExpr(
            "*",
            "trim(origin_code) AS origin",
            "trim(dest_code) AS dest",
            f"{SCHEDULED_DEPARTURE} AS departure",
        )
        .filter("departure IS NOT NULL")
    )


def count_connections(flights: DataFrame) -> DataFrame:
    """Count scheduled, cancelled and missed connections per month, airline and hub.

    Connections grow quadratically with hub traffic, so flight pairs are never materialized.
    For each arrival, count the departures in its layover window, excluding those to its origin.
    A connection is missed if the outbound flight actually left before the passenger could board.
    """

    def time_if_flown(time_expr: str) -> str:
        return f"if({FLOWN}, nanvl({time_expr}, NULL), NULL)"

    ready_time = time_if_flown(f"arrival + {MIN_TRANSFER} + arr_delay")
    movement_columns = ["is_probe", "airport_code", "other_end", "time", "level"]
    stacked_movements = f"""stack(2,
        true, dest, origin, arrival + {MIN_LAYOVER}, {ready_time},
        false, origin, dest, departure, {time_if_flown("departure + dep_delay")}
    ) AS ({", ".join(movement_columns)})"""
    hub_key = ["airline_code", "airport_code"]
    # Count each movement in two subgroups: the whole hub (NULL) and its other endpoint.
    subgroups = "array(NULL, other_end)"
    movement_counts = (
        _build_timetable(flights)
        .selectExpr("*", f"{SCHEDULED_ARRIVAL} AS arrival")
        .selectExpr(
            "year_month",
            "airline_code",
            "is_cancelled IS TRUE AS cancelled",
            stacked_movements,
        )
        .filter("time IS NOT NULL")
        .groupBy("year_month", "airline_code", *movement_columns)
        .agg(*named(flights="count(*)", operated="count_if(NOT cancelled)"))
    )
    layover_span = MAX_LAYOVER - MIN_LAYOVER + 1
    sign = "nvl2(subgroup, -1, 1)"
    scheduled = "flights * in_span_flights"
    operated = "operated * in_span_operated"
    return (
        count_in_range(
            movement_counts,
            hub_key,
            layover_span,
            ["flights", "operated"],
            "flights",
            subgroups=subgroups,
        )
        .groupBy("year_month", "airline_code", "airport_code")
        .agg(
            *named(
                connections=f"sum({sign} * {scheduled})",
                cancelled_connections=f"sum({sign} * ({scheduled} - {operated}))",
                missed_connections=f"sum({sign} * flights * below)",
            )
        )
        .filter("connections > 0")
    )


def find_replacement_flights(
    flights: DataFrame, slice_minutes: int = 28 * MINUTES_PER_DAY
) -> DataFrame:
    """Match each cancellation to the airline's next flown leg on the route, with no time limit."""
    matched = forward_asof_join(
        _build_timetable(flights),
        ["airline_code", "origin", "dest"],
        "departure",
        seeks="is_cancelled",
        offers=FLOWN,
        payload=["flight_date", "flight_number"],
        width=slice_minutes,
    )
    return matched.selectExpr(
        *FLIGHT_KEY,
        "next.flight_date AS next_flight_date",
        "next.flight_number AS next_flight_number",
        "next.departure - departure AS wait_min",
    )


@query
def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connection reliability at each airline's hubs.

    Returns scheduled, cancelled and missed connection counts per month, airline and hub.
    """
    columns = ["crs_dep_min", "crs_arr_min", "is_cancelled", "dep_delay", "arr_delay"]
    return count_connections(load_flights(spark, data_dir, *columns))


@query
def next_flight_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait from each cancelled flight to the airline's next flight on the route."""
    return find_replacement_flights(
        load_flights(spark, data_dir, "crs_dep_min", "is_cancelled")
    )
