"""Route analytics by airline and year: delay rankings, competition and schedule padding."""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from skyledger.functions.expressions import all_not_null, named, percentage
from skyledger.functions.punctuality import FLOWN, FLOWN_ARR_DELAY, LATE
from skyledger.functions.routes import route_ends
from skyledger.plans.flights import load_flights
from skyledger.queries import query

_HAS_ROUTE_KEYS = all_not_null(
    "flight_date", "airline_code", "origin_code", "dest_code"
)


def _group_by_airline_route(flights: DataFrame) -> GroupedData:
    endpoints = named(**route_ends("trim(origin_code)", "trim(dest_code)"))
    return flights.filter(_HAS_ROUTE_KEYS).groupBy(
        "flight_year", "airline_code", *endpoints
    )


def rank_routes_by_delay(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per airline and year by total arrival delay of late flights."""
    routes = _group_by_airline_route(flights.filter(LATE)).agg(
        *named(late_flights="count(*)", late_minutes="sum(arr_delay)")
    )
    airline_year_window = "PARTITION BY flight_year, airline_code"
    order_by = "ORDER BY late_minutes DESC, route_origin, route_dest"
    return routes.selectExpr(
        "flight_year",
        "airline_code",
        f"row_number() OVER ({airline_year_window} {order_by}) AS route_rank",
        "route_origin",
        "route_dest",
        "late_flights",
        "late_minutes",
        f"{percentage('late_minutes', f'sum(late_minutes) OVER ({airline_year_window})')} AS share_pct",
    ).filter(f"route_rank <= {top_n}")


def compare_with_competitors(flights: DataFrame) -> DataFrame:
    """Compute each airline's flight share and mean delay per route, and its competitors' mean."""
    airline_routes = _group_by_airline_route(flights).agg(
        *named(
            total_flights="count(*)",
            delay_sum=f"sum({FLOWN_ARR_DELAY})",
            delays=f"count({FLOWN_ARR_DELAY})",
        )
    )
    route_window = "PARTITION BY flight_year, route_origin, route_dest"

    def sum_over_competitors(column: str) -> str:
        # Subtracting from the route total would let an airline's own extreme value corrupt the sum.
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return " + ".join(
            f"coalesce(sum({column}) OVER ({route_window} ORDER BY airline_code {direction} {frame}), 0)"
            for direction in ("ASC", "DESC")
        )

    competitor_mean = f"try_divide({sum_over_competitors('delay_sum')}, {sum_over_competitors('delays')})"
    return airline_routes.selectExpr(
        "flight_year",
        "route_origin",
        "route_dest",
        "airline_code",
        "total_flights",
        f"{percentage('total_flights', f'sum(total_flights) OVER ({route_window})')} AS share_pct",
        f"count(*) OVER ({route_window}) AS route_airlines",
        "try_divide(delay_sum, delays) AS avg_arr_delay_min",
        f"{competitor_mean} AS rivals_avg_arr_delay_min",
    )


def compute_block_times(flights: DataFrame) -> DataFrame:
    """Compare scheduled and actual gate-to-gate times per year, airline and directional route.

    Exact percentiles are computed from a histogram of actual times, so each window partition holds
    one row per distinct duration rather than one per flight.
    """
    route_key = ["flight_year", "airline_code", "from_code", "to_code"]
    histogram = (
        flights.filter(
            f"{_HAS_ROUTE_KEYS} AND {FLOWN} AND crs_elapsed_time > 0 AND actual_elapsed_time > 0"
        )
        .selectExpr("*", "trim(origin_code) AS from_code", "trim(dest_code) AS to_code")
        .groupBy(*route_key, "actual_elapsed_time")
        .agg(
            *named(
                flights="count(*)",
                scheduled="sum(crs_elapsed_time)",
                on_schedule="count_if(actual_elapsed_time <= crs_elapsed_time)",
            )
        )
    )
    route_window = f"PARTITION BY {', '.join(route_key)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(flights) OVER ({route_window} ORDER BY actual_elapsed_time) AS reached",
        f"sum(flights) OVER ({route_window}) AS route_flights",
    )
    return cumulative.groupBy(*route_key).agg(
        *named(
            total_flights="sum(flights)",
            avg_scheduled_min="sum(scheduled) / sum(flights)",
            median_actual_min="min(if(2 * reached >= route_flights, actual_elapsed_time, NULL))",
            p75_actual_min="min(if(4 * reached >= 3 * route_flights, actual_elapsed_time, NULL))",
            within_schedule_flights="sum(on_schedule)",
        )
    )


@query
def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most late-arrival minutes per airline and year."""
    return rank_routes_by_delay(
        load_flights(spark, data_dir, "is_cancelled", "arr_delay")
    )


@query
def route_airline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline with its competitors on the same route.

    Returns one row per year, route and airline.
    """
    return compare_with_competitors(
        load_flights(spark, data_dir, "is_cancelled", "arr_delay")
    )


@query
def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure schedule padding by comparing scheduled and actual block times.

    Returns one row per year, airline and directional route.
    """
    columns = ["is_cancelled", "crs_elapsed_time", "actual_elapsed_time"]
    return compute_block_times(load_flights(spark, data_dir, *columns))
