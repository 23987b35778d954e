"""Rate/mix decomposition of year-over-year changes in airline on-time rates."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import all_not_null, named, percentage
from skyledger.functions.punctuality import ON_TIME
from skyledger.plans.flights import load_flights
from skyledger.queries import query

_ROUTE_YEAR_KEY = ["airline_code", "flight_year", "route_origin", "route_dest"]


def explain_rate_changes(flights: DataFrame) -> DataFrame:
    """Decompose each airline's year-over-year on-time rate change by route, in percentage points.

    ``punctuality_points`` is the effect of a change in the route's own rate. ``mix_points`` is the
    effect of traffic shifting between routes above or below the airline's average. Both weight the
    two years equally, so there is no residual. A route flown in only one year has only a mix effect.
    """
    endpoints = "trim(origin_code), trim(dest_code)"
    count_columns = ["total_flights", "on_time", "prev_flights", "prev_on_time"]
    stacked_years = f"""stack(2, flight_year, n, hits, 0L, 0L, flight_year + 1, 0L, 0L, n, hits)
        AS (flight_year, {", ".join(count_columns)})"""
    airline_year_window = "OVER (PARTITION BY airline_code, flight_year)"
    routes = (
        flights.filter(
            all_not_null("flight_date", "airline_code", "origin_code", "dest_code")
        )
        .groupBy(
            *_ROUTE_YEAR_KEY[:2],
            *named(
                route_origin=f"least({endpoints})", route_dest=f"greatest({endpoints})"
            ),
        )
        .agg(*named(n="count(*)", hits=f"count_if({ON_TIME})"))
        .selectExpr("* EXCEPT (flight_year)", stacked_years)
        .groupBy(*_ROUTE_YEAR_KEY)
        .agg(*named(**{name: f"sum({name})" for name in count_columns}))
        .select(
            "*",
            *named(
                **{
                    f"all_{name}": f"sum({name}) {airline_year_window}"
                    for name in count_columns
                }
            ),
        )
        .filter("all_total_flights > 0 AND all_prev_flights > 0")
    )
    rate = percentage("on_time", "total_flights")
    prev_rate = percentage("prev_on_time", "prev_flights")
    share = "total_flights / all_total_flights"
    prev_share = "prev_flights / all_prev_flights"
    mean_rate = f"coalesce(({rate} + {prev_rate}) / 2, {rate}, {prev_rate})"
    airline_rate = (
        "50 * (all_on_time / all_total_flights + all_prev_on_time / all_prev_flights)"
    )
    return routes.selectExpr(
        *_ROUTE_YEAR_KEY,
        "total_flights",
        "prev_flights",
        f"coalesce({rate} - {prev_rate}, 0) * ({share} + {prev_share}) / 2 AS punctuality_points",
        f"({share} - {prev_share}) * ({mean_rate} - {airline_rate}) AS mix_points",
    )


@query
def on_time_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each airline's year-over-year change in on-time rate to its routes.

    The contributions for an airline and year sum to the overall change in its rate.
    """
    return explain_rate_changes(load_flights(spark, data_dir, "delay_bucket"))
