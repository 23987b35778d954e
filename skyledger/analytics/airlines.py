"""Airline KPIs, trends, chronically disrupted services and cancellation reasons."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import all_not_null, named, rounded_percentage
from skyledger.functions.punctuality import FLOWN_ARR_DELAY, build_measures
from skyledger.functions.times import to_month_index
from skyledger.operators.timeline import assign_run_ids
from skyledger.plans.flights import load_flights
from skyledger.plans.gold import airline_months
from skyledger.plans.silver import load_silver
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY

# Maps each cancellation code to its reason.
CANCELLATION_CODES = {"A": "carrier", "B": "weather", "C": "airspace", "D": "security"}

# Minimum monthly flights for a service to count as chronically disrupted in that month.
CHRONIC_MIN_FLIGHTS = 10

_SERVICE_KEY = ("airline_code", "flight_number", "origin_code", "dest_code")


def build_punctuality_cube(flights: DataFrame) -> DataFrame:
    """Build a KPI cube over year, airline and origin state, with ``by_*`` grouping flags."""
    dimensions = {
        "by_year": "flight_year",
        "by_airline": "airline_code",
        "by_state": "origin_state",
    }
    # Pre-aggregate the flights because the cube expands each input row into eight.
    partial_aggs = flights.groupBy(*dimensions.values(), "tail_number").agg(
        *build_measures("total_flights", "cancelled_flights", "late_flights"),
        *named(delay_sum=f"sum({FLOWN_ARR_DELAY})", delays=f"count({FLOWN_ARR_DELAY})"),
    )
    measures = {
        "total_flights": "sum(total_flights)",
        "cancelled_flights": "sum(cancelled_flights)",
        "late_flights": "sum(late_flights)",
        "avg_arr_delay_min": "try_divide(sum(delay_sum), sum(delays))",
        "aircraft": "count(DISTINCT nullif(tail_number, ''))",
    }
    grouping_flags = {
        flag: f"grouping({column}) = 0" for flag, column in dimensions.items()
    }
    cube = partial_aggs.cube(*dimensions.values()).agg(
        *named(**grouping_flags, **measures)
    )
    return cube.selectExpr(*dimensions, *dimensions.values(), *measures)


def compute_period_changes(airline_kpis: DataFrame) -> DataFrame:
    """Return monthly airline KPIs with prior-month, prior-year and year-to-date values."""

    def lag_by_months(column: str, months: int) -> str:
        return f"""max({column}) OVER (
            PARTITION BY airline_code ORDER BY month
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    ytd_window = "OVER (PARTITION BY airline_code, flight_year ORDER BY month)"
    ytd_flights = f"sum(total_flights) {ytd_window}"
    ytd_on_time = f"sum(early_flights + on_time_flights) {ytd_window}"
    return (
        airline_kpis.filter(all_not_null("year_month", "airline_code"))
        .selectExpr("*", "flight_year * 12 + flight_month AS month")
        .selectExpr(
            "year_month",
            "airline_code",
            "on_time_pct",
            "monthly_rank",
            f"{lag_by_months('on_time_pct', 1)} AS prev_month_pct",
            f"{lag_by_months('monthly_rank', 1)} AS prev_month_rank",
            f"{lag_by_months('on_time_pct', 12)} AS prev_year_pct",
            f"{ytd_flights} AS ytd_flights",
            f"{rounded_percentage(ytd_on_time, ytd_flights)} AS ytd_on_time_pct",
        )
    )


def find_chronic_disruption_streaks(
    flights: DataFrame, min_flights: int = CHRONIC_MIN_FLIGHTS
) -> DataFrame:
    """Find runs of consecutive months in which over half of a service's flights were disrupted."""
    chronic_months = (
        flights.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(
            *_SERVICE_KEY, "year_month", *named(month=to_month_index("flight_date"))
        )
        .agg(*build_measures("total_flights", "disrupted_flights"))
        .filter(
            f"total_flights >= {min_flights} AND 2 * disrupted_flights > total_flights"
        )
    )
    return (
        assign_run_ids(chronic_months, _SERVICE_KEY, "month")
        .groupBy(*_SERVICE_KEY, "run")
        .agg(
            *named(
                first_month="min(year_month)",
                last_month="max(year_month)",
                chronic_months="int(count(*))",
                total_flights="sum(total_flights)",
                disrupted_flights="sum(disrupted_flights)",
            )
        )
        .drop("run")
    )


def count_cancellations(flights: DataFrame) -> DataFrame:
    """Count each airline's monthly cancellations by cancellation code."""
    by_reason = {
        f"by_{reason}": f"count_if(cancellation_code = '{code}')"
        for code, reason in CANCELLATION_CODES.items()
    }
    counts = named(
        cancelled_flights="count(*)",
        **by_reason,
        other_code=f"count(cancellation_code) - ({' + '.join(by_reason.values())})",
        without_code="count_if(cancellation_code IS NULL)",
    )
    return (
        flights.filter("is_cancelled")
        .groupBy("year_month", "airline_code")
        .agg(*counts)
    )


def explain_severe_bucket(flights: DataFrame) -> DataFrame:
    """Break down the SEVERE_DELAY bucket, which includes null delays, per airline and month."""
    counts = named(
        severe_flights="count(*)",
        over_an_hour="count(arr_delay)",
        diverted="count_if(arr_delay IS NULL AND is_diverted)",
        unreported="count_if(arr_delay IS NULL AND is_diverted IS NOT TRUE)",
    )
    severe_flights = flights.filter("delay_bucket = 'SEVERE_DELAY'")
    return severe_flights.groupBy("year_month", "airline_code").agg(*counts)


@query
def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs for every grouping set of year, airline and origin state.

    Distinct aircraft counts are not additive, so each level is precomputed for dashboard
    drill-downs.
    """
    columns = ["origin_state", "tail_number", "is_cancelled", "arr_delay"]
    return build_punctuality_cube(load_flights(spark, data_dir, *columns))


@query
def airline_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's on-time performance period over period.

    Returns the monthly on-time rate and rank with prior-period and year-to-date values.
    """
    return compute_period_changes(airline_months(load_silver(spark, data_dir)))


@query
def chronically_late_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that are chronically late or cancelled.

    Returns one row per service and run of consecutive months in which most of its flights were late
    or cancelled.
    """
    return find_chronic_disruption_streaks(
        load_flights(spark, data_dir, "is_cancelled", "arr_delay")
    )


@query
def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by month, airline and reason, separating unknown and missing codes."""
    return count_cancellations(
        load_flights(spark, data_dir, "is_cancelled", "cancellation_code")
    )


@query
def severe_delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each airline's monthly severe delays into over an hour, diverted and unreported."""
    columns = ["delay_bucket", "arr_delay", "is_diverted"]
    return explain_severe_bucket(load_flights(spark, data_dir, *columns))
