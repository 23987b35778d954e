"""Airport performance by month, day and hour, keyed by trimmed airport code.

Flights are pre-aggregated by day or minute before any window function runs, so window partition
size is bounded by the date range regardless of traffic volume.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from skyledger.functions.expressions import all_not_null, named, percentage
from skyledger.functions.punctuality import (
    FLOWN,
    FLOWN_ARR_DELAY,
    FLOWN_DEP_DELAY,
    LATE,
    build_measures,
)
from skyledger.functions.times import MINUTES_PER_DAY, SCHEDULED_DEPARTURE
from skyledger.operators.timeline import assign_run_ids, add_overlapping_slices
from skyledger.plans.flights import load_flights
from skyledger.queries import query

# Departures scheduled within this many minutes of each other compete for the same runways.
CONGESTION_WINDOW_MINUTES = 30

# Minimum departures for a day to count as disrupted.
EPISODE_MIN_FLIGHTS = 3

# Modified z-score (Iglewicz and Hoaglin): scale factor, outlier cutoff and minimum baseline days.
Z_SCALE = 0.6745
Z_CUTOFF = 3.5
BASELINE_MIN_DAYS = 20


def group_by_airport_day(flights: DataFrame) -> GroupedData:
    """Group flights by origin ``airport_code`` and ``flight_date``, excluding null keys."""
    departures = flights.filter(all_not_null("origin_code", "flight_date"))
    return departures.groupBy(*named(airport_code="trim(origin_code)"), "flight_date")


def aggregate_monthly_arrivals(flights: DataFrame) -> DataFrame:
    """Aggregate arrival metrics and scheduled departure counts per airport and month."""
    stacked_endpoints = "stack(2, trim(dest_code), true, trim(origin_code), false) AS (airport_code, inbound)"
    return (
        flights.selectExpr("*", stacked_endpoints)
        .filter("airport_code IS NOT NULL")
        .groupBy("year_month", "airport_code")
        .agg(
            *named(
                scheduled_arrivals="count_if(inbound)",
                scheduled_departures="count_if(NOT inbound)",
                cancelled_arrivals="count_if(inbound AND is_cancelled)",
                diverted_arrivals="count_if(inbound AND is_diverted)",
                late_arrivals=f"count_if(inbound AND {LATE})",
                avg_arr_delay_min=f"avg(if(inbound, {FLOWN_ARR_DELAY}, NULL))",
            )
        )
    )


def aggregate_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Aggregate by airport, weekday and scheduled departure hour. 2400 is hour 0 the next day."""
    group_keys = named(
        airport_code="trim(origin_code)",
        day_of_week=f"dayofweek(date_add(flight_date, int(crs_dep_min div {MINUTES_PER_DAY})))",
        dep_hour="int(crs_dep_min div 60 % 24)",
    )
    return (
        flights.filter(all_not_null("origin_code", SCHEDULED_DEPARTURE))
        .groupBy(*group_keys)
        .agg(
            *build_measures(
                "total_flights",
                "cancelled_flights",
                "late_flights",
                "avg_dep_delay_min",
            )
        )
    )


def compute_rolling_metrics(
    flights: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily airport departures, with rolling totals and late rates over calendar days."""

    def rolling_sum(column: str, days: int) -> str:
        return f"""sum({column}) OVER (
            PARTITION BY airport_code ORDER BY day
            RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"""

    daily_counts = group_by_airport_day(flights).agg(
        *build_measures(
            "late_flights", departures="count(*)", day="unix_date(flight_date)"
        )
    )
    return daily_counts.selectExpr(
        "airport_code",
        "flight_date",
        "departures",
        *(f"{rolling_sum('departures', n)} AS departures_{n}d" for n in window_days),
        *(
            f"{percentage(rolling_sum('late_flights', n), rolling_sum('departures', n))} AS late_pct_{n}d"
            for n in window_days
        ),
    )


def compute_delay_by_congestion(
    flights: DataFrame, within_minutes: int = CONGESTION_WINDOW_MINUTES
) -> DataFrame:
    """Compute mean departure delay per airport and congestion band.

    Congestion is the number of other departures scheduled up to ``within_minutes`` before or after.
    """
    minute_totals = (
        flights.filter(all_not_null("origin_code", SCHEDULED_DEPARTURE))
        .groupBy(*named(airport_code="trim(origin_code)", minute=SCHEDULED_DEPARTURE))
        .agg(
            *named(
                departures="count(*)",
                delay_sum=f"sum({FLOWN_DEP_DELAY})",
                delays=f"count({FLOWN_DEP_DELAY})",
            )
        )
    )
    departures_in_window = f"""sum(departures) OVER (
        PARTITION BY airport_code, time_slice ORDER BY minute
        RANGE BETWEEN {within_minutes} PRECEDING AND {within_minutes} FOLLOWING)"""
    power_of_two = "if(neighbours = 0, 0L, shiftleft(1L, length(bin(neighbours)) - 1))"
    return (
        add_overlapping_slices(
            minute_totals, "minute", 7 * MINUTES_PER_DAY, within_minutes, within_minutes
        )
        .selectExpr("*", f"{departures_in_window} - 1 AS neighbours")
        .filter("NOT is_copy")
        .groupBy("airport_code", *named(congestion_band=power_of_two))
        .agg(
            *named(
                total_flights="sum(departures)",
                avg_neighbours="sum(double(neighbours) * departures) / sum(departures)",
                avg_dep_delay_min="try_divide(sum(delay_sum), sum(delays))",
            )
        )
    )


def find_disruption_episodes(
    flights: DataFrame, min_flights: int = EPISODE_MIN_FLIGHTS
) -> DataFrame:
    """Find runs of consecutive days with at least half of an airport's departures disrupted."""
    count_columns = ["total_flights", "cancelled_flights", "late_flights"]
    disrupted_days = (
        group_by_airport_day(flights)
        .agg(
            *build_measures(
                *count_columns, weather_delay_min="coalesce(sum(weather_delay), 0D)"
            )
        )
        .filter(f"total_flights >= {min_flights}")
        .filter("2 * (cancelled_flights + late_flights) >= total_flights")
    )
    return (
        assign_run_ids(disrupted_days, ["airport_code"], "unix_date(flight_date)")
        .groupBy("airport_code", "run")
        .agg(
            *named(
                first_date="min(flight_date)",
                last_date="max(flight_date)",
                episode_days="int(count(*))",
                **{
                    name: f"sum({name})"
                    for name in [*count_columns, "weather_delay_min"]
                },
            )
        )
        .drop("run")
    )


def find_outlier_days(flights: DataFrame) -> DataFrame:
    """Find each airport's days with an unusually high mean departure delay, by modified z-score."""
    airport_window = "OVER (PARTITION BY airport_code)"
    deviation = "(avg_dep_delay_min - typical_delay_min)"
    daily_delays = group_by_airport_day(
        flights.filter(f"{FLOWN} AND dep_delay IS NOT NULL")
    ).agg(*named(departures="count(*)", avg_dep_delay_min="avg(dep_delay)"))
    return (
        daily_delays.selectExpr(
            "*",
            f"median(avg_dep_delay_min) {airport_window} AS typical_delay_min",
            f"count(*) {airport_window} AS days",
        )
        .filter(f"days >= {BASELINE_MIN_DAYS}")
        .selectExpr(
            *daily_delays.columns,
            "typical_delay_min",
            f"try_divide({Z_SCALE}D * {deviation}, median(abs({deviation})) {airport_window}) AS score",
        )
        .filter(f"score > {Z_CUTOFF}D")
    )


@query
def airport_arrival_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival performance per airport and month.

    The gold table only covers departures.
    """
    columns = ["is_cancelled", "is_diverted", "arr_delay"]
    return aggregate_monthly_arrivals(load_flights(spark, data_dir, *columns))


@query
def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure performance per airport, weekday and local hour."""
    columns = ["crs_dep_min", "is_cancelled", "dep_delay", "arr_delay"]
    return aggregate_by_weekday_hour(load_flights(spark, data_dir, *columns))


@query
def airport_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 7-day and 28-day metrics for each airport and day with departures.

    Daily values are too noisy to show a trend.
    """
    return compute_rolling_metrics(
        load_flights(spark, data_dir, "is_cancelled", "arr_delay")
    )


@query
def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how departure delay varies with schedule congestion.

    Returns one row per airport and congestion band. Band boundaries are powers of two.
    """
    columns = ["crs_dep_min", "is_cancelled", "dep_delay"]
    return compute_delay_by_congestion(load_flights(spark, data_dir, *columns))


@query
def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's disruption episodes, such as storms, with their duration and impact."""
    columns = ["is_cancelled", "arr_delay", "weather_delay"]
    return find_disruption_episodes(load_flights(spark, data_dir, *columns))


@query
def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high departure delays relative to each airport's baseline.

    The baseline uses medians so that outliers do not inflate it.
    """
    return find_outlier_days(load_flights(spark, data_dir, "is_cancelled", "dep_delay"))
