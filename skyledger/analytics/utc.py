"""Convert flight times to UTC and compute peak flight concurrency."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import named
from skyledger.functions.punctuality import FLOWN
from skyledger.functions.times import SCHEDULED_DEPARTURE
from skyledger.operators.joins import broadcast_if_small, join_dimension
from skyledger.plans.airports import clean_airports, unambiguous_airports
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY

# Durations and delays (in minutes) and UTC offsets (in hours) beyond these limits are invalid.
MAX_MINUTES = 10000
MAX_OFFSET_HOURS = 18

_SECONDS_PER_DAY = 86400


def get_airport_timezones(airports: DataFrame) -> DataFrame:
    """Return the IANA ``zone`` and ``offset_seconds`` per unambiguous IATA code, null if invalid."""
    # The JVM also accepts SystemV zone names, which were removed from the IANA database.
    is_valid_zone = """tz_database LIKE '%/%' AND tz_database NOT LIKE 'SystemV/%'
        AND try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, tz_database) IS NOT NULL"""
    offset = f"if(abs(tz_offset) <= {MAX_OFFSET_HOURS}, bigint(round(tz_offset * 3600)), NULL)"
    return unambiguous_airports(airports, "tz_database", "tz_offset").selectExpr(
        "iata",
        f"if({is_valid_zone}, tz_database, NULL) AS zone",
        f"{offset} AS offset_seconds",
    )


def compute_utc_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute scheduled and actual departure and arrival times in UTC from the origin's time zone.

    Nonexistent or ambiguous local times at a DST transition use the pre-transition offset.
    """

    def to_seconds(minutes: str) -> str:
        return (
            f"if(abs({minutes}) <= {MAX_MINUTES}, bigint(round({minutes} * 60)), NULL)"
        )

    timezones = broadcast_if_small(get_airport_timezones(airports))
    departure = """nvl2(origin_zone,
        unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), origin_zone)),
        local_seconds - origin_offset_seconds)"""
    epoch_exprs = {
        "sched_dep_utc": "departure",
        "sched_arr_utc": "arrival",
        "actual_dep_utc": f"if({FLOWN}, departure + {to_seconds('dep_delay')}, NULL)",
        "actual_arr_utc": f"if({FLOWN}, arrival + {to_seconds('arr_delay')}, NULL)",
    }
    return (
        join_dimension(flights, timezones, "trim(origin_code)", "iata", "origin_")
        .selectExpr("*", f"60 * {SCHEDULED_DEPARTURE} AS local_seconds")
        .selectExpr("*", f"{departure} AS departure")
        .selectExpr("*", f"departure + {to_seconds('crs_elapsed_time')} AS arrival")
        .selectExpr(
            *FLIGHT_KEY,
            *(
                f"timestamp_seconds({expr}) AS {name}"
                for name, expr in epoch_exprs.items()
            ),
        )
    )


def compute_daily_peak_concurrency(flight_times: DataFrame) -> DataFrame:
    """Return the peak number of concurrent flights and when it occurred, per airline and UTC day.

    Expects the output of ``compute_utc_times``. Flights are split at midnight, so each day is
    computed independently and each window partition has at most one row per second.
    """
    days = f"sequence(floor(left_at / {_SECONDS_PER_DAY}), floor((arrived_at - 1) / {_SECONDS_PER_DAY}))"
    events = f"stack(2, greatest(left_at, day * {_SECONDS_PER_DAY}), 1, arrived_at, -1)"
    deltas = (
        flight_times.selectExpr(
            "airline_code",
            "unix_seconds(actual_dep_utc) AS left_at",
            "unix_seconds(actual_arr_utc) AS arrived_at",
        )
        .filter("airline_code IS NOT NULL")
        .selectExpr("*", f"explode(if(arrived_at > left_at, {days}, NULL)) AS day")
        .selectExpr("airline_code", "day", f"{events} AS (instant, change)")
        .filter(f"instant < (day + 1) * {_SECONDS_PER_DAY}")
        .groupBy("airline_code", "day", "instant")
        .agg(*named(change="sum(change)"))
    )
    running_total = "sum(change) OVER (PARTITION BY airline_code, day ORDER BY instant)"
    return (
        deltas.selectExpr("*", f"{running_total} AS under_way")
        .groupBy("airline_code", "day")
        .agg(*named(peak="max(struct(under_way, -instant AS earliness))"))
        .selectExpr(
            "airline_code",
            "date_from_unix_date(int(day)) AS utc_date",
            "peak.under_way AS peak_flights",
            "timestamp_seconds(-peak.earliness) AS peak_at",
        )
    )


@query
def flight_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual times in UTC, comparable across time zones."""
    columns = [
        "crs_dep_min",
        "crs_elapsed_time",
        "is_cancelled",
        "dep_delay",
        "arr_delay",
    ]
    return compute_utc_times(
        load_flights(spark, data_dir, *columns), clean_airports(spark, data_dir)
    )


@query
def peak_flights_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent flights per airline and UTC day, a lower bound on aircraft needed."""
    return compute_daily_peak_concurrency(flight_utc_times(spark, data_dir))
