"""Flight version history (SCD Type 2) and the effect of corrections on published metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import named
from skyledger.functions.punctuality import LATE
from skyledger.functions.times import to_month_index, parse_date, utc_date, year_month
from skyledger.plans.flights import latest_flights
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY, LINEAGE_COLUMNS
from skyledger.sources import dataset, scratch
from skyledger.sources.warehouse import Table, Warehouse

HISTORY = Table(
    "flight_version_history",
    quality="silver",
    comment="Every version of each flight, with the period in which it was the current one",
    partition_by="year_month",
)

# A change in any of these columns creates a new version of a flight.
TRACKED_COLUMNS = (
    "tail_number",
    "dep_delay",
    "arr_delay",
    "is_cancelled",
    "is_diverted",
)

# Reporting for month M closes at the start of month M + 2, in UTC.
MONTHS_UNTIL_CLOSE = 2

_FLIGHT_WINDOW = f"PARTITION BY {', '.join(FLIGHT_KEY)}"


def build_flight_versions(reports: DataFrame) -> DataFrame:
    """Build one row per flight version, valid from its ingestion time until the next version's.

    Reports are first deduplicated by flight key and ingestion time, so each window partition has
    at most one row per delivery regardless of the number of duplicates.
    """
    columns = [*FLIGHT_KEY, *LINEAGE_COLUMNS, *TRACKED_COLUMNS]
    deduped = latest_flights(reports, columns, per=["ingestion_time"])
    window = f"({_FLIGHT_WINDOW} ORDER BY ingestion_time)"
    state = f"struct({', '.join(TRACKED_COLUMNS)})"
    flagged = deduped.selectExpr(
        "*", f"{state} <=> lag({state}) OVER {window} AS is_resend"
    )
    return flagged.filter("NOT is_resend").selectExpr(
        *FLIGHT_KEY,
        f"row_number() OVER {window} AS version",
        "ingestion_time AS valid_from",
        f"lead(ingestion_time) OVER {window} AS valid_to",
        "source_file",
        *TRACKED_COLUMNS,
    )


def publish_history(warehouse: Warehouse, reports: DataFrame) -> None:
    """Overwrite the history table with the flight versions built from ``reports``."""
    month_expr = f"{year_month('flight_date')} AS year_month"
    warehouse.replace(
        HISTORY, build_flight_versions(reports).selectExpr("*", month_expr)
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each flight that was current at ``as_of``."""
    is_expired = (F.col("valid_to") <= as_of).eqNullSafe(True)
    return history.filter((F.col("valid_from") <= as_of) & ~is_expired)


def profile_corrections(history: DataFrame) -> DataFrame:
    """Summarize correction counts, changes per column and average latency by year and airline."""
    state = f"struct(valid_from, {', '.join(TRACKED_COLUMNS)})"
    change_counts = {
        f"{name}_changes": f"count_if(version > 1 AND NOT {name} <=> previous.{name})"
        for name in TRACKED_COLUMNS
    }
    latency_micros = "unix_micros(valid_from) - unix_micros(previous.valid_from)"
    return (
        history.selectExpr(
            "*", f"lag({state}) OVER ({_FLIGHT_WINDOW} ORDER BY valid_from) AS previous"
        )
        .groupBy(*named(flight_year="year(flight_date)"), "airline_code")
        .agg(
            *named(
                total_flights="count_if(version = 1)",
                corrected_flights="count_if(version = 2)",
                corrections="count_if(version > 1)",
                **change_counts,
                avg_days_until_corrected=f"avg(({latency_micros}) / 86400e6)",
            )
        )
    )


def compute_restatements(reports: DataFrame) -> DataFrame:
    """Compute each airline's monthly counts as of month close and from the latest reports."""
    flight_month = to_month_index(parse_date("flightdate"))
    lag_months = f"{to_month_index(utc_date('ingestion_time'))} - {flight_month}"
    flagged = reports.selectExpr(
        "*", f"{lag_months} >= {MONTHS_UNTIL_CLOSE} AS after_close"
    )
    columns = [*FLIGHT_KEY, "year_month", "is_cancelled", "arr_delay", "after_close"]
    # Keep at most two rows per flight: the latest report before the close and the latest after it.
    latest = latest_flights(flagged, columns, per=["after_close"]).filter(
        "flight_date IS NOT NULL"
    )
    flag_exprs = {
        "closing_flights": "any(NOT after_close)",
        "closing_late": f"any(NOT after_close AND {LATE})",
        "closing_cancelled": "any(NOT after_close AND is_cancelled)",
        "final_flights": "true",
        "final_late": f"max_by({LATE}, after_close)",
        "final_cancelled": "max_by(is_cancelled, after_close)",
    }
    return (
        latest.groupBy(*FLIGHT_KEY, "year_month")
        .agg(*named(**flag_exprs))
        .groupBy("year_month", "airline_code")
        .agg(*named(**{name: f"count_if({name})" for name in flag_exprs}))
    )


@query
def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each flight.

    Returns one row per flight version. Use ``get_versions_as_of`` for point-in-time queries.
    """
    warehouse = scratch.new_warehouse(spark)
    publish_history(warehouse, dataset.read_all_reports(spark, data_dir))
    return warehouse.read(HISTORY).drop("year_month")


@query
def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of each airline's initial reports.

    Returns the number of corrected flights, changes per column and average time to correction, by
    year and airline.
    """
    return profile_corrections(
        build_flight_versions(dataset.read_all_reports(spark, data_dir))
    )


@query
def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly counts at close with their restated values.

    Returns both per month and airline, indicating how much newly published metrics may change.
    """
    return compute_restatements(dataset.read_all_reports(spark, data_dir))
