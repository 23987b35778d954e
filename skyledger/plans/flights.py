"""Transform raw reports into flights: clean names and types, add quality flags and deduplicate."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.punctuality import (
    LATE_THRESHOLD_MINUTES,
    cancel_code_mismatch,
    cause_mismatch,
    delay_bucket,
)
from skyledger.functions.routes import PLAUSIBLE_DISTANCE
from skyledger.functions.times import hhmm_to_minutes, parse_date, year_month
from skyledger.operators.latest import WriteLayout, latest_per_key
from skyledger.queries import query
from skyledger.schema import CAUSE_COLUMNS, CLEAN_NAMES, FLIGHT_KEY, REPORT_COLUMNS
from skyledger.sources import dataset

# Maps each flight column to a SQL expression over a raw report with ``flight_date`` added.
TYPED_COLUMNS = {
    **{clean: raw for raw, clean in CLEAN_NAMES.items()},
    "source_file": "source_file",
    "ingestion_time": "ingestion_time",
    "flight_date": "flight_date",
    "flight_year": "year(flight_date)",
    "flight_month": "month(flight_date)",
    "flight_day_of_week": "dayofweek(flight_date)",
    "year_month": year_month("flight_date"),
    "crs_dep_min": hhmm_to_minutes("crsdeptime"),
    "crs_arr_min": hhmm_to_minutes("crsarrtime"),
    "is_cancelled": "cancelled <> 0",
    "is_diverted": "diverted <> 0",
    "is_dep_del15": "depdel15 <> 0",
    "is_arr_del15": f"arrdelay > {LATE_THRESHOLD_MINUTES}",
}
FLAG_COLUMNS = {
    "delay_bucket": delay_bucket("cancelled <> 0", "arrdelay"),
    "dq_delay_cause_mismatch": cause_mismatch(
        "cancelled <> 0", "arrdelay", [TYPED_COLUMNS[cause] for cause in CAUSE_COLUMNS]
    ),
    "dq_cancel_code_mismatch": cancel_code_mismatch(
        "cancelled <> 0", "cancellationcode"
    ),
}
FLIGHT_COLUMNS = TYPED_COLUMNS | FLAG_COLUMNS

# Data quality rules for flights. Failing rows are counted but not dropped.
FLIGHT_RULES = {
    "valid_flight_date": "flight_date IS NOT NULL",
    "valid_airline": "airline_code IS NOT NULL",
    "valid_origin": "origin_code IS NOT NULL",
    "valid_dest": "dest_code IS NOT NULL",
    "origin_ne_dest": "origin_code <> dest_code",
    "valid_distance": f"distance IS NULL OR {PLAUSIBLE_DISTANCE}",
}

# The flight key, using raw report column names.
REPORT_KEY = tuple(TYPED_COLUMNS[name] for name in FLIGHT_KEY)

# A service has one flight a day, so this key partitions a month without skew from busy routes.
# Reports for the same service share their cities, distance and schedule.
SERVICE_KEY = ("origin", "dest", "reporting_airline", "flight_number_reporting_airline")
_MONTHLY_LAYOUT = WriteLayout(
    "year_month",
    order=("year_month", *SERVICE_KEY),
    together=SERVICE_KEY,
    alike=SERVICE_KEY,
)


def with_flight_date(reports: DataFrame) -> DataFrame:
    """Add ``flight_date`` to raw reports if it is missing. Unparseable dates become null."""
    if "flight_date" in reports.columns:
        return reports
    return reports.selectExpr("*", f"{parse_date('flightdate')} AS flight_date")


def clean_columns(
    reports: DataFrame, columns: Iterable[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Project each raw report to flight columns. Other requested columns pass through unchanged."""
    select_exprs = [f"{FLIGHT_COLUMNS.get(name, name)} AS {name}" for name in columns]
    return with_flight_date(reports).selectExpr(*select_exprs)


def rewrite_for_raw_columns(expression: str) -> str:
    """Rewrite a SQL expression over flight columns to use raw report columns."""
    raw_expr = re.sub(
        r"\w+", lambda match: _expand_column(FLIGHT_COLUMNS, match[0]), expression
    )
    return re.sub(r"\bflight_date\b", lambda _: parse_date("flightdate"), raw_expr)


def _expand_column(expressions: dict[str, str], name: str) -> str:
    return f"({expressions[name]})" if name in expressions else name


def recency_order(columns: Iterable[str] = FLIGHT_COLUMNS) -> list[str]:
    """Return the raw columns to order by when deduplicating reports to produce ``columns``.

    Reports are ranked by ingestion time, then file name, then raw values in schema order, all
    descending. Tie-breakers after the last raw column that ``columns`` reference cannot affect the
    result, so they are omitted to avoid scanning and shuffling them.
    """
    referenced = {
        token
        for name in columns
        for token in re.findall(r"\w+", FLIGHT_COLUMNS.get(name, ""))
    }
    tie_breakers = [name for name in REPORT_COLUMNS if name not in REPORT_KEY]
    while tie_breakers and tie_breakers[-1] not in referenced:
        tie_breakers.pop()
    return ["ingestion_time", "source_file", *tie_breakers]


def newest_reports(
    reports: DataFrame, columns: Iterable[str] = FLIGHT_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest raw report for each combination of flight key and ``per`` columns.

    Tie-breaking is deterministic only for the requested flight ``columns``.
    """
    return latest_per_key(
        with_flight_date(reports), [*REPORT_KEY, *per], recency_order(columns)
    )


def latest_flights(
    reports: DataFrame,
    columns: Sequence[str] = tuple(FLIGHT_COLUMNS),
    per: Sequence[str] = (),
) -> DataFrame:
    """Select flight ``columns`` from ``newest_reports``. Fewer columns mean a smaller shuffle."""
    return clean_columns(newest_reports(reports, columns, per), columns)


def latest_flights_by_month(reports: DataFrame) -> DataFrame:
    """Return ``latest_flights``, partitioned by month and sorted by route in the same shuffle."""
    with_month = with_flight_date(reports).selectExpr(
        "*", f"{year_month('flight_date')} AS year_month"
    )
    latest = latest_per_key(with_month, REPORT_KEY, recency_order(), _MONTHLY_LAYOUT)
    # Pass year_month through unchanged so Spark knows the rows are still sorted by it.
    columns = FLIGHT_COLUMNS | {"year_month": "year_month"}
    return latest.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def select_dedup_columns(
    reports: DataFrame, columns: Iterable[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Select only the raw columns needed to deduplicate reports and derive ``columns``."""
    return with_flight_date(reports).selectExpr(*REPORT_KEY, *recency_order(columns))


def flight_keys(reports: DataFrame) -> DataFrame:
    """Return the distinct flight keys, for callers that need no other columns."""
    return clean_columns(reports, FLIGHT_KEY).distinct()


def load_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated flights from ``data_dir`` with their key, year, month and ``columns``."""
    selected_columns = [*FLIGHT_KEY, "flight_year", "year_month", *columns]
    return latest_flights(dataset.reports(spark, data_dir), selected_columns)


@query
def typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with standardized column names and parsed dates, times and status flags.

    A value that cannot be parsed becomes null; no row is dropped.
    """
    return clean_columns(dataset.reports(spark, data_dir), TYPED_COLUMNS)


@query
def flagged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's delay bucket and its delay cause and cancellation code mismatch flags.

    Supporting input columns are included alongside the flags.
    """
    context_columns = [
        "source_file",
        "ingestion_time",
        "is_cancelled",
        "cancellation_code",
        "arr_delay",
    ]
    return clean_columns(
        dataset.reports(spark, data_dir), [*FLIGHT_KEY, *context_columns, *FLAG_COLUMNS]
    )


@query
def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, keeping the latest one for each flight.

    A correction replaces the entire earlier row, even where its own values are null.
    """
    return latest_flights(dataset.reports(spark, data_dir))
