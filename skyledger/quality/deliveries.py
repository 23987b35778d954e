"""Audits of raw deliveries: file statistics, column profiles and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import all_not_null, named, quote_literal
from skyledger.functions.sketches import distinct_sketch
from skyledger.functions.times import MINUTES_PER_DAY, hhmm_to_minutes, utc_date
from skyledger.operators.expectations import count_rule_results
from skyledger.plans.flights import clean_columns, latest_flights, with_flight_date
from skyledger.queries import query
from skyledger.schema import LINEAGE_COLUMNS, REPORT_COLUMNS
from skyledger.sources import dataset


def _clock_matches_delay(scheduled: str, actual: str, delay: str) -> str:
    """Return SQL checking that actual = scheduled + delay, within one minute, modulo 24 hours."""
    time_diff = f"double({hhmm_to_minutes(f'try_cast({actual} AS int)')}) - {hhmm_to_minutes(scheduled)}"
    return f"pmod({time_diff} - {delay} + 1, {MINUTES_PER_DAY}) <= 2"


# Raw reports contain redundant fields. Silver drops the redundancy, so these cross-field checks
# can only run against bronze.
_CONSISTENCY_CHECKS = {
    "departure_clock": _clock_matches_delay("crsdeptime", "deptime", "depdelay"),
    "arrival_clock": _clock_matches_delay("crsarrtime", "arrtime", "arrdelay"),
    "departure_floor": "depdelayminutes = if(depdelay < 0, 0, depdelay)",
    "arrival_floor": "arrdelayminutes = if(arrdelay < 0, 0, arrdelay)",
    "late_departure_flag": "(depdel15 <> 0) = (depdelay >= 15)",
    "elapsed_time": "abs(actualelapsedtime - crselapsedtime - (arrdelay - depdelay)) <= 1",
    "air_time": "airtime <= actualelapsedtime",
}
CONSISTENCY_RULES = {
    name: f"({expr}) IS NOT FALSE" for name, expr in _CONSISTENCY_CHECKS.items()
}


def audit_deliveries(reports: DataFrame) -> DataFrame:
    """Return each file's duplicate, undated, misfiled and current row counts and maximum lag."""
    is_misfiled = (
        "year(flight_date) <> folder_year OR month(flight_date) <> folder_month"
    )
    distinct_rows = (
        with_flight_date(reports)
        .groupBy(*LINEAGE_COLUMNS, *REPORT_COLUMNS, "flight_date")
        .agg(*named(copies="count(*)", misfiled=f"count_if({is_misfiled})"))
    )
    file_stats = distinct_rows.groupBy(*LINEAGE_COLUMNS).agg(
        *named(
            reports="sum(copies)",
            repeated_rows="sum(copies) - count(*)",
            undated_rows="sum(if(flight_date IS NULL, copies, 0))",
            misfiled_rows="sum(misfiled)",
            max_lag_days=f"max(datediff({utc_date('ingestion_time')}, flight_date))",
        )
    )
    current_counts = (
        latest_flights(reports, LINEAGE_COLUMNS).groupBy(*LINEAGE_COLUMNS).count()
    )
    return (
        file_stats.join(current_counts, list(LINEAGE_COLUMNS), "left")
        .fillna({"count": 0})
        .withColumnsRenamed(
            {
                "source_file": "file_name",
                "ingestion_time": "landed_at",
                "count": "current_flights",
            }
        )
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile each schema column by landing year: nulls, distinct values, range and max length."""

    def build_profile_expr(name: str, data_type: str) -> str:
        number, length = (
            ("NULL", f"length({name})") if data_type == "string" else (name, "NULL")
        )
        return f"""struct(
            {quote_literal(name)} AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            hll_sketch_estimate({distinct_sketch(name)}) AS distinct_estimate,
            min(double({number})) AS min_value,
            max(double({number})) AS max_value,
            max(int({length})) AS max_length)"""

    profile_exprs = ", ".join(
        build_profile_expr(*column) for column in REPORT_COLUMNS.items()
    )
    return (
        reports.groupBy("folder_year")
        .agg(*named(profiles=f"array({profile_exprs})"))
        .selectExpr("folder_year", "inline(profiles)")
    )


def find_gaps(reports: DataFrame) -> DataFrame:
    """Find date ranges with no reports between each airline's first and last flight dates."""
    columns = ["airline_code", "flight_date"]
    reported_dates = (
        clean_columns(reports, columns).filter(all_not_null(*columns)).distinct()
    )
    previous_date = (
        "lag(flight_date) OVER (PARTITION BY airline_code ORDER BY flight_date)"
    )
    return reported_dates.selectExpr(
        "airline_code",
        f"date_add({previous_date}, 1) AS gap_start",
        "date_sub(flight_date, 1) AS gap_end",
        f"datediff(flight_date, {previous_date}) - 1 AS missing_days",
    ).filter("missing_days > 0")


@query
def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file so that issues can be reported to the data provider.

    Returns one row per file and ingestion time.
    """
    return audit_deliveries(dataset.reports(spark, data_dir))


@query
def report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internally inconsistent raw reports per landing month and rule.

    A report passes a rule if any of the compared values is null.
    """
    partition_columns = ["folder_year", "folder_month"]
    return count_rule_results(
        dataset.reports(spark, data_dir), CONSISTENCY_RULES, by=partition_columns
    )


@query
def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by landing year to surface format drift.

    Distinct counts are approximate; all other statistics are exact.
    """
    return profile_columns(dataset.reports(spark, data_dir))


@query
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no reports for an airline, which usually mean a missing delivery."""
    return find_gaps(dataset.reports(spark, data_dir))
