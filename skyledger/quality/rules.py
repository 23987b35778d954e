"""Silver data quality: rule results, quarantine, flag rates and KPI plausibility checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import named, percentage, quote_literal
from skyledger.operators.expectations import (
    Rules,
    count_rule_results,
    with_failed_rules,
)
from skyledger.plans.flights import FLIGHT_RULES
from skyledger.plans.reporting import compute_overall_kpis
from skyledger.plans.silver import SILVER, load_silver, build_silver_warehouse
from skyledger.queries import query
from skyledger.schema import CAUSE_COLUMNS, FLIGHT_KEY
from skyledger.session import map_concurrently
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.tasks import rewriting

ACCEPTED = Table(
    "accepted_flights",
    quality="silver",
    comment="The silver rows that pass every quality rule",
    partition_by="year_month",
    compression=SILVER.compression,
)
QUARANTINE = Table(
    "quarantine_flights",
    quality="silver",
    comment="The silver rows that break a quality rule, whole, with the names of those rules",
)

# Maps each output count column to the silver quality flag that it counts.
FLAG_COUNTS = {
    "cause_mismatches": "dq_delay_cause_mismatch",
    "cancel_mismatches": "dq_cancel_code_mismatch",
    "unknown_origins": "dq_unknown_origin_airport",
    "unknown_dests": "dq_unknown_dest_airport",
}

# Expected (low, high) bounds for each overall KPI after a healthy refresh.
EXPECTED_RANGES = {
    "on_time_pct": (75, 80),
    "avg_arr_delay_min": (12, 16),
    "cancellation_rate_pct": (2.5, 4),
    "late_aircraft_pct": (35, 40),
}


def quarantine(warehouse: Warehouse, rules: Rules = FLIGHT_RULES) -> None:
    """Split the silver table into accepted and quarantine tables, overwriting both."""
    silver = warehouse.read(SILVER)
    checked_rows = with_failed_rules(silver, rules)

    def write_table(table: Table) -> None:
        if table is QUARANTINE:
            warehouse.replace(table, checked_rows.filter("failed_rules <> ''"))
        else:
            # Nearly all rows pass, so silver's file sizes are preserved without a shuffle.
            valid_rows = checked_rows.filter("failed_rules = ''").drop("failed_rules")
            warehouse.replace(table, valid_rows, rebalance=False)

    with rewriting(warehouse.spark, silver):
        map_concurrently(warehouse.spark, write_table, [ACCEPTED, QUARANTINE])


def flag_rates(silver: DataFrame) -> DataFrame:
    """Count rows with each quality flag set, and with any flag set, per month and airline."""
    flagged_count = f"count_if({' OR '.join(FLAG_COUNTS.values())})"
    return silver.groupBy("year_month", "airline_code").agg(
        *named(
            total_flights="count(*)",
            **{name: f"count_if({flag})" for name, flag in FLAG_COUNTS.items()},
            flagged_flights=flagged_count,
            flagged_pct=percentage(flagged_count, "count(*)"),
        )
    )


def check_plausibility(
    silver: DataFrame,
    expected_ranges: Mapping[str, tuple[float, float]] = EXPECTED_RANGES,
) -> DataFrame:
    """Return one row per overall KPI, indicating whether it is within its expected range."""
    kpis = compute_overall_kpis(silver).selectExpr(
        "*", f"{percentage('late_aircraft_min', 'cause_min')} AS late_aircraft_pct"
    )
    check_exprs = ", ".join(
        f"struct({quote_literal(metric)} AS metric, {metric} AS observed, {low}D AS low, {high}D AS high)"
        for metric, (low, high) in expected_ranges.items()
    )
    return kpis.selectExpr(f"inline(array({check_exprs}))").selectExpr(
        "*", "(observed BETWEEN low AND high) IS TRUE AS plausible"
    )


@query
def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's pass and fail counts, with one row for each of the six quality rules."""
    return count_rule_results(load_silver(spark, data_dir, "distance"), FLIGHT_RULES)


@query
def quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid silver rows separately, for consumers who need only valid rows.

    Returns the quarantined rows with the rules that each one failed, to support remediation.
    """
    warehouse = build_silver_warehouse(spark, data_dir)
    quarantine(warehouse)
    columns = [*FLIGHT_KEY, "distance", "source_file", "failed_rules"]
    return warehouse.read(QUARANTINE).selectExpr(*columns)


@query
def quality_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data quality flags by airline over time.

    Returns the count of each quality flag per month and airline.
    """
    flags = ["dq_delay_cause_mismatch", "dq_cancel_code_mismatch"]
    return flag_rates(load_silver(spark, data_dir, *flags))


@query
def kpi_plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that four overall KPIs are within their expected ranges after a refresh.

    An out-of-range KPI is reported in the result and does not fail the run.
    """
    silver = load_silver(spark, data_dir, "is_cancelled", "arr_delay", *CAUSE_COLUMNS)
    return check_plausibility(silver)
