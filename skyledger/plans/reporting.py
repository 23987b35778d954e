"""Headline KPIs and the three dashboard views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import (
    label_of_greatest,
    named,
    percentage,
    rounded_percentage,
    total,
)
from skyledger.functions.punctuality import (
    BEHIND_SCHEDULE,
    MEASURES,
    WITHIN_15,
    build_measures,
)
from skyledger.plans.gold import (
    AIRLINE_KPIS,
    AIRPORT_PERFORMANCE,
    airline_months,
    airport_months,
)
from skyledger.plans.silver import load_silver
from skyledger.queries import query
from skyledger.schema import CAUSE_COLUMNS, CAUSES
from skyledger.sources import scratch
from skyledger.sources.warehouse import Table, Warehouse

# Per-airline monthly averages cannot be averaged again, so the trend is aggregated from silver.
MONTHLY_TREND = Table(
    "delay_trend_monthly",
    quality="reporting",
    comment="Monthly volume, rates and mean delays across all airlines",
)


@dataclass(frozen=True)
class View:
    """A named dashboard view, defined as a projection and filter over a stored table."""

    name: str
    source: Table
    columns: str = "*"
    condition: str = "true"

    def statement(self, database: str) -> str:
        """Return the view's SELECT statement against its source table in ``database``."""
        return f"SELECT {self.columns} FROM {database}.{self.source.name} WHERE {self.condition}"


SCORECARD_VIEW = View(
    "vw_airline_scorecard",
    AIRLINE_KPIS,
    columns="""year_month, airline_code, total_flights, on_time_pct, delay_rate_pct,
        cancellation_rate_pct, p95_arr_delay, monthly_rank""",
)
TREND_VIEW = View("vw_delay_trend_monthly", MONTHLY_TREND)
MAP_VIEW = View(
    "vw_airport_performance_map",
    AIRPORT_PERFORMANCE,
    columns="""year_month, origin_code, origin_city, origin_state, origin_lat, origin_lon,
        total_departures, avg_dep_delay_min, delay_rate_pct, cancellation_rate_pct""",
    condition="origin_lat IS NOT NULL AND origin_lon IS NOT NULL",
)
VIEWS = (SCORECARD_VIEW, TREND_VIEW, MAP_VIEW)


def register_view(view: View, warehouse: Warehouse) -> DataFrame:
    """Register a temporary view over its source table in ``warehouse`` and return its rows.

    The view reflects later writes to the table. See ``plans.serving`` for persistent views.
    """
    if not warehouse.database:
        raise ValueError("A view needs a warehouse that was opened with a database")
    warehouse.current(view.source)
    statement = view.statement(warehouse.database)
    warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS {statement}")
    return warehouse.spark.table(view.name)


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Aggregate volume, rates and average delays by month, weighting all flights equally."""
    return silver.groupBy("year_month").agg(
        *build_measures(
            "total_flights", "on_time_pct", "delay_rate_pct", "cancellation_rate_pct"
        ),
        *build_measures("avg_arr_delay_min", "avg_dep_delay_min"),
    )


def within_15_rates(silver: DataFrame) -> DataFrame:
    """Compute the industry-standard on-time rate, with a 15-minute tolerance (gold has none)."""
    on_time_count = f"count_if({WITHIN_15})"
    return silver.groupBy("year_month", "airline_code").agg(
        *build_measures(
            "total_flights",
            within_15_flights=on_time_count,
            within_15_pct=rounded_percentage(on_time_count, "count(*)"),
        )
    )


def compute_overall_kpis(silver: DataFrame) -> DataFrame:
    """Aggregate silver into one row of unrounded KPIs, including delay minutes per cause."""
    cause_minutes = {
        f"{cause}_min": f"coalesce(sum(if({BEHIND_SCHEDULE}, {cause}_delay, NULL)), 0D)"
        for cause in CAUSES
    }
    return silver.agg(
        *build_measures("total_flights", "avg_arr_delay_min", "p95_arr_delay"),
        *named(
            on_time_pct=percentage(f"count_if({WITHIN_15})", "count(*)"),
            cancellation_rate_pct=percentage(MEASURES["cancelled_flights"], "count(*)"),
            **cause_minutes,
            cause_min=total(cause_minutes.values()),
        ),
    )


def compute_headline_kpis(silver: DataFrame) -> DataFrame:
    """Return the overall KPIs rounded for publication, with the top cause by delay minutes."""
    cause_minutes = {cause.upper(): f"{cause}_min" for cause in CAUSES}
    max_minutes = f"greatest({', '.join(cause_minutes.values())})"
    return compute_overall_kpis(silver).selectExpr(
        "total_flights",
        "round(on_time_pct, 2) AS on_time_pct",
        "avg_arr_delay_min",
        "p95_arr_delay",
        "round(cancellation_rate_pct, 2) AS cancellation_rate_pct",
        f"if(cause_min <> 0, {label_of_greatest(cause_minutes)}, NULL) AS top_cause",
        f"{rounded_percentage(max_minutes, 'cause_min')} AS top_cause_pct",
    )


@query
def on_time_within_15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate with a 15-minute tolerance, per month and airline.

    Use this metric to compare with other publishers; the gold table's rate is stricter.
    """
    return within_15_rates(load_silver(spark, data_dir, "is_cancelled", "arr_delay"))


@query
def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the whole dataset in one row of headline KPIs.

    Includes the on-time and cancellation rates, the average and 95th-percentile delay, and the top
    delay cause.
    """
    return compute_headline_kpis(
        load_silver(spark, data_dir, "is_cancelled", "arr_delay", *CAUSE_COLUMNS)
    )


def _store_and_register_view(view: View, df: DataFrame) -> DataFrame:
    warehouse = scratch.new_warehouse(df.sparkSession)
    warehouse.replace(view.source.unpartitioned(), df)
    return register_view(view, warehouse)


@query
def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``vw_airline_scorecard`` over the stored airline table, and return its rows.

    The dashboard ranks airlines from it, with one row per month and airline.
    """
    return _store_and_register_view(
        SCORECARD_VIEW, airline_months(load_silver(spark, data_dir))
    )


@query
def delay_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``vw_delay_trend_monthly``, and return its rows.

    The dashboard draws its time line from it, with one row per month for all airlines together.
    """
    silver = load_silver(
        spark, data_dir, "is_cancelled", "arr_delay", "dep_delay", "delay_bucket"
    )
    return _store_and_register_view(TREND_VIEW, monthly_trend(silver))


@query
def airport_performance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``vw_airport_performance_map`` over the stored airport table, and return its rows.

    The dashboard plots them, so airports without a position are left out.
    """
    group_columns = ["flight_month", "origin_city", "origin_state"]
    silver = load_silver(
        spark, data_dir, *group_columns, "is_cancelled", "dep_delay", "arr_delay"
    )
    return _store_and_register_view(MAP_VIEW, airport_months(silver))
