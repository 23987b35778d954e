"""Gold: the four published KPI tables, each an aggregate of silver and partitioned by period."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    all_not_null,
    label_of_greatest,
    named,
    rounded_percentage,
    total,
)
from skyledger.functions.punctuality import (
    BEHIND_SCHEDULE,
    DELAY_BUCKETS,
    FLOWN_ARR_DELAY,
    MEASURES,
    build_measures,
)
from skyledger.functions.routes import route_ends, route_key
from skyledger.functions.sketches import approx_percentiles
from skyledger.plans.silver import SILVER, build_silver_warehouse
from skyledger.queries import query
from skyledger.schema import CAUSES
from skyledger.sources.warehouse import TableSnapshot, Partition, Table, Warehouse

MONTH = ("year_month", "flight_year", "flight_month")


def airline_months(silver: DataFrame) -> DataFrame:
    """Aggregate monthly volume, delay and cancellation KPIs per airline, ranked by on-time rate."""
    p50, p95 = approx_percentiles(FLOWN_ARR_DELAY, 0.5, 0.95)
    cause_minutes = {
        f"total_{cause}_delay_min": f"sum({cause}_delay)" for cause in CAUSES
    }
    bucket_counts = {
        f"{bucket.lower()}_flights": f"count_if(delay_bucket = '{bucket}')"
        for bucket in DELAY_BUCKETS
    }
    kpis = silver.groupBy(*MONTH, "airline_code").agg(
        *build_measures("total_flights", total_flight_ops="sum(flights)"),
        *build_measures("cancelled_flights", delayed_flights=MEASURES["late_flights"]),
        *build_measures("avg_arr_delay_min", "avg_dep_delay_min"),
        *named(p50_arr_delay=p50, p95_arr_delay=p95),
        *named(**cause_minutes, **bucket_counts),
        *build_measures("on_time_pct", "cancellation_rate_pct", "delay_rate_pct"),
    )
    return kpis.selectExpr(
        "*",
        "rank() OVER (PARTITION BY year_month ORDER BY on_time_pct DESC) AS monthly_rank",
    )


def route_years(silver: DataFrame) -> DataFrame:
    """Aggregate annual KPIs per route, combining both directions."""
    endpoints = route_ends("origin_code", "dest_code")
    return silver.groupBy(
        "flight_year", *named(route_key=route_key(*endpoints.values()), **endpoints)
    ).agg(
        *build_measures(
            "total_flights", "cancelled_flights", "avg_arr_delay_min", "p95_arr_delay"
        ),
        *named(avg_distance_miles="avg(distance)"),
        *build_measures("delay_rate_pct", "cancellation_rate_pct"),
    )


def airport_months(silver: DataFrame) -> DataFrame:
    """Aggregate monthly KPIs per origin airport, grouping by its city and state as reported."""
    group_keys = [
        *MONTH,
        "origin_code",
        "origin_city",
        "origin_state",
        "origin_lat",
        "origin_lon",
    ]
    return silver.groupBy(*group_keys).agg(
        *named(
            total_departures="count(*)",
            cancelled_departures=MEASURES["cancelled_flights"],
        ),
        *build_measures("avg_dep_delay_min", "avg_arr_delay_min", "p95_arr_delay"),
        *build_measures("cancellation_rate_pct", "delay_rate_pct"),
        # The codes have low cardinality, and two distinct counts would triple the input rows.
        *named(
            airlines_operating="bigint(size(collect_set(airline_code)))",
            unique_destinations="bigint(size(collect_set(dest_code)))",
        ),
    )


def cause_mix(
    silver: DataFrame, unattributed: str | None = "LATE_AIRCRAFT"
) -> DataFrame:
    """Aggregate each airline's monthly delay minutes by cause, over flights with any delay.

    Percentages are relative to the total attributed minutes. If there are none, ``primary_cause``
    defaults to ``unattributed``.
    """
    cause_minutes = {f"{cause}_delay_min": f"sum({cause}_delay)" for cause in CAUSES}
    aggregates = named(
        delayed_flights="count(*)",
        **cause_minutes,
        total_delay_min="sum(arr_delay)",
        total_cause_min=total(cause_minutes.values()),
    )
    pct_exprs = [
        f"{rounded_percentage(f'{cause}_delay_min', 'total_cause_min')} AS {cause}_pct"
        for cause in CAUSES
    ]
    primary_cause = F.expr(
        label_of_greatest({cause.upper(): f"{cause}_pct" for cause in CAUSES})
    )
    return (
        silver.filter(BEHIND_SCHEDULE)
        .groupBy(*MONTH, "airline_code")
        .agg(*aggregates)
        .selectExpr("*", *pct_exprs)
        .withColumn("primary_cause", F.coalesce(primary_cause, F.lit(unattributed)))
    )


@dataclass(frozen=True, kw_only=True)
class GoldTable(Table):
    """A table that ``build`` derives from silver.

    ``flights_column`` counts the silver rows aggregated into each row, and ``order`` is the sort
    order for presentation.
    """

    quality: str = "gold"
    build: Callable[[DataFrame], DataFrame]
    flights_column: str
    order: tuple[str, ...]

    def period_of(self, month_or_day: Partition) -> Partition:
        """Map a silver partition to the corresponding gold partition."""
        if month_or_day is None:
            return None
        month = month_or_day[:7]
        return str(int(month[:4])) if self.partition_by == "flight_year" else month


def _build_rules(code_columns: list[str], pct_metrics: list[str]) -> dict[str, str]:
    range_checks = [
        f"({metric}_pct BETWEEN 0 AND 100) IS NOT FALSE" for metric in pct_metrics
    ]
    return {
        "valid_period": all_not_null("flight_year"),
        "valid_codes": all_not_null(*code_columns),
        "valid_percentages": " AND ".join(range_checks),
    }


AIRLINE_KPIS = GoldTable(
    name="airline_monthly_kpis",
    comment="Monthly punctuality of each airline, ranked by on-time rate",
    partition_by="year_month",
    rules=_build_rules(
        ["airline_code"], ["on_time", "cancellation_rate", "delay_rate"]
    ),
    build=airline_months,
    flights_column="total_flights",
    order=("year_month", "monthly_rank"),
)
ROUTE_PERFORMANCE = GoldTable(
    name="route_annual_performance",
    comment="Yearly punctuality of each route, in both directions together",
    partition_by="flight_year",
    rules=_build_rules(
        ["route_origin", "route_dest"], ["cancellation_rate", "delay_rate"]
    ),
    build=route_years,
    flights_column="total_flights",
    order=("flight_year", "-total_flights"),
)
AIRPORT_PERFORMANCE = GoldTable(
    name="airport_monthly_performance",
    comment="Monthly punctuality of the flights that leave each airport, with its position",
    partition_by="year_month",
    rules=_build_rules(["origin_code"], ["cancellation_rate", "delay_rate"]),
    build=airport_months,
    flights_column="total_departures",
    order=("year_month", "-total_departures"),
)
DELAY_CAUSES = GoldTable(
    name="delay_cause_analysis",
    comment="What each airline's delay minutes were attributed to, month by month",
    partition_by="year_month",
    rules=_build_rules(["airline_code"], list(CAUSES)),
    build=cause_mix,
    flights_column="delayed_flights",
    order=("year_month", "airline_code"),
)
GOLD_TABLES = (AIRLINE_KPIS, ROUTE_PERFORMANCE, AIRPORT_PERFORMANCE, DELAY_CAUSES)


def publish_gold(
    warehouse: Warehouse,
    table: GoldTable,
    notes: Mapping[str, Any] | None = None,
    periods: Collection[Partition] | None = None,
) -> None:
    """Overwrite a gold table, or only its stale ``periods``, and record its silver source digests.

    Digests are recorded for all periods, so ``periods`` should come from ``find_stale_periods``.
    """
    silver = warehouse.current(SILVER)
    source_partitions = periods and {
        key for key in silver.partitions if table.period_of(key) in periods
    }
    notes = {
        "built_from": list(_source_digests(silver, table).items()),
        **(notes or {}),
    }
    warehouse.replace(
        table,
        table.build(warehouse.read(SILVER, source_partitions)),
        periods,
        notes=notes,
    )


def find_stale_periods(warehouse: Warehouse, table: GoldTable) -> set[Partition]:
    """Return the periods with silver rows inserted, updated or deleted since the last build."""
    recorded_digests = dict(warehouse.notes(table).get("built_from", []))
    current_digests = _source_digests(warehouse.current(SILVER), table)
    return {period for period, _ in recorded_digests.items() ^ current_digests.items()}


def _source_digests(silver: TableSnapshot, table: GoldTable) -> dict[Partition, str]:
    """Compute a digest for each period from the content IDs of its silver partitions."""
    content_ids = defaultdict(list)
    for partition, part in silver.partitions.items():
        content_ids[table.period_of(partition)].append(f"{partition}={part.content_id}")
    return {
        period: hashlib.sha256(" ".join(sorted(ids)).encode()).hexdigest()
        for period, ids in content_ids.items()
    }


def read_sorted(warehouse: Warehouse, table: GoldTable) -> DataFrame:
    """Read a gold table, sorted for presentation."""
    return warehouse.read(table).orderBy(*map(F.expr, table.order))


def _publish_from(spark: SparkSession, data_dir: str, table: GoldTable) -> DataFrame:
    warehouse = build_silver_warehouse(spark, data_dir)
    publish_gold(warehouse, table)
    return read_sorted(warehouse, table)


@query
def airline_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly on-time performance and rank for each airline.

    Writes the gold table from stored silver and returns it sorted by month, then rank.
    """
    return _publish_from(spark, data_dir, AIRLINE_KPIS)


@query
def route_annual_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual on-time performance for each route, combining both directions.

    Writes the gold table from stored silver and returns it sorted by year, busiest route first.
    """
    return _publish_from(spark, data_dir, ROUTE_PERFORMANCE)


@query
def airport_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly on-time performance for each origin airport.

    Writes the gold table from stored silver and returns it sorted by month, busiest airport
    first.
    """
    return _publish_from(spark, data_dir, AIRPORT_PERFORMANCE)


@query
def delay_cause_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by cause.

    Writes the gold table from stored silver and returns it sorted by month and airline.
    """
    return _publish_from(spark, data_dir, DELAY_CAUSES)
