"""Persisted monthly sketches for yearly and all-time estimates without rescanning flights."""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from skyledger.functions.expressions import all_not_null, named
from skyledger.functions.punctuality import FLOWN
from skyledger.functions.sketches import (
    KLL_SKETCH_SIZE,
    distinct_sketch,
    quantile_sketch,
)
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.sources import scratch
from skyledger.sources.warehouse import Table

DELAY_SKETCHES = Table(
    "monthly_delay_summaries",
    quality="gold",
    comment="A mergeable quantile sketch of each airline's monthly arrival delays",
    partition_by="flight_year",
)
FLEET_SKETCHES = Table(
    "monthly_fleet_summaries",
    quality="gold",
    comment="Mergeable sketches of the aircraft and services that left each airport, by month",
    partition_by="flight_year",
)


def build_delay_sketches(flights: DataFrame) -> DataFrame:
    """Build a quantile sketch of arrival delays for operated flights per airline and month."""
    return (
        flights.filter(f"{FLOWN} AND {all_not_null('flight_date', 'arr_delay')}")
        .groupBy("airline_code", "flight_year", "year_month")
        .agg(*named(delay_count="count(*)", delays=quantile_sketch("arr_delay")))
    )


def estimate_delay_percentiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Merge monthly sketches to estimate each airline's yearly and all-time delay percentiles."""
    merged = _group_by_period(sketches, "airline_code").agg(
        *named(
            delay_count="sum(delay_count)",
            delays=f"kll_merge_agg_double(delays, {KLL_SKETCH_SIZE})",
        )
    )
    estimates = [
        f"kll_sketch_get_quantile_double(delays, {percentile / 100}D) AS p{percentile}_arr_delay"
        for percentile in percentiles
    ]
    return merged.selectExpr("airline_code", "period", "delay_count", *estimates)


def build_fleet_sketches(flights: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of aircraft and services per origin airport and month."""
    return (
        flights.filter(all_not_null("flight_date", "origin_code"))
        .groupBy(*named(airport_code="trim(origin_code)"), "flight_year", "year_month")
        .agg(
            *named(
                departures="count(*)",
                aircraft=distinct_sketch("nullif(tail_number, '')"),
                services=distinct_sketch("airline_code", "flight_number"),
            )
        )
    )


def estimate_fleet_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into yearly and all-time distinct count estimates per airport."""
    return _group_by_period(sketches, "airport_code").agg(
        *named(
            departures="sum(departures)",
            aircraft_estimate="hll_sketch_estimate(hll_union_agg(aircraft))",
            services_estimate="hll_sketch_estimate(hll_union_agg(services))",
        )
    )


def _group_by_period(sketches: DataFrame, key_column: str) -> GroupedData:
    periods = "explode(array(string(flight_year), 'ALL')) AS period"
    return sketches.selectExpr("*", periods).groupBy(key_column, "period")


@query
def delay_percentile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's yearly and all-time delay percentiles.

    Monthly percentiles cannot be combined, so monthly sketches are persisted and merged instead.
    """
    warehouse = scratch.new_warehouse(spark)
    flights = load_flights(spark, data_dir, "is_cancelled", "arr_delay")
    warehouse.replace(DELAY_SKETCHES, build_delay_sketches(flights))
    return estimate_delay_percentiles(warehouse.read(DELAY_SKETCHES))


@query
def distinct_fleet_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's yearly and all-time distinct aircraft and service counts.

    Distinct counts are not additive, so monthly sketches are persisted and merged instead.
    """
    warehouse = scratch.new_warehouse(spark)
    flights = load_flights(spark, data_dir, "tail_number")
    warehouse.replace(FLEET_SKETCHES, build_fleet_sketches(flights))
    return estimate_fleet_counts(warehouse.read(FLEET_SKETCHES))
