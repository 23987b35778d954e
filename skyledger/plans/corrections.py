"""Correct bad data in stored tables by rolling back a delivery or repairing malformed keys."""

from datetime import datetime, timedelta, timezone
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import named, quote_literal
from skyledger.functions.times import parse_date
from skyledger.operators.joins import sparse_left_join, split_by_keys, filter_by_keys
from skyledger.plans.airports import enrich_with_airports, clean_airports
from skyledger.plans.bronze import BRONZE
from skyledger.plans.flights import (
    REPORT_KEY,
    clean_columns,
    latest_flights,
    rewrite_for_raw_columns,
    with_flight_date,
)
from skyledger.plans.gold import DELAY_CAUSES, GoldTable
from skyledger.plans.incremental import update_gold
from skyledger.plans.refresh import LAYERS, build_full_warehouse
from skyledger.plans.silver import SILVER, build_bronze_silver_warehouse
from skyledger.plans.upserts import replace_rows
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.sources import scratch
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions


class Delivery(NamedTuple):
    """An ingested source file. ``landed_at`` should be timezone-aware."""

    file_name: str
    landed_at: datetime


def _repair_date_expr(text: str) -> str:
    from_slashes = (
        rf"regexp_replace({text}, r'^(\d\d?)/(\d\d?)/(\d{{4}})\z', '$3-$1-$2')"
    )
    date_only = (
        rf"regexp_extract({from_slashes}, r'^(\d{{4}}-\d\d?-\d\d?)( 00:00:00)?\z', 1)"
    )
    padded = rf"regexp_replace({date_only}, r'-(\d)(?!\d)', '-0$1')"
    return f"coalesce(string({parse_date(padded)}), {text})"


def _repair_code_expr(text: str) -> str:
    trimmed = rf"trim(BOTH ' \t\u00A0' FROM {text})"
    return f"translate({trimmed}, '{ascii_lowercase}', '{ascii_uppercase}')"


# Maps each repairable raw column to its repair expression. All repairs are idempotent.
REPAIRS = {
    "flightdate": _repair_date_expr("flightdate"),
    **{
        column: _repair_code_expr(column)
        for column in ("reporting_airline", "origin", "dest")
    },
}
_NEEDS_REPAIR = " OR ".join(f"{column} <> {expr}" for column, expr in REPAIRS.items())


def withdraw(warehouse: Warehouse, delivery: Delivery, airports: DataFrame) -> None:
    """Roll back a delivery from all six tables, leaving its source file in place.

    Bronze is updated last so that a restarted rollback can still identify the affected flights.
    """
    in_file = F.col("source_file").eqNullSafe(delivery.file_name)
    is_withdrawn = in_file & F.col("ingestion_time").eqNullSafe(delivery.landed_at)
    reports = warehouse.read(BRONZE)
    withdrawn = reports.filter(is_withdrawn)
    if batches := collect_partitions(withdrawn, "load_batch"):
        _rebuild_flights(warehouse, withdrawn, reports.filter(~is_withdrawn), airports)
        update_gold(warehouse)
        remaining = warehouse.read(BRONZE, batches).filter(~is_withdrawn)
        warehouse.replace(BRONZE, remaining, batches, rebalance=False)


def find_most_superseding_delivery(reports: DataFrame) -> Delivery | None:
    """Return the delivery that supersedes others for the most flights, breaking ties by recency.

    Most flights have a single report. They are filtered out by key hash first, so the full key and
    delivery are shuffled only for potential duplicates.
    """
    delivery = "struct(unix_micros(ingestion_time) AS micros, source_file) AS delivery"
    key_hash = f"xxhash64({', '.join(REPORT_KEY)}) AS key_hash"
    hashed_reports = with_flight_date(reports).selectExpr(
        *REPORT_KEY, delivery, key_hash
    )
    duplicate_hashes = (
        hashed_reports.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    candidates, _ = split_by_keys(hashed_reports, scratch.materialize(duplicate_hashes))
    # Include the latest delivery as a fallback, even if it supersedes nothing.
    latest = hashed_reports.agg(*named(newest="max(delivery)", oldest="max(delivery)"))
    top = (
        candidates.groupBy(*REPORT_KEY)
        .agg(*named(newest="max(delivery)", oldest="min(delivery)"))
        .drop(*REPORT_KEY)
        .unionByName(latest.filter("newest IS NOT NULL"))
        .groupBy("newest")
        .agg(*named(overruled="count_if(oldest <> newest)"))
        .orderBy(F.desc("overruled"), F.desc("newest"))
        .first()
    )
    if top is None:
        return None
    landed_at = datetime.fromtimestamp(0, timezone.utc) + timedelta(
        microseconds=top.newest.micros
    )
    return Delivery(top.newest.source_file, landed_at)


def repair_reports(reports: DataFrame) -> DataFrame:
    """Normalize recoverable dates in raw reports; trim and uppercase airline and airport codes."""
    return reports.withColumns(
        {column: F.expr(expr) for column, expr in REPAIRS.items()}
    )


def replay_repairs(warehouse: Warehouse, airports: DataFrame) -> DataFrame:
    """Update silver from the repaired reports, rebuilding only the affected flights.

    Flights wrongly deduplicated under a null date are separated, and those split by a malformed
    code are merged. Bronze is unchanged. Returns the ``repaired_reports`` count per new flight key.
    """
    reports = warehouse.read(BRONZE)
    malformed = scratch.materialize(
        reports.filter(_NEEDS_REPAIR).select(
            "flight_number_reporting_airline", *REPAIRS
        )
    )
    repaired = repair_reports(malformed)
    _rebuild_flights(
        warehouse, malformed.unionByName(repaired), repair_reports(reports), airports
    )
    by_flight = clean_columns(repaired, FLIGHT_KEY).groupBy(*FLIGHT_KEY)
    return by_flight.agg(*named(repaired_reports="count(*)"))


def _rebuild_flights(
    warehouse: Warehouse,
    affected_reports: DataFrame,
    reports: DataFrame,
    airports: DataFrame,
) -> None:
    """Rebuild silver rows from ``reports`` for the flight keys in ``affected_reports``."""
    keys = scratch.materialize(
        with_flight_date(affected_reports).select(*REPORT_KEY).distinct()
    )
    flights = latest_flights(filter_by_keys(with_flight_date(reports), keys))
    months = collect_partitions(clean_columns(keys, ["year_month"]), "year_month")
    removed_keys = clean_columns(keys, FLIGHT_KEY)
    replace_rows(
        warehouse, SILVER, months, removed_keys, enrich_with_airports(flights, airports)
    )


@query
def delivery_withdrawal(
    spark: SparkSession, data_dir: str, delivery: Delivery | None = None
) -> DataFrame:
    """Run the pipeline, then roll back a delivery (by default, the one superseding most flights).

    Returns row counts and delay checksums per table and period, to reconcile with a full rebuild.
    """
    warehouse = build_full_warehouse(spark, data_dir)
    delivery = delivery or find_most_superseding_delivery(warehouse.read(BRONZE))
    if delivery:
        withdraw(warehouse, delivery, clean_airports(spark, data_dir))
    delay_columns = {
        BRONZE.name: "arrdelay",
        SILVER.name: "arr_delay",
        DELAY_CAUSES.name: "total_delay_min",
    }

    def summarize_table(table: Table) -> DataFrame:
        period = (
            rewrite_for_raw_columns("year_month")
            if table is BRONZE
            else table.partition_by
        )
        flight_count_expr = (
            table.flights_column if isinstance(table, GoldTable) else "1"
        )
        group_keys = named(
            table_name=quote_literal(table.name),
            period=f"string({period})",
            withdrawn_file=f"string({quote_literal(delivery and delivery.file_name)})",
        )
        aggregates = named(
            row_count="count(*)",
            flights_covered=f"sum({flight_count_expr})",
            delay_checksum=f"sum(abs({delay_columns.get(table.name, 'avg_arr_delay_min')}))",
        )
        return warehouse.read(table).groupBy(*group_keys).agg(*aggregates)

    return reduce(DataFrame.unionByName, map(summarize_table, LAYERS))


@query
def report_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver, then repair malformed dates and codes and replay them into silver.

    Returns every silver row with the number of repaired reports that now match its flight key.
    """
    warehouse = build_bronze_silver_warehouse(spark, data_dir)
    repair_counts = replay_repairs(warehouse, clean_airports(spark, data_dir))
    columns = [
        "source_file",
        "ingestion_time",
        "year_month",
        "arr_delay",
        "is_cancelled",
    ]
    flags = ["dq_unknown_origin_airport", "dq_unknown_dest_airport"]
    silver = warehouse.read(SILVER).select(*FLIGHT_KEY, *columns, *flags)
    return sparse_left_join(silver, repair_counts, FLIGHT_KEY).fillna(
        {"repaired_reports": 0}
    )
