"""Live airline KPIs and data quality alerts from a stream of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import is_finite, named, rounded_percentage
from skyledger.functions.punctuality import FLOWN_ARR_DELAY, LATE, ON_TIME
from skyledger.functions.times import utc_date, year_month
from skyledger.operators.expectations import Rules, count_rule_results
from skyledger.plans.flights import (
    FLIGHT_RULES,
    REPORT_KEY,
    clean_columns,
    select_dedup_columns,
    recency_order,
)
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions
from skyledger.streaming.batches import StateStore, is_applied, start_job

LIVE_AIRLINE_KPIS = Table(
    "live_airline_kpis",
    quality="gold",
    comment="Monthly airline counts and rates as of the last streamed batch",
    partition_by="year_month",
)
QUALITY_ALERTS = Table(
    "daily_quality_alerts",
    quality="gold",
    comment="Failures of each quality rule per landing day, with an alert where they are many",
)

# A rule raises an alert when more than this percentage of a day's reports fail it.
ALERT_PCT = 1

_OUTCOME_COLUMNS = [
    "year_month",
    "airline_code",
    "is_cancelled",
    "arr_delay",
    "delay_bucket",
]
_OUTCOME_STATE = StateStore(
    "newest_outcomes", REPORT_KEY, recency_order(_OUTCOME_COLUMNS), "flight_date"
)

# Each flight's contribution to its airline's monthly totals. Extreme or infinite delays cannot be
# retracted from a floating-point sum, so they are aggregated separately. NaN counts as both
# +Infinity and -Infinity, which sum to NaN.
_IS_EXTREME_DELAY = f"abs(delay) >= 1e9 AND {is_finite('delay')}"
_ADDITIVE_MEASURES = {
    "flights": "1L",
    "cancelled": "bigint(is_cancelled)",
    "late": f"bigint({LATE})",
    "on_time": f"bigint({ON_TIME})",
    "timed": "bigint(delay IS NOT NULL)",
    "minutes": "if(abs(delay) < 1e9, delay, 0)",
    "absurd": f"bigint({_IS_EXTREME_DELAY})",
    "absurd_minutes": f"if({_IS_EXTREME_DELAY}, delay, 0)",
    "endless": "bigint(delay >= double('Infinity'))",
    "bottomless": "bigint(-delay >= double('Infinity'))",
}
_TOTAL_DELAY = """minutes + if(absurd > 0, absurd_minutes, 0)
    + if(endless > 0, double('Infinity'), 0) + if(bottomless > 0, double('-Infinity'), 0)"""


def track_airline_kpis(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly airline KPIs by adding each newer report and retracting the one it supersedes.

    The underlying sums are stored alongside the KPIs in the ``tallies`` column.
    """
    group_columns = ["year_month", "airline_code"]

    def compute_deltas(reports: DataFrame, sign: int) -> DataFrame:
        flights = clean_columns(reports, _OUTCOME_COLUMNS).selectExpr(
            "*", f"{FLOWN_ARR_DELAY} AS delay"
        )
        signed_measures = {
            name: f"{sign} * coalesce({expr}, 0)"
            for name, expr in _ADDITIVE_MEASURES.items()
        }
        return flights.select(*group_columns, *named(**signed_measures))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(warehouse, LIVE_AIRLINE_KPIS, batch_id):
            return
        changes = _OUTCOME_STATE.absorb(warehouse, batch_df, batch_id)
        superseded = changes.filter("previous IS NOT NULL").select(
            *REPORT_KEY, "previous.*"
        )
        measures = compute_deltas(changes, 1).unionByName(
            compute_deltas(superseded, -1)
        )
        affected_months = collect_partitions(changes, year_month("flight_date"))
        if warehouse.exists(LIVE_AIRLINE_KPIS):
            if not affected_months:
                return
            stored_kpis = warehouse.read(LIVE_AIRLINE_KPIS, affected_months)
            measures = measures.unionByName(
                stored_kpis.select(*group_columns, "tallies.*")
            )
        sums = measures.groupBy(*group_columns).agg(
            *named(**{name: f"sum({name})" for name in _ADDITIVE_MEASURES})
        )
        kpis = sums.selectExpr(
            *group_columns,
            "flights AS total_flights",
            "cancelled AS cancelled_flights",
            "late AS delayed_flights",
            f"try_divide({_TOTAL_DELAY}, timed) AS avg_arr_delay_min",
            f"{rounded_percentage('on_time', 'flights')} AS on_time_pct",
            f"struct({', '.join(_ADDITIVE_MEASURES)}) AS tallies",
        )
        warehouse.replace(
            LIVE_AIRLINE_KPIS, kpis, affected_months, notes={"batch_id": batch_id}
        )

    reports = select_dedup_columns(deliveries, _OUTCOME_COLUMNS)
    return start_job("airline_kpis", warehouse, reports, process_batch, every)


def monitor_quality(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    rules: Rules = FLIGHT_RULES,
) -> StreamingQuery:
    """Count rule failures per UTC ingestion date, and alert when their rate exceeds ``ALERT_PCT``.

    Each batch's counts are added to the stored totals. The batch ID is saved in the same
    commit, so a replayed batch is skipped rather than double-counted.
    """
    reports = clean_columns(deliveries).selectExpr(
        f"{utc_date('ingestion_time')} AS landed_date",
        f"array({', '.join(rules.values())}) AS holds",
    )
    rule_exprs = {rule: f"holds[{index}]" for index, rule in enumerate(rules)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(warehouse, QUALITY_ALERTS, batch_id):
            return
        counts = count_rule_results(
            batch_df, rule_exprs, by=["landed_date"]
        ).selectExpr("landed_date", "rule", "passed + failed AS reports", "failed")
        if warehouse.exists(QUALITY_ALERTS):
            counts = warehouse.read(QUALITY_ALERTS).drop("alert").unionByName(counts)
        daily_counts = (
            counts.groupBy("landed_date", "rule")
            .agg(*named(reports="sum(reports)", failed="sum(failed)"))
            .selectExpr("*", f"100 * failed > {ALERT_PCT} * reports AS alert")
        )
        warehouse.replace(QUALITY_ALERTS, daily_counts, notes={"batch_id": batch_id})

    return start_job("quality", warehouse, reports, process_batch, every)
