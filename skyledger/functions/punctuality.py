"""Flight status predicates and punctuality measures shared across reports."""

from collections.abc import Iterable

from pyspark.sql import Column

from skyledger.functions.expressions import (
    named,
    quote_literal,
    rounded_percentage,
    total,
)
from skyledger.functions.sketches import approx_percentiles

# Late and severe arrival thresholds, and the allowed gap between a delay and the sum of its causes.
LATE_THRESHOLD_MINUTES = 15
SEVERE_THRESHOLD_MINUTES = 60
CAUSE_TOLERANCE_MINUTES = 5

# Delay buckets for non-cancelled flights, in order of increasing severity.
DELAY_BUCKETS = ("EARLY", "ON_TIME", "MINOR_DELAY", "MAJOR_DELAY", "SEVERE_DELAY")

# A flight with a null is_cancelled counts as neither cancelled nor flown.
FLOWN = "(NOT is_cancelled)"
LATE = f"({FLOWN} AND arr_delay > {LATE_THRESHOLD_MINUTES})"
ON_TIME = "(delay_bucket IN ('EARLY', 'ON_TIME'))"
WITHIN_15 = f"({FLOWN} AND arr_delay <= {LATE_THRESHOLD_MINUTES})"
BEHIND_SCHEDULE = f"({FLOWN} AND arr_delay > 0)"
DISRUPTED = f"(is_cancelled OR {LATE})"
HAS_AIRCRAFT = "(tail_number <> '')"
FLOWN_ARR_DELAY = f"if({FLOWN}, arr_delay, NULL)"
FLOWN_DEP_DELAY = f"if({FLOWN}, dep_delay, NULL)"

# Aggregate definitions shared by all reports. Rate denominators include cancelled flights.
MEASURES = {
    "total_flights": "count(*)",
    "cancelled_flights": "count_if(is_cancelled)",
    "late_flights": f"count_if({LATE})",
    "disrupted_flights": f"count_if({DISRUPTED})",
    "avg_arr_delay_min": f"avg({FLOWN_ARR_DELAY})",
    "avg_dep_delay_min": f"avg({FLOWN_DEP_DELAY})",
    "p95_arr_delay": approx_percentiles(FLOWN_ARR_DELAY, 0.95)[0],
    "on_time_pct": rounded_percentage(f"count_if({ON_TIME})", "count(*)"),
    "delay_rate_pct": rounded_percentage(f"count_if({LATE})", "count(*)"),
    "cancellation_rate_pct": rounded_percentage("count_if(is_cancelled)", "count(*)"),
}


def build_measures(*names: str, **custom_measures: str) -> list[Column]:
    """Build aggregate columns for ``names`` in ``MEASURES``, followed by ``custom_measures``."""
    return named(**{name: MEASURES[name] for name in names}, **custom_measures)


def delay_bucket(cancelled: str, delay: str, unknown: str = "SEVERE_DELAY") -> str:
    """Return a flight's delay bucket, or ``unknown`` for a null delay, such as on a diversion."""
    return f"""CASE
        WHEN {cancelled} THEN 'CANCELLED'
        WHEN {delay} IS NULL THEN {quote_literal(unknown)}
        WHEN {delay} < 0 THEN 'EARLY'
        WHEN {delay} = 0 THEN 'ON_TIME'
        WHEN {delay} <= {LATE_THRESHOLD_MINUTES} THEN 'MINOR_DELAY'
        WHEN {delay} <= {SEVERE_THRESHOLD_MINUTES} THEN 'MAJOR_DELAY'
        ELSE 'SEVERE_DELAY' END"""


def cause_mismatch(cancelled: str, delay: str, causes: Iterable[str]) -> str:
    """Flag delayed, flown flights whose causes don't sum to the delay within tolerance. Never null."""
    exceeds_tolerance = f"abs({total(causes)} - {delay}) > {CAUSE_TOLERANCE_MINUTES}"
    return f"(NOT ({cancelled}) AND {delay} > 0 AND {exceeds_tolerance}) IS TRUE"


def cancel_code_mismatch(cancelled: str, code: str) -> str:
    """Flag cancelled flights without a reason code and flown flights with one. Never null."""
    return f"({cancelled}) <=> ({code} IS NULL)"
