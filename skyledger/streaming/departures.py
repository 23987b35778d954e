"""Sliding windows per airport and duty sessions per aircraft, in local time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import all_not_null, named
from skyledger.functions.punctuality import FLOWN, HAS_AIRCRAFT
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    SCHEDULED_DEPARTURE,
    to_local_date,
    to_local_minute,
    to_local_timestamp,
)
from skyledger.operators.frames import cached
from skyledger.operators.joins import filter_by_keys
from skyledger.operators.timeline import merge_intervals
from skyledger.plans.flights import clean_columns
from skyledger.plans.upserts import replace_rows
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions
from skyledger.streaming.batches import StateStore, is_applied, start_job

AIRPORT_WINDOWS = Table(
    "airport_departure_windows",
    quality="gold",
    comment="Departures per airport in three-hour windows that start at every full hour",
    partition_by="day",
)
DUTY_SESSIONS = Table(
    "aircraft_duty_sessions",
    quality="gold",
    comment="Each aircraft's duty periods, under the day of their first departure",
    partition_by="day",
)

WINDOW_HOURS = 3

# A longer gap than this between an aircraft's departures ends its duty session.
REST_MINUTES = 360

_DAY = to_local_date("departure")
_FLIGHT_STATE = StateStore(
    "airport_departures", [*FLIGHT_KEY, "departure"], ["worst_dep_delay"], _DAY
)
_AIRCRAFT_STATE = StateStore(
    "aircraft_departures", ["tail_number", "departure"], ["worst_dep_delay"], _DAY
)

# A previously seen departure is not counted again; it can only raise the maximum delay.
_NEW_DEPARTURES = "if(previous IS NULL, 1L, 0L) AS departures"


def track_airport_windows(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window departure counts per airport. Duplicates and corrections count once."""
    hour_start = "floor(departure / 60) * 60"
    window_starts = f"explode(sequence({hour_start} - {60 * (WINDOW_HOURS - 1)}, {hour_start}, 60)) AS start"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(warehouse, AIRPORT_WINDOWS, batch_id):
            return
        changes = _FLIGHT_STATE.absorb(warehouse, batch_df, batch_id)
        counts = changes.selectExpr("*", window_starts).selectExpr(
            "trim(origin_code) AS airport_code",
            f"{to_local_timestamp('start')} AS window_start",
            _NEW_DEPARTURES,
            "worst_dep_delay",
            f"{to_local_date('start')} AS day",
        )
        affected_days = collect_partitions(counts, "day")
        if warehouse.exists(AIRPORT_WINDOWS):
            if not affected_days:
                return
            counts = counts.unionByName(warehouse.read(AIRPORT_WINDOWS, affected_days))
        windows = (
            counts.groupBy("airport_code", "window_start", "day")
            .agg(
                *named(
                    departures="sum(departures)", worst_dep_delay="max(worst_dep_delay)"
                )
            )
            .select(*counts.columns)
        )
        warehouse.replace(
            AIRPORT_WINDOWS, windows, affected_days, notes={"batch_id": batch_id}
        )

    departures = _extract_departures(
        deliveries, _FLIGHT_STATE, all_not_null("origin_code")
    )
    return start_job("airport_windows", warehouse, departures, process_batch, every)


def track_duty_sessions(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain duty sessions per aircraft, merging sessions bridged by a late-arriving report."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(warehouse, DUTY_SESSIONS, batch_id):
            return
        intervals = _AIRCRAFT_STATE.absorb(warehouse, batch_df, batch_id).selectExpr(
            "tail_number",
            "departure AS start",
            "departure AS finish",
            _NEW_DEPARTURES,
            "worst_dep_delay",
        )
        longest_minutes = warehouse.notes(DUTY_SESSIONS).get("longest_minutes", 0)
        if warehouse.exists(DUTY_SESSIONS):
            intervals = intervals.unionByName(
                _read_affected_sessions(warehouse, intervals, longest_minutes)
            )
        with cached(intervals), cached(_merged(intervals)) as sessions:
            [batch_longest_minutes] = sessions.selectExpr(
                "coalesce(max(finish - start), 0)"
            ).first()
            unmerged = _to_stored_schema(intervals)
            replace_rows(
                warehouse,
                DUTY_SESSIONS,
                collect_partitions(unmerged, "day"),
                removed_keys=unmerged.select("tail_number", "first_departure"),
                added=_to_stored_schema(sessions),
                notes={
                    "batch_id": batch_id,
                    "longest_minutes": max(longest_minutes, batch_longest_minutes),
                },
            )

    departures = _extract_departures(
        deliveries, _AIRCRAFT_STATE, f"{FLOWN} AND {HAS_AIRCRAFT}"
    )
    return start_job("duty_sessions", warehouse, departures, process_batch, every)


def _extract_departures(
    deliveries: DataFrame, state_store: StateStore, condition: str
) -> DataFrame:
    return (
        clean_columns(deliveries)
        .selectExpr("*", f"{SCHEDULED_DEPARTURE} AS departure")
        .filter(f"departure IS NOT NULL AND {condition}")
        .selectExpr(*state_store.key, "dep_delay AS worst_dep_delay")
    )


def _read_affected_sessions(
    warehouse: Warehouse, changes: DataFrame, longest_minutes: int
) -> DataFrame:
    """Read the stored sessions within ``REST_MINUTES`` of a day with changes for their aircraft.

    No other sessions can be affected. The longest session duration bounds the partition lookback.
    """
    aircraft_days = changes.selectExpr(
        "tail_number", f"{to_local_date('start')} AS day"
    ).distinct()
    changed_days = [
        date.fromisoformat(day).toordinal()
        for day in collect_partitions(aircraft_days, "day")
    ]
    day_offsets = range(-2 - longest_minutes // MINUTES_PER_DAY, 2)
    candidate_days = {day + offset for day in changed_days for offset in day_offsets}
    stored_partitions = warehouse.current(DUTY_SESSIONS).partitions
    days_to_read = {
        day
        for day in stored_partitions
        if date.fromisoformat(day).toordinal() in candidate_days
    }
    date_bounds = to_local_date(f"start - {REST_MINUTES}"), to_local_date(
        f"finish + {REST_MINUTES}"
    )
    sessions = warehouse.read(DUTY_SESSIONS, days_to_read).selectExpr(
        "tail_number",
        f"{to_local_minute('first_departure')} AS start",
        f"{to_local_minute('last_departure')} AS finish",
        "departures",
        "worst_dep_delay",
    )
    sessions_by_day = sessions.selectExpr(
        "*", f"explode(sequence({', '.join(date_bounds)})) AS day"
    )
    return filter_by_keys(sessions_by_day, aircraft_days).drop("day").distinct()


def _merged(intervals: DataFrame) -> DataFrame:
    aggregations = {"departures": "sum", "worst_dep_delay": "max"}
    return merge_intervals(
        intervals, ["tail_number"], REST_MINUTES, 7 * MINUTES_PER_DAY, **aggregations
    )


def _to_stored_schema(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "tail_number",
        f"{to_local_timestamp('start')} AS first_departure",
        f"{to_local_timestamp('finish')} AS last_departure",
        "departures",
        "worst_dep_delay",
        f"{to_local_date('start')} AS day",
    )
