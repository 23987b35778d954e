"""Aircraft rotation analytics: utilization, turnarounds and delay propagation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import label_of_greatest, named
from skyledger.functions.punctuality import FLOWN, HAS_AIRCRAFT
from skyledger.functions.routes import PLAUSIBLE_DISTANCE
from skyledger.functions.times import (
    MINUTES_PER_DAY,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
)
from skyledger.operators.timeline import add_overlapping_slices
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.schema import CAUSE_COLUMNS, CAUSES, FLIGHT_KEY

# Maximum scheduled ground time that counts as a turnaround.
MAX_GROUND_MINUTES = 360

# Partition each aircraft's legs by week to limit skew when a placeholder tail number accounts for
# a large share of all flights.
SLICE_MINUTES = 7 * MINUTES_PER_DAY

LEG_COLUMNS = (
    "tail_number",
    "crs_dep_min",
    "crs_arr_min",
    "is_cancelled",
    "dep_delay",
    "arr_delay",
)

_ROTATION_WINDOW = (
    f"PARTITION BY tail_number, time_slice ORDER BY departure, {', '.join(FLIGHT_KEY)}"
)


def link_inbound_legs(
    flights: DataFrame, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Return flown legs with the aircraft's previous leg (``inbound``) and a turnaround flag.

    A leg is scheduled for at most a day, which bounds the lookback needed to find a turnaround.
    ``inbound`` is only reliable within that lookback.
    """
    legs = (
        flights.filter(f"{FLOWN} AND {HAS_AIRCRAFT}")
        .selectExpr(
            "*",
            f"{SCHEDULED_DEPARTURE} AS departure",
            f"{SCHEDULED_ARRIVAL} AS arrival",
        )
        .filter("departure IS NOT NULL")
    )
    lookback_minutes = MINUTES_PER_DAY + MAX_GROUND_MINUTES
    inbound = (
        "struct(flight_number, origin_code, dest_code, departure, arrival, arr_delay)"
    )
    is_turnaround = f"""trim(inbound.dest_code) = trim(origin_code)
        AND departure - inbound.arrival BETWEEN 0 AND {MAX_GROUND_MINUTES}"""
    return (
        add_overlapping_slices(
            legs, "departure", slice_minutes, look_back=lookback_minutes
        )
        .selectExpr("*", f"lag({inbound}) OVER ({_ROTATION_WINDOW}) AS inbound")
        .filter("NOT is_copy")
        .selectExpr("*", f"({is_turnaround}) IS TRUE AS is_turnaround")
    )


def compute_turnarounds(
    flights: DataFrame, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Compute scheduled and actual ground time for each turnaround."""
    return (
        link_inbound_legs(flights, slice_minutes)
        .filter("is_turnaround")
        .selectExpr(
            *FLIGHT_KEY,
            "tail_number",
            "inbound.flight_number AS inbound_flight_number",
            "inbound.origin_code AS inbound_origin_code",
            "inbound.arr_delay AS inbound_arr_delay",
            "dep_delay",
            "int(departure - inbound.arrival) AS scheduled_ground_min",
            "departure - inbound.arrival + dep_delay - inbound.arr_delay AS actual_ground_min",
        )
    )


def find_rotation_breaks(flights: DataFrame) -> DataFrame:
    """Find legs that conflict with the aircraft's previous leg, if it left at most a day earlier.

    ELSEWHERE: the previous leg's destination differs from this leg's origin.
    OVERLAP: this leg is scheduled to depart before the previous leg's scheduled arrival.
    """
    break_type = """CASE WHEN trim(inbound.dest_code) <> trim(origin_code) THEN 'ELSEWHERE'
        WHEN trim(inbound.dest_code) = trim(origin_code) AND departure < inbound.arrival
        THEN 'OVERLAP' END"""
    return (
        link_inbound_legs(flights)
        .filter(f"departure - inbound.departure <= {MINUTES_PER_DAY}")
        .selectExpr(
            *FLIGHT_KEY,
            "tail_number",
            f"{break_type} AS problem",
            "inbound.flight_number AS inbound_flight_number",
            "inbound.dest_code AS inbound_dest_code",
        )
        .filter("problem IS NOT NULL")
    )


def trace_delay_propagation(
    flights: DataFrame, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Return the root flight, root cause and knock-on totals of each late-aircraft delay chain.

    Chains are pre-aggregated into segments within each time slice. Only a slice's first and last
    segments can belong to a longer chain, so only those are merged across the aircraft's history.
    """
    primary_causes = {
        cause.upper(): f"{cause}_delay" for cause in CAUSES if cause != "late_aircraft"
    }
    has_cause = f"greatest({', '.join(primary_causes.values())}) > 0"
    root_cause = (
        f"if({has_cause}, {label_of_greatest(primary_causes)}, 'UNKNOWN') AS root_cause"
    )
    root = f"struct({', '.join(FLIGHT_KEY)}, tail_number, arr_delay, {root_cause})"

    def count_roots_through(frame_end: str) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"count_if(NOT inherits) OVER ({_ROTATION_WINDOW} {frame})"

    segments = (
        link_inbound_legs(flights, slice_minutes)
        .selectExpr(
            "*", "(is_turnaround AND late_aircraft_delay > 0) IS TRUE AS inherits"
        )
        .selectExpr(
            "*",
            f"{count_roots_through('CURRENT ROW')} AS piece",
            f"{count_roots_through('UNBOUNDED FOLLOWING')} AS last_piece",
            f"lead(inherits, 1, true) OVER ({_ROTATION_WINDOW}) AS may_have_heir",
        )
        .filter("inherits OR may_have_heir")
        .groupBy("tail_number", "time_slice", "piece", "last_piece")
        .agg(
            *named(
                root=f"max(if(inherits, NULL, {root}))",
                heirs="count_if(inherits)",
                minutes="sum(if(inherits, late_aircraft_delay, NULL))",
            )
        )
    )
    forward_filled_root = """last(root, true) OVER (
        PARTITION BY tail_number, if(piece IN (0, last_piece), NULL, time_slice)
        ORDER BY time_slice, piece ROWS UNBOUNDED PRECEDING)"""
    return (
        segments.selectExpr(f"{forward_filled_root} AS root", "heirs", "minutes")
        .filter("heirs > 0")
        .groupBy("root")
        .agg(*named(knock_on_flights="sum(heirs)", knock_on_minutes="sum(minutes)"))
        .selectExpr("root.*", "knock_on_flights", "knock_on_minutes")
    )


def compute_monthly_utilization(flights: DataFrame) -> DataFrame:
    """Compute legs, active days, hours, miles and the main airline per aircraft and month."""
    by_airline = (
        flights.filter(f"{FLOWN} AND {HAS_AIRCRAFT} AND flight_date IS NOT NULL")
        .groupBy("tail_number", "year_month", "airline_code")
        .agg(
            *named(
                legs="count(*)",
                day_bits="bit_or(shiftleft(1L, dayofmonth(flight_date)))",
                block_minutes="sum(actual_elapsed_time)",
                air_minutes="sum(air_time)",
                miles=f"sum(if({PLAUSIBLE_DISTANCE}, distance, NULL))",
            )
        )
    )
    sort_key = "nvl2(airline_code, struct(-legs, airline_code), NULL)"
    return by_airline.groupBy("tail_number", "year_month").agg(
        *named(
            main_airline=f"min_by(airline_code, {sort_key})",
            legs="sum(legs)",
            active_days="bigint(bit_count(bit_or(day_bits)))",
            block_hours="sum(block_minutes) / 60",
            air_hours="sum(air_minutes) / 60",
            miles="sum(miles)",
        )
    )


@query
def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled and actual ground time between an aircraft's arrival and next departure.

    Returns one row per turnaround, with the inbound arrival delay and outbound departure delay.
    """
    return compute_turnarounds(load_flights(spark, data_dir, *LEG_COLUMNS))


@query
def rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible leg sequences, which indicate missing flights or incorrect tail numbers."""
    return find_rotation_breaks(load_flights(spark, data_dir, *LEG_COLUMNS))


@query
def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late-aircraft delay minutes to their root causes.

    Returns one row per flight that started a delay chain, with its delay cause and the chain's
    knock-on totals.
    """
    return trace_delay_propagation(
        load_flights(spark, data_dir, *LEG_COLUMNS, *CAUSE_COLUMNS)
    )


@query
def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization metrics per aircraft and month."""
    columns = [
        "tail_number",
        "is_cancelled",
        "actual_elapsed_time",
        "air_time",
        "distance",
    ]
    return compute_monthly_utilization(load_flights(spark, data_dir, *columns))
