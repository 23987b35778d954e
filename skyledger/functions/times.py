"""Date and time expressions that are independent of the session time zone.

A *local minute* is the number of minutes since 1970-01-01 00:00 in an airport's local time. It is
timezone-naive, so every day has exactly 1440 minutes.
"""

MINUTES_PER_DAY = 1440

# A westbound flight's local arrival time may precede its departure time by up to this many minutes.
# A larger difference means a next-day arrival.
_SAME_DAY_CLOCK_GAIN = 120

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: str) -> str:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is not a valid date."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"


def year_month(date: str) -> str:
    """Format a date as a yyyy-MM key."""
    return f"substring_index(string({date}), '-', 2)"


def to_month_index(date: str) -> str:
    """Convert a date to a sequential calendar month index."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def hhmm_to_minutes(hhmm: str) -> str:
    """Convert HHMM to minutes after midnight without validation: 2400 gives 1440, 1275 gives 795."""
    return f"try_cast({hhmm} div 100 * 60 + {hhmm} % 100 AS int)"


def day_start_minute(date: str) -> str:
    """Return the local minute at the start of a date."""
    return f"(unix_date({date}) * {MINUTES_PER_DAY}L)"


def to_local_date(local_minute: str) -> str:
    """Convert a local minute to a date."""
    return f"date_from_unix_date(int(floor(({local_minute}) / {MINUTES_PER_DAY})))"


def to_local_timestamp(local_minute: str) -> str:
    """Convert a local minute to a ``TIMESTAMP_NTZ``."""
    return (
        f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({local_minute}) * INTERVAL 1 MINUTE)"
    )


def to_local_minute(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to a local minute."""
    return f"({day_start_minute(f'date({timestamp})')} + hour({timestamp}) * 60 + minute({timestamp}))"


# Scheduled times of a typed flight record in local minutes; null if the date or a time is invalid.
SCHEDULED_DEPARTURE = f"""
    CASE WHEN crs_dep_min >= 0 AND crs_dep_min <= {MINUTES_PER_DAY}
    THEN {day_start_minute("flight_date")} + crs_dep_min END"""
SCHEDULED_ARRIVAL = f"""
    CASE WHEN crs_dep_min >= 0 AND crs_dep_min <= {MINUTES_PER_DAY}
        AND crs_arr_min >= 0 AND crs_arr_min <= {MINUTES_PER_DAY}
    THEN {day_start_minute("flight_date")} + crs_arr_min
        + if(crs_dep_min - crs_arr_min > {_SAME_DAY_CLOCK_GAIN}, {MINUTES_PER_DAY}, 0) END"""
