"""Point-in-time URL filtering against blocklists and allowlists that change over time.

A site that was listed last year may have been harmless when it was crawled, or vice versa. Dated
list entries are therefore converted to validity intervals and as-of joined to captures on fetch
time. A pattern is a domain with an optional path: ``example.org/ads`` matches that domain and its
subdomains, at ``/ads`` and below. Scheme, port, query and host case are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import unique_column_name
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import materialize

MATCH_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*\]|[^/?#\\:\s]*)[^/?#]*([^?#\s]*)"
)
# Sentinel for open-ended intervals, in epoch microseconds (beyond the year 9999).
_END_OF_TIME = 2**59
_BITS_PER_SCALE = 5


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` validity intervals for each list and pattern.

    ``entries`` has ``list_name``, ``pattern``, ``dated_at`` and an ``action``: ``block``, ``allow``
    or ``remove``. An entry is valid until the list's next entry for the pattern, and ``valid_to`` is
    null if there is none. For equal timestamps, precedence is ``remove``, ``block``, then ``allow``.
    Entries without a date, a host or one of these actions are ignored.

    The next entry is looked up within the same day, falling back to the first entry of a later day.
    This avoids skew: no task holds the full history of a frequently changing pattern.
    """
    pattern = F.concat(_extract_host("pattern"), _path("pattern")).alias("pattern")
    changes = materialize(
        entries.filter(
            "dated_at IS NOT NULL AND action IN ('block', 'allow', 'remove')"
        )
        .filter(_extract_host("pattern") != "")
        .groupBy(
            F.struct("list_name", pattern).alias("entry"),
            F.col("dated_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max("action").alias("action"))
        .withColumn("day", F.expr("unix_seconds(valid_from) div 86400"))
    )
    within_day = Window.partitionBy("entry", "day").orderBy("valid_from")
    across_days = Window.partitionBy("entry").orderBy("day")
    first_changes = changes.groupBy("entry", "day").agg(
        F.min("valid_from").alias("first")
    )
    next_changes = first_changes.select(
        "entry", "day", F.lead("first").over(across_days).alias("later")
    )
    return (
        changes.withColumn("next", F.lead("valid_from").over(within_day))
        .filter("action <> 'remove'")
        .join(next_changes, ["entry", "day"])
        .selectExpr(
            "entry.*", "action", "valid_from", "coalesce(next, later) AS valid_to"
        )
    )


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best matching entry, if any, for each ``url`` and ``fetched_at``.

    Among the entries valid at fetch time, the longest domain takes precedence, then the longest
    path, so an ``allow`` can exempt part of a blocked site. Ties go to ``block``, then to the
    greatest list name. A capture without a fetch time or a host matches nothing and is not blocked.
    Returns exactly one row per input capture, even if captures or entries are duplicated.
    """
    bucketed_intervals = materialize(
        _bucket_intervals(build_validity_intervals(entries))
    )
    lookup_keys = _build_lookup_keys(
        captures, bucketed_intervals.select("labels", "depth", "scale").distinct()
    )
    valid_at_fetch = (
        "fetched_at >= valid_from AND (fetched_at < valid_to OR valid_to IS NULL)"
    )
    best_match = F.max(F.struct("labels", "depth", "action", *MATCH_COLUMNS))
    match_col = unique_column_name(captures, "match")
    matches = (
        lookup_keys.join(
            broadcast_if_small(bucketed_intervals), ["pattern", "scale", "cell"]
        )
        .filter(valid_at_fetch)
        .groupBy("url", "fetched_at")
        .agg(best_match.alias("entry"))
        .select(F.struct("url", "fetched_at", "entry.*").alias(match_col))
    )
    join_condition = F.expr(
        f"url = {match_col}.url AND timestamp(fetched_at) = {match_col}.fetched_at"
    )
    return (
        captures.join(materialize(matches), join_condition, "left")
        .withColumn("blocked", F.col(match_col)["action"].eqNullSafe("block"))
        .withColumns({name: F.col(match_col)[name] for name in MATCH_COLUMNS})
        .drop(match_col)
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps at the finest scale it fits.

    Bucket width grows 32-fold per scale, and a list's intervals for a pattern don't overlap, so a
    lookup checks at most a few dozen of them regardless of history length.
    """
    start = "unix_micros(valid_from)"
    end = f"coalesce(unix_micros(valid_to), {_END_OF_TIME}L)"
    return intervals.selectExpr(
        "*",
        "size(split(substring_index(pattern, '/', 1), '[.]')) AS labels",
        "regexp_count(pattern, '/') AS depth",
        f"int(ceil(log2({end} - {start}) / {_BITS_PER_SCALE})) * {_BITS_PER_SCALE} AS scale",
    ).selectExpr(
        "*",
        f"explode(sequence(shiftright({start}, scale), shiftright({end} - 1, scale))) AS cell",
    )


def _build_lookup_keys(captures: DataFrame, key_shapes: DataFrame) -> DataFrame:
    """Build each capture's join keys, one per (labels, depth, scale) combination in the lists."""
    shapes_subquery = key_shapes.select(F.collect_list(F.struct("*"))).scalar()
    keys_expr = """transform(shapes, shape -> named_struct(
        'pattern',
        substring_index(host, '.', -shape.labels) || substring_index(path, '/', shape.depth + 1),
        'scale', shape.scale,
        'cell', shiftright(unix_micros(fetched_at), shape.scale)))"""
    return (
        captures.selectExpr("url", "timestamp(fetched_at) AS fetched_at")
        .dropna()
        .withColumns(
            {
                "host": _extract_host("url"),
                "path": _path("url"),
                "shapes": shapes_subquery,
            }
        )
        .selectExpr("url", "fetched_at", f"inline({keys_expr})")
    )


def _extract_host(url_col: str) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), F.lit("."))


def _path(url_col: str) -> Column:
    return F.rtrim(
        F.regexp_replace(F.regexp_extract(url_col, _URL_PATTERN, 2), "//+", "/"),
        F.lit("/"),
    )
