"""Time series operators that partition by time slice, so no task holds all rows of a key.

Times are integers, such as minutes, and must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named
from skyledger.operators.joins import null_safe_join


def add_overlapping_slices(
    df: DataFrame, time_col: str, width: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``time_slice``, replicating rows near a boundary into the slices whose windows need them.

    A window partitioned by key and ``time_slice`` whose frame stays within ``look_back`` and
    ``look_ahead`` then gives the same result as one partitioned by key alone, for every row whose
    ``is_copy`` is false.
    """
    first_slice = f"floor(({time_col} - {look_ahead}) / {width})"
    last_slice = f"floor(({time_col} + {look_back}) / {width})"
    sliced = df.selectExpr(
        "*", f"explode(sequence({first_slice}, {last_slice})) AS time_slice"
    )
    return sliced.selectExpr(
        "*", f"time_slice <> floor({time_col} / {width}) AS is_copy"
    )


def forward_asof_join(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    *,
    seeks: str,
    offers: str,
    payload: Sequence[str],
    width: int,
) -> DataFrame:
    """Perform a forward as-of self-join on ``df``, with unbounded look-ahead.

    Returns the rows that satisfy ``seeks``, with a struct ``next``: the time and ``payload`` of the
    key's first strictly later row that satisfies ``offers``. Ties are broken by smallest payload.
    Rows are first aggregated to one per key and time, so a window holds at most ``width`` rows.
    The match comes from the same slice if possible, else from the first later slice that has one.
    """
    key_sql = ", ".join(key)
    candidate_expr = f"if({offers}, struct({time_col}, {', '.join(payload)}), NULL)"
    sliced = (
        df.groupBy(*key, time_col)
        .agg(*named(_offer=f"min({candidate_expr})", _sought=f"any({seeks})"))
        .selectExpr("*", f"floor({time_col} / {width}) AS _slice")
    )
    forward_frame = "DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    same_slice_matches = sliced.selectExpr(
        "*",
        f"min(_offer) OVER (PARTITION BY {key_sql}, _slice ORDER BY {time_col} {forward_frame}) AS _nearby",
    )
    later_slice_matches = (
        sliced.groupBy(*key, "_slice")
        .agg(*named(_offer="min(_offer)"))
        .selectExpr(
            *key,
            "_slice",
            f"min(_offer) OVER (PARTITION BY {key_sql} ORDER BY _slice {forward_frame}) AS _beyond",
        )
    )
    joined = null_safe_join(
        same_slice_matches.filter("_sought"),
        later_slice_matches,
        [*key, "_slice"],
        "left",
    )
    matches = joined.selectExpr(*key, time_col, "coalesce(_nearby, _beyond) AS next")
    return null_safe_join(df.filter(seeks), matches, [*key, time_col], "left")


def assign_run_ids(periods: DataFrame, key: Sequence[str], position: str) -> DataFrame:
    """Add ``run``, an ID shared by a key's rows with consecutive positions (gaps and islands).

    ``periods`` must hold one row per key and calendar period, which bounds the window size.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {position})"
    )
    return periods.selectExpr("*", f"{position} - {row_number} AS run")


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], gap: int, width: int, **aggregations: str
) -> DataFrame:
    """Merge each key's intervals, ``start`` to ``finish``, that are at most ``gap`` apart.

    ``aggregations`` maps each remaining column to its aggregate function, such as sum or max.
    Intervals are merged within slices first, so the row count in the second pass, over the whole
    key, depends on the length of the time range rather than on the data volume.
    """

    def merge(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {', '.join(group_cols)} ORDER BY start"
        prev_max_finish = f"max(finish) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        agg_exprs = {
            column: f"{function}({column})" for column, function in aggregations.items()
        }
        return (
            df.selectExpr("*", f"start - {prev_max_finish} > {gap} AS _opens")
            .selectExpr("*", f"count_if(_opens) OVER ({window}) AS _merged")
            .groupBy(*group_cols, "_merged")
            .agg(*named(start="min(start)", finish="max(finish)", **agg_exprs))
            .selectExpr(*key, "start", "finish", *aggregations)
        )

    sliced = intervals.selectExpr("*", f"floor(start / {width}) AS _slice")
    return merge(merge(sliced, [*key, "_slice"]), key)
