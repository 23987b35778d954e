"""Count range join matches without materializing the joined pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.tasks import shuffle_partitions


def count_in_range(
    df: DataFrame,
    key: Sequence[str],
    span: int,
    weight_cols: Sequence[str],
    weight_below: str,
    subgroups: str | None = None,
) -> DataFrame:
    """Sum the weights of the points in each probe's time range, and of those below its level.

    ``df`` holds points and probes, distinguished by ``is_probe``. Both have an integer ``time``
    and a ``level``. A probe matches the points with the same key in ``[time, time + span)``.
    It gets ``in_span_<weight>`` for each of ``weight_cols``, and ``below``: the sum of
    ``weight_below`` over matching points whose level is less than the probe's. A null level is
    neither less nor greater than any other. Each probe yields up to two rows of partial sums.

    ``subgroups`` is an array expression. Each row is exploded into one row per element, which is
    returned as ``subgroup`` and extends the key. The explode happens after the shuffle.

    Time is bucketed into blocks of length ``span``, so a probe covers the end of one block and the
    start of the next. Each block is sorted three times and scanned with running sums. Cost scales
    with the number of rows rather than pairs, and a hot key is distributed across tasks by block.
    """
    bucketed = df.selectExpr(
        "*",
        f"int(pmod(time, {span})) AS _offset",
        f"explode(if(is_probe AND time % {span} <> 0, array(0, 1), array(0))) AS _spill",
    ).selectExpr("*", f"floor(time / {span}) + _spill AS _block")
    subgroup_cols = ["subgroup"] if subgroups else []
    if subgroups:
        # An explicit partition count stops Spark from coalescing based on the pre-explode size.
        repartitioned = bucketed.repartition(
            shuffle_partitions(df.sparkSession), "_block", *key
        )
        bucketed = repartitioned.selectExpr("*", f"explode({subgroups}) AS subgroup")
    block_key = ", ".join(["_block", *key, *subgroup_cols])

    def build_range_sum(prefix_sum: str, block_total: str) -> str:
        return f"if(_spill = 1, {prefix_sum}, {block_total} - ({prefix_sum}))"

    def build_point_sum(value: str, window: str, frame_end: str = "CURRENT ROW") -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"sum(if(is_probe, 0L, {value})) OVER ({window} {frame})"

    time_window = f"PARTITION BY {block_key} ORDER BY _offset, is_probe DESC"
    in_span_exprs = [
        build_range_sum(
            build_point_sum(weight, time_window),
            build_point_sum(weight, time_window, "UNBOUNDED FOLLOWING"),
        )
        + f" AS in_span_{weight}"
        for weight in weight_cols
    ]
    block_window = (
        f"({time_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    counted = bucketed.selectExpr(
        "*",
        *in_span_exprs,
        f"max(if(is_probe, level, NULL)) OVER {block_window} AS _highest_probe",
    )
    has_matches = " OR ".join(f"in_span_{weight} <> 0" for weight in weight_cols)
    pruned = counted.filter(f"if(is_probe, {has_matches}, level < _highest_probe)")

    # With rows ordered by level, one running sum per offset would cover every probe. Square-root
    # decomposition of the offset into coarse and fine digits needs only 2 * sqrt(span) sums.
    base = math.isqrt(span - 1) + 1
    decomposed = pruned.selectExpr(
        "*", f"int(_offset div {base}) AS _coarse", f"_offset % {base} AS _fine"
    )

    def build_prefix_sums(digit_col: str, partition_by: str) -> str:
        window = (
            f"PARTITION BY {partition_by} ORDER BY level NULLS FIRST, is_probe DESC"
        )
        sums = (
            build_point_sum(f"if({digit_col} <= {n}, {weight_below}, 0L)", window)
            for n in range(base)
        )
        return f"array(0L, {', '.join(sums)})"

    summed = decomposed.selectExpr(
        "*",
        f"{build_prefix_sums('_coarse', block_key)} AS _under_coarse",
        f"{build_prefix_sums('_fine', f'{block_key}, _coarse')} AS _under_fine",
    )
    below_expr = build_range_sum(
        "_under_coarse[_coarse] + _under_fine[_fine]", f"_under_coarse[{base}]"
    )
    return summed.filter("is_probe").selectExpr(
        *df.columns,
        *subgroup_cols,
        *(f"in_span_{weight}" for weight in weight_cols),
        f"{below_expr} AS below",
    )
