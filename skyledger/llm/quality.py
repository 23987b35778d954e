"""Quality filters with adaptive thresholds per language and source. Runs entirely in the JVM.

Typical values vary by group: German words are long, and code forums are full of symbols. Each
metric therefore gets a quantile sketch per language and source, and a document fails when it falls
far outside its group's interquartile range (IQR). Unlike a percentile cutoff, this rejects nothing
in a group without outliers.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import quantiles
from skyledger.llm.columns import bind_once, null_to_empty, with_struct_fields
from skyledger.operators.frames import unique_column_name
from skyledger.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small
from skyledger.sources.scratch import materialize


class QualityMetric(NamedTuple):
    """A SQL ratio of the count columns, and the minimum IQR to use for any group.

    Without that minimum, a group whose values are nearly all equal would reject any other value.
    """

    expression: str
    least_spread: float


QUALITY_METRICS = {
    "word_length": QualityMetric("try_divide(word_chars, n_words)", 1.0),
    "symbols_per_word": QualityMetric("try_divide(n_symbols, n_words)", 0.04),
    "duplicate_line_share": QualityMetric("try_divide(n_dup_lines, n_lines)", 0.15),
    "capital_share": QualityMetric("try_divide(n_capitals, word_chars)", 0.1),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
GROUP_COLUMNS = ("lang", "source")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_NGRAM_SIZE = 5


def add_text_counts(docs_df: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each document. All counts are 0 for null or blank text.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    repeated 5-gram. ``base_failed`` flags documents with fewer than 10 words or more than 20% of
    their words in repeated 5-grams, regardless of group.
    """
    text = null_to_empty("text")

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    counts = bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )
    failed_expr = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(docs_df, counts, COUNT_COLUMNS).withColumn(
        "base_failed", F.expr(failed_expr)
    )


def build_metric_sketches(
    counts_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    metrics: Mapping[str, QualityMetric] = QUALITY_METRICS,
) -> DataFrame:
    """Build a sketch per group (``scope``) and metric (``trait``), excluding ``base_failed`` rows.

    Sketches from separate batches can be stored, and their union passed to ``fit_thresholds``.
    """
    values_df = counts_df.filter("NOT base_failed").select(
        _scope_key(group_cols).alias("scope"),
        F.explode(_metric_values(metrics)).alias("trait", "value"),
    )
    return quantiles.build_sketches(values_df, ["scope", "trait"], F.col("value"))


def fit_thresholds(
    sketches_df: DataFrame,
    metrics: Mapping[str, QualityMetric] = QUALITY_METRICS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute the ``limits`` for each ``scope``: a ``low`` and a ``high`` bound per metric.

    The bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A scope with fewer than
    ``min_documents`` falls back to the limits of its merged parent: a source to its language, and
    a language to the whole corpus, which is stored under the empty scope.
    """
    scope = F.col("scope")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(scope)), lambda n: F.slice(scope, 1, n)
    )
    merged_df = quantiles.merge(
        sketches_df.withColumn("scope", F.explode(ancestors)), ["scope", "trait"]
    )
    min_iqrs = _build_metric_map(
        {name: F.lit(metric.least_spread) for name, metric in metrics.items()}
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), min_iqrs[F.col("trait")]
    )
    bounds = F.struct(
        "trait",
        (F.col("lower") - margin).alias("low"),
        (F.col("upper") + margin).alias("high"),
    )
    scope_limits_df = materialize(
        quantiles.estimate_quantiles(
            merged_df, ["scope", "trait"], lower=0.25, upper=0.75
        )
        .groupBy("scope")
        .agg(
            F.max("n").alias("n"), F.sort_array(F.collect_list(bounds)).alias("limits")
        )
    )
    eligible_df = scope_limits_df.filter(
        (F.col("n") >= min_documents) | (F.size(scope) == 0)
    )
    return (
        scope_limits_df.select("scope", F.explode(ancestors).alias("lender"))
        .join(eligible_df.withColumnRenamed("scope", "lender"), "lender")
        .groupBy("scope")
        .agg(F.max_by("limits", F.size("lender")).alias("limits"))
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    metrics: Mapping[str, QualityMetric] = QUALITY_METRICS,
) -> DataFrame:
    """Add a ``kept`` flag and ``failed_traits``, the comma-separated names of the failed metrics.

    Bounds are inclusive. Groups missing from ``thresholds_df`` fall back to the corpus-wide limits.
    """
    thresholds_df = materialize(thresholds_df)
    [size_bytes] = thresholds_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    limits_col = unique_column_name(counts_df, "thresholds")
    lookup_df = thresholds_df.select(F.struct("*").alias(limits_col))
    lookup_df = broadcast_if_small(
        lookup_df, (size_bytes or 0) <= BROADCAST_LIMIT_BYTES
    )
    global_limits = thresholds_df.filter(F.size("scope") == 0).select("limits").scalar()
    violations = bind_once(
        _metric_values(metrics),
        lambda values: F.filter(
            limits_col,
            lambda limit: ~values[limit["trait"]].between(limit["low"], limit["high"]),
        ),
    )
    return (
        counts_df.join(
            lookup_df, _scope_key(group_cols) == F.col(limits_col)["scope"], "left"
        )
        .withColumn(limits_col, F.coalesce(F.col(limits_col)["limits"], global_limits))
        .withColumn("failed_traits", F.concat_ws(",", violations["trait"]))
        .withColumn("kept", F.expr("NOT base_failed AND failed_traits = ''"))
        .drop(limits_col)
    )


def assess_quality(
    counts_df: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Fit thresholds on ``counts_df`` and apply them to it, computing the text counts only once.

    A null language or source forms its own group, and duplicate texts are all counted. Every row
    is returned with a non-null ``kept``. Empty input gives empty output.
    """
    counts_df = materialize(counts_df)
    return apply_thresholds(
        counts_df,
        fit_thresholds(build_metric_sketches(counts_df, group_cols)),
        group_cols,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts. The rest are compared by n-gram text.
    """

    def map_ngrams(func: Callable[[list[Column], Column], Column]) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - (_REPEAT_NGRAM_SIZE - 1), F.lit(0))
        )
        offsets = range(1, _REPEAT_NGRAM_SIZE)
        return F.transform(
            first_words,
            lambda word, i: func([word, *(words[i + offset] for offset in offsets)], i),
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return bind_once(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            compute_union_length,
        )

    def compute_union_length(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, length: acc + length)

    hashes = map_ngrams(lambda ngram, _: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda ngram, i: F.struct(
            F.concat_ws(" ", *ngram).alias("text"), i.alias("start")
        )
    )
    all_distinct = F.size(F.array_distinct(hashes)) > F.size(words) - _REPEAT_NGRAM_SIZE
    return F.when(all_distinct, 0).otherwise(
        bind_once(F.sort_array(ngrams), count_covered_words)
    )


def _scope_key(group_cols: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def _metric_values(metrics: Mapping[str, QualityMetric]) -> Column:
    return _build_metric_map(
        {name: F.expr(metric.expression) for name, metric in metrics.items()}
    )


def _build_metric_map(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
