"""Interpolated Kneser-Ney character models, trained in Spark and stored as sorted hash arrays.

Text is normalized to lowercase letters, with each run of other characters collapsed to a separator.
An n-gram's hash packs its symbols into 15 bits each. No symbol is 0, so hashes of different orders
never collide, and shifting or masking a hash gives the hash of its context or suffix.

Models are not pruned. Those too large to broadcast stay in a table, which is joined to each block
of texts to fetch the entries it needs. Both strategies produce the same scores.
"""

import functools
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty, with_struct_fields
from skyledger.operators.frames import unique_column_name
from skyledger.sources.scratch import materialize

ORDER = 4
SYMBOL_BITS = 15

_SEPARATOR_SYMBOL = 1
# Approximate number of n-grams a task processes at a time.
_BLOCK_SIZE = 500_000
# Target for block length times model count, since the join returns each n-gram once per model.
_JOINED_BLOCK_SIZE = 1_000_000
_SEGMENT_SYMBOLS = 200


class ModelScores(NamedTuple):
    """Scores for a batch of texts under a set of models.

    ``bits`` is the cross-entropy in bits per symbol, indexed by text and model. ``excess`` is each
    text's bits per symbol above the baseline, using the best model for each segment.
    """

    lengths: np.ndarray
    bits: np.ndarray
    excess: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities of observed n-grams and backoff weights of their contexts."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        result = np.full(len(ngrams), 1 / (2**SYMBOL_BITS - 1))
        for order in range(1, ORDER + 1):
            suffixes = ngrams & _ngram_mask(order)
            result *= _look_up(
                self.contexts, self.backoffs, suffixes >> SYMBOL_BITS, 1.0
            )
            result += _look_up(self.grams, self.shares, suffixes, 0.0)
        return result


@dataclass(frozen=True)
class StoredModels(Mapping[str, CharacterModel]):
    """A table-backed mapping from language to model. Indexing collects that model to the driver.

    ``entries`` has ``lang``, ``key`` and ``value`` columns. A row holds either an n-gram hash and
    its discounted probability, or the bitwise complement of a context hash and its backoff weight.
    """

    languages: tuple[str, ...]
    entries: DataFrame

    def __getitem__(self, language: str) -> CharacterModel:
        if language not in self.languages:
            raise KeyError(language)
        return _collect_models(
            self.entries.where(F.col("lang") == language), [language]
        )[language]

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def __len__(self) -> int:
        return len(self.languages)


@functools.cache
def symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters above U+7FFD share symbols with lower ones."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = 2 + ord(letter.lower()[0]) % (2**SYMBOL_BITS - 2)
    return table


def hash_ngrams(text: str | None, symbols: np.ndarray) -> np.ndarray:
    """Hash the n-gram ending at each symbol. A text without letters yields an empty array."""
    codes = symbols[np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)]
    codes = codes[1:][
        (codes[1:] != _SEPARATOR_SYMBOL) | (codes[:-1] != _SEPARATOR_SYMBOL)
    ]
    padded = np.concatenate(
        [np.full(ORDER - 1, _SEPARATOR_SYMBOL), codes], dtype=np.int64
    )
    hashes = padded[: len(codes)].copy()
    for offset in range(1, ORDER):
        hashes <<= SYMBOL_BITS
        hashes |= padded[offset : offset + len(codes)]
    return hashes


def count_ngrams(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each highest-order ``gram`` per group. Keys must be non-null."""
    limit_arrow_batch_size(docs.sparkSession)
    symbols = symbol_table()

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(list(by)):
                for hashes, _ in _iter_ngram_blocks(group["text"], symbols):
                    ngrams, frequencies = np.unique(hashes, return_counts=True)
                    yield pd.DataFrame(
                        dict(zip(by, key), gram=ngrams, frequency=frequencies)
                    )

    schema = (
        docs.select(*by)
        .schema.toNullable()
        .add("gram", "long")
        .add("frequency", "long")
    )
    partial_counts_df = docs.select(*by, "text").mapInPandas(count_partition, schema)
    return partial_counts_df.groupBy(*by, "gram").agg(
        F.sum("frequency").alias("frequency")
    )


def estimate_models(
    counts: DataFrame, broadcast_ngrams: int
) -> Mapping[str, CharacterModel]:
    """Estimate one unpruned model per ``lang`` in the counts, sorted by language.

    Models are collected to the driver if they have at most ``broadcast_ngrams`` n-grams in total,
    and materialized as a table otherwise.
    """
    weights_df = materialize(_expand_ngram_orders(counts))
    model_sizes = dict(sorted(weights_df.groupBy("lang").count().collect()))
    n1, n2 = (F.count_if(F.col("weight") == frequency) + 1 for frequency in (1, 2))
    discounts_df = weights_df.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    joined_df = weights_df.join(F.broadcast(discounts_df), ["lang", "order"])
    probabilities_df = joined_df.selectExpr(
        "lang", "gram AS key", "(weight - discount) / total AS value"
    )
    context_groups = joined_df.groupBy(
        "lang", F.expr(f"~shiftright(gram, {SYMBOL_BITS})").alias("key")
    )
    backoffs_df = context_groups.agg(
        F.expr("count(*) * max(discount / total)").alias("value")
    )
    entries_df = probabilities_df.unionByName(backoffs_df)
    if sum(model_sizes.values()) > broadcast_ngrams:
        return StoredModels(tuple(model_sizes), materialize(entries_df))
    return _collect_models(entries_df, model_sizes)


def with_model_scores(
    docs: DataFrame,
    models: Mapping[str, CharacterModel],
    format_scores: Callable[[ModelScores], pd.DataFrame],
    columns: str,
    baseline_bits: np.ndarray | float = 0.0,
) -> DataFrame:
    """Score each text under one or more models and add the ``columns`` from ``format_scores``.

    With stored models, ``docs`` is read twice and shuffled, and duplicate texts are scored once.
    """
    limit_arrow_batch_size(docs.sparkSession)
    symbols = symbol_table()
    column_names = StructType.fromDDL(columns).names

    def score(
        texts: pd.Series, local_models: Mapping[str, CharacterModel]
    ) -> pd.DataFrame:
        return format_scores(
            compute_cross_entropies(
                texts, list(local_models.values()), symbols, baseline_bits
            )
        )

    if isinstance(models, StoredModels):
        scores_col = unique_column_name(docs, "fit")
        scores_df = _score_with_join(docs, models, score, columns).select(
            F.struct("*").alias(scores_col)
        )
        joined_df = docs.join(
            scores_df, _text_digest() == F.col(scores_col)["digest"], "left"
        )
        return with_struct_fields(joined_df, F.col(scores_col), column_names).drop(
            scores_col
        )

    @F.pandas_udf(columns)
    def score_batch(texts: pd.Series) -> pd.DataFrame:
        return score(texts, models)

    # Mark the UDF nondeterministic so that a downstream filter does not score every text twice.
    return with_struct_fields(
        docs, score_batch.asNondeterministic()("text"), column_names
    )


def compute_cross_entropies(
    texts: Iterable[str | None],
    models: Sequence[CharacterModel],
    symbols: np.ndarray,
    baseline_bits: np.ndarray | float = 0.0,
) -> ModelScores:
    """Score full texts under each model, looking up each distinct n-gram once per block."""
    results = [ModelScores(np.zeros(0, int), np.zeros((0, len(models))), np.zeros(0))]
    for hashes, lengths in _iter_ngram_blocks(texts, symbols):
        scores = ModelScores(
            lengths, np.zeros((len(lengths), len(models))), np.zeros(len(lengths))
        )
        codes, unique_hashes = pd.factorize(hashes, sort=True)
        ends = np.cumsum(lengths)
        starts, is_nonempty = ends - lengths, lengths > 0
        segment_starts = np.concatenate(
            [np.arange(*span, _SEGMENT_SYMBOLS) for span in zip(starts, ends)]
        )
        surprisals = (-np.log2(model.probabilities(unique_hashes)) for model in models)
        segment_bits = np.column_stack(
            [np.add.reduceat(bits[codes], segment_starts) for bits in surprisals]
        )
        excess_bits = (
            segment_bits
            - np.diff(segment_starts, append=len(hashes))[:, None] * baseline_bits
        ).min(axis=1)
        first_segments = np.searchsorted(segment_starts, starts[is_nonempty])
        scores.bits[is_nonempty] = (
            np.add.reduceat(segment_bits, first_segments) / lengths[is_nonempty, None]
        )
        scores.excess[is_nonempty] = (
            np.add.reduceat(excess_bits, first_segments) / lengths[is_nonempty]
        )
        results.append(scores)
    return ModelScores(*map(np.concatenate, zip(*results)))


def _score_with_join(
    docs: DataFrame,
    models: StoredModels,
    score: Callable[[pd.Series, Mapping[str, CharacterModel]], pd.DataFrame],
    columns: str,
) -> DataFrame:
    """Return the ``digest`` of each distinct text with the ``columns`` computed by ``score``.

    Texts are hash-partitioned into blocks. Join keys are deduplicated within each block so that
    common n-grams do not become hot keys.
    """
    symbols = symbol_table()
    languages = models.languages
    texts_df = materialize(
        docs.select(_text_digest().alias("digest"), "text").dropDuplicates(["digest"])
    )
    [(total_chars,)] = texts_df.selectExpr("coalesce(sum(length(text)), 0)").collect()
    num_blocks = 1 + total_chars * len(languages) // _JOINED_BLOCK_SIZE
    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks))
    ).groupBy("block")

    def list_join_keys(block: pd.DataFrame) -> pd.DataFrame:
        ngrams = np.unique(
            np.concatenate([hash_ngrams(text, symbols) for text in block["text"]])
        )
        suffixes = np.unique(
            [ngrams & _ngram_mask(order) for order in range(1, ORDER + 1)]
        )
        keys = np.concatenate([suffixes, ~np.unique(suffixes >> SYMBOL_BITS)])
        return pd.DataFrame({"block": block["block"].iloc[0], "key": keys})

    def score_block(block: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        scores = score(block["text"], _build_models(entries, languages))
        return scores.assign(digest=block["digest"].to_numpy())

    join_keys_df = blocks.applyInPandas(list_join_keys, "block long, key long")
    entries_by_block = join_keys_df.join(models.entries.hint("merge"), "key").groupBy(
        "block"
    )
    schema = f"digest string, {columns}"
    return materialize(
        blocks.cogroup(entries_by_block).applyInPandas(score_block, schema)
    )


def _text_digest() -> Column:
    return F.sha2(null_to_empty("text"), 256)


def _collect_models(
    entries: DataFrame, languages: Iterable[str]
) -> dict[str, CharacterModel]:
    return _build_models(
        entries.toArrow().to_pandas(strings_to_categorical=True), languages
    )


def _build_models(
    entries: pd.DataFrame, languages: Iterable[str]
) -> dict[str, CharacterModel]:
    """Build a sorted-array model per language from rows in the ``StoredModels.entries`` schema."""
    groups = dict(list(entries.sort_values("key").groupby("lang", observed=True)))
    models = {}
    for language in languages:
        rows = groups.get(language, entries[:0])
        keys = rows["key"].to_numpy(np.int64)
        values = rows["value"].to_numpy(float)
        ngram_idx = np.flatnonzero(keys > 0)
        context_idx = np.flatnonzero(keys < 0)[::-1]
        models[language] = CharacterModel(
            keys[ngram_idx], values[ngram_idx], ~keys[context_idx], values[context_idx]
        )
    return models


def _expand_ngram_orders(counts: DataFrame) -> DataFrame:
    """Return n-grams of every ``order`` with their ``weight`` and the ``total`` for their context.

    At the highest order, the weight is the frequency. At lower orders, it is the continuation
    count: the number of distinct symbols that precede the n-gram.
    """
    level_df = counts.groupBy("lang", "gram").agg(F.sum("frequency").alias("weight"))
    ngrams_df = level_df.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        level_df = level_df.groupBy("lang", suffix).agg(F.count("*").alias("weight"))
        ngrams_df = ngrams_df.unionByName(level_df.withColumn("order", F.lit(order)))
    context_window = Window.partitionBy("lang", F.shiftright("gram", SYMBOL_BITS))
    return ngrams_df.withColumn("total", F.sum("weight").over(context_window))


def _iter_ngram_blocks(
    texts: Iterable[str | None], symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text n-gram counts for each block of consecutive texts."""
    block, size = [], 0
    for text in texts:
        block.append(hash_ngrams(text, symbols))
        size += len(block[-1])
        if size >= _BLOCK_SIZE:
            yield np.concatenate(block), np.fromiter(map(len, block), int)
            block, size = [], 0
    if block:
        yield np.concatenate(block), np.fromiter(map(len, block), int)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _ngram_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * order) - 1
