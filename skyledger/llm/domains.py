"""A text classifier that predicts the probability of each labelled domain for a document.

Features are a document's distinct terms and their prefix stems, which let rare forms of a word
share weights. All features in the training examples are candidates. L1 (lasso) regularization
selects those that add enough predictive value, with no fixed limit on vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty, with_struct_fields
from skyledger.llm.softmax import SparseColumns, fit_softmax
from skyledger.sources.scratch import materialize

UNLABELLED = "unlabelled"

_TERM_PATTERN = r"\p{L}+|\p{N}+|\S"
_STEM_LENGTHS = (3, 4, 5, 6)
# Penalties scale with 1/sqrt(n), like sampling noise, so larger training sets admit weaker features.
_LASSO, _RIDGE = 0.18, 0.02


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on feature counts. Falls back to the priors if there are no weights.

    ``weights`` has one row per domain: a weight for each feature in the vocabulary, followed by
    the intercept.
    """

    priors: dict[str, float]
    vocabulary: tuple[str, ...] = ()
    weights: np.ndarray | None = None

    @property
    def domains(self) -> list[str]:
        return list(self.priors)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``domain``).

    Examples are sampled by a hash of ``doc_id``. Labels with nulls or no matching document are
    ignored. If several documents share an id, the lexicographically smallest text is used. With no
    examples, the classifier has a single domain, ``unlabelled``.
    """
    sampled_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "domain")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "domain", F.array_distinct(_extract_terms()).alias("terms"))
    )
    domain_counts = dict(sorted(examples.groupBy("domain").count().collect())) or {
        UNLABELLED: 1
    }
    total = sum(domain_counts.values())
    priors = {domain: count / total for domain, count in domain_counts.items()}
    if len(priors) == 1:
        return DomainClassifier(priors)
    limit_arrow_batch_size(docs.sparkSession)
    label = F.array_position(F.lit(list(priors)), F.col("domain")) - 1
    sorted_examples = examples.coalesce(1).sortWithinPartitions("doc_id", "domain")
    training_data = sorted_examples.select(label.alias("label"), "terms")
    weight_rows = training_data.mapInArrow(
        _fit_weights, "clue string, weights array<double>"
    ).collect()
    feature_names, weights = zip(*weight_rows)
    return DomainClassifier(priors, feature_names[:-1], np.transpose(weights))


def classify(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``posteriors``, in the order of the classifier's domains, and ``n_terms``.

    Terms are words, numbers and individual symbols. Empty or null text has no terms and gets the
    same posteriors as a document with no in-vocabulary features.
    """
    weights = classifier.weights
    if weights is None:
        priors = F.lit(list(classifier.priors.values()))
        return docs.withColumns(
            {"posteriors": priors, "n_terms": F.size(_extract_terms()).cast("long")}
        )
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = pa.array(classifier.vocabulary, pa.string())

    @F.arrow_udf("posteriors array<double>, n_terms long")
    def score(terms: pa.Array) -> pa.Array:
        row_ids, term_ids, unique_terms = _encode_terms(terms)
        term_weights = np.zeros((len(weights), len(unique_terms)))
        for features in _extract_features(unique_terms):
            feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            term_weights[:, feature_ids >= 0] += weights[
                :, feature_ids[feature_ids >= 0]
            ]
        logits = [
            np.bincount(row_ids, w[term_ids], len(terms)) for w in term_weights
        ] + weights[:, -1:]
        posteriors = pa.array(list(np.exp(logits - np.logaddexp.reduce(logits)).T))
        term_counts = pc.list_value_length(terms).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [posteriors, term_counts], ["posteriors", "n_terms"]
        )

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    return with_struct_fields(
        docs, score.asNondeterministic()(_extract_terms()), ["posteriors", "n_terms"]
    )


def _fit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit ``weights`` per selected feature (``clue``). A final null feature holds the intercepts."""
    examples = pa.Table.from_batches(list(batches))
    feature_names, features = _build_feature_matrix(examples["terms"].combine_chunks())
    penalty_scale = len(examples) ** -0.5
    fits = fit_softmax(
        features,
        examples["label"].to_numpy(),
        _LASSO * penalty_scale,
        _RIDGE * penalty_scale,
    )
    selected_ids = np.union1d(
        np.concatenate([feature_ids for feature_ids, _ in fits]), [len(feature_names)]
    )
    weights = np.zeros((len(selected_ids), len(fits)))
    for label, (feature_ids, coefficients) in enumerate(fits):
        weights[np.searchsorted(selected_ids, feature_ids), label] = coefficients
    selected_names = pa.array(
        [*feature_names.take(selected_ids[:-1]).to_pylist(), None], feature_names.type
    )
    yield pa.record_batch({"clue": selected_names, "weights": list(weights)})


def _build_feature_matrix(terms: pa.Array) -> tuple[pa.Array, SparseColumns]:
    """Return feature names and a sparse matrix of distinct term counts per document and feature."""
    row_ids, term_ids, unique_terms = _encode_terms(terms)
    feature_names, blocks = [], []
    for features in map(pc.dictionary_encode, _extract_features(unique_terms)):
        feature_names.append(features.dictionary)
        blocks.append(
            _build_count_matrix(
                row_ids, features.indices.fill_null(-1).to_numpy()[term_ids]
            )
        )
    return pa.concat_arrays(feature_names), SparseColumns(
        *map(np.concatenate, zip(*blocks))
    )


def _build_count_matrix(row_ids: np.ndarray, col_ids: np.ndarray) -> SparseColumns:
    """Count (row, column) pairs, skipping column -1 and using the smallest dtypes that fit."""
    packed_keys, counts = np.unique(
        (np.int64(col_ids) << 32 | row_ids)[col_ids >= 0], return_counts=True
    )
    entries = (packed_keys.astype(np.int32), counts)
    downcast_entries = [
        arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in entries
    ]
    return SparseColumns(np.bincount(packed_keys >> 32), *downcast_entries)


def _encode_terms(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode term lists as (row ids, term ids, dictionary), deduplicating terms within each row."""
    encoded = pc.dictionary_encode(pc.list_flatten(terms))
    row_ids = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
    packed_keys = np.sort(row_ids << 32 | encoded.indices.to_numpy())
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, encoded.dictionary


def _extract_features(terms: pa.Array) -> Iterator[pa.Array]:
    """Yield the terms, then their stems of each length (e.g. ``wor-``), null unless the term is longer."""
    yield terms
    term_lengths = pc.utf8_length(terms)
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(terms, 0, length)
        yield pc.if_else(
            pc.greater(term_lengths, length),
            pc.utf8_rpad(prefixes, length + 1, "-"),
            None,
        )


def _extract_terms() -> Column:
    return F.regexp_extract_all(F.lower(null_to_empty("text")), F.lit(_TERM_PATTERN), 0)
