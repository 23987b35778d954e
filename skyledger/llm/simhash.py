"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row.
Clusters are the connected components of the similarity graph over the distinct fingerprints.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty
from skyledger.llm.hamming import BITS, find_near_duplicate_edges
from skyledger.operators.frames import unique_column_name
from skyledger.operators.graphs import connected_components
from skyledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASH_SEED = 42
# Maximum number of shingles per batch that cannot overflow a 16-bit vote counter.
_VOTE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit fingerprint: the bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time, and a tied bit is 0. A text shorter than a shingle is treated as a single shingle; a text
    with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are clustered transitively. ``component_id`` is the
    smallest id in the cluster, and is null only if all its ids are null. Texts with no words fall
    in the same cluster.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance).drop("node")
    )
    return fingerprints.join(clusters, "fingerprint").selectExpr(
        "node.doc_id", "fingerprint", "component.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, with the smallest id, even if ids are duplicated or null.

    Ties on id are broken by a hash of the text, then by a hash of the remaining columns.
    """
    key_col, order_col, rank_col = (
        unique_column_name(docs, name) for name in ("identity", "order", "rank")
    )
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _cluster_fingerprints(fingerprints, max_distance).filter(
        "node = component"
    )
    duplicate_keys = (
        fingerprints.select("node")
        .distinct()
        .join(representatives, "node", "anti")
        .toDF(key_col)
    )
    other_columns = F.to_json(F.struct("*").dropFields("text"))
    # Each duplicate key is a tombstone that sorts before its rows, so texts are shuffled only once.
    return (
        docs.select(
            "*",
            _document_key().alias(key_col),
            F.xxhash64(other_columns).alias(order_col),
        )
        .unionByName(duplicate_keys, allowMissingColumns=True)
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(order_col)),
        )
        .filter((F.col(rank_col) == 1) & F.col(order_col).isNotNull())
        .drop(key_col, order_col, rank_col)
    )


def _document_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("digest")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(_document_key().alias("node"), fingerprint))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's smallest document key (``node``) and its cluster's (``component``)."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    components = connected_components(find_near_duplicate_edges(nodes, max_distance))
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(shingle, _HASH_SEED) for shingle in map(b" ".join, ngrams)]
    )
    hash_matrix = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hash_matrix), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hash_matrix[start : start + _VOTE_BATCH_SIZE]).reshape(
            -1, BITS
        )
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hash_matrix)).tobytes(), "big", signed=True
    )
