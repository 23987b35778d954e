"""Pack documents into fixed-length training sequences with few splits and little padding.

``tokenize_and_chunk`` produces token chunks, ``assign_chunks_to_sequences`` maps each chunk to a
sequence, and ``build_sequences`` concatenates the token ids. Only documents longer than the context
window, ``seq_len``, are split.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty
from skyledger.llm.packing_plan import plan_patterns
from skyledger.llm.vocabularies import ID_BYTES, make_id_encoder, pack_ids
from skyledger.operators.frames import create_literal_df, unique_column_name
from skyledger.operators.numbering import add_row_index
from skyledger.sources.scratch import materialize

_PLANNED_SIZES = 512


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_file: Path | str, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``seq_len`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``ids``, encoded as
    little-endian 32-bit integers. Empty or null text yields one chunk containing only ``eos_id``.
    Duplicate rows and null ids are processed normally, and other columns are dropped.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = pack_ids([eos_id])

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = make_id_encoder(tokenizer_json)
        for texts in batches:
            yield pa.array(
                [encode(text.as_py()) + eos_bytes for text in texts], pa.binary()
            )

    token_ids = tokenize.asNondeterministic()(null_to_empty("text").cast("binary"))
    # The outer transform binds the ids once. Referencing the column would copy them per chunk.
    chunk_expr = f"substring(whole, start * {ID_BYTES} + 1, {seq_len * ID_BYTES})"
    chunks_expr = f"""transform(array(ids), whole -> transform(
        sequence(0L, doc_tokens - 1, {seq_len}L),
        start -> named_struct('start', start, 'ids', {chunk_expr})))[0]"""
    return (
        docs_df.select("doc_id", token_ids.alias("ids"))
        .selectExpr("*", f"length(ids) div {ID_BYTES} AS doc_tokens")
        .selectExpr("doc_id", "doc_tokens", f"inline({chunks_expr})")
        .selectExpr(
            "doc_id",
            "start",
            f"length(ids) div {ID_BYTES} AS length",
            "doc_tokens",
            "ids",
        )
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, seq_len: int, grain: int | None = None, max_depth: int = 3
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, both contiguous from 0.

    For planning, lengths are rounded up to a multiple of ``grain``, and up to ``max_depth`` of them
    are combined. The plan holds a few chunk index ranges per size, so sequence ids are computed
    arithmetically without shuffling all chunks of one size to a single task. Chunks of equal size
    are assigned in pseudo-random order, and duplicates are kept. Empty input gives empty output.

    The default grain gives at most 512 size buckets, so planning time doesn't grow with the
    context window ``seq_len``.
    """
    grain = grain or math.ceil(seq_len / _PLANNED_SIZES)
    if not 1 <= grain <= seq_len:
        raise ValueError("The grain must be from 1 to the window")
    chunks_df = materialize(chunks_df)
    # A chunk whose rounded length exceeds seq_len is capped and gets its own sequence.
    size_bucket = F.expr(
        f"least((length + {grain - 1}) div {grain}, {seq_len // grain})"
    )
    histogram = np.zeros(seq_len // grain + 1, np.int64)
    valid_bucket = F.when(F.col("length").between(1, seq_len), size_bucket)
    for bucket, count in chunks_df.groupBy(valid_bucket).count().collect():
        if bucket is None:
            raise ValueError(f"{count} pieces don't have a length from 1 to {seq_len}")
        histogram[bucket] = count

    index_col = unique_column_name(chunks_df, "number")
    range_col = unique_column_name(chunks_df, "run")
    schema = "size long, first long, last long, per_sequence long, first_sequence long"
    ranges_df = create_literal_df(
        chunks_df.sparkSession, _plan_chunk_ranges(histogram, max_depth), schema
    )
    join_condition = F.expr(
        f"{index_col} BETWEEN {range_col}.first AND {range_col}.last"
    ) & (F.col(range_col)["size"] == size_bucket)
    sequence_id_expr = f"{range_col}.first_sequence + ({index_col} - {range_col}.first) div {range_col}.per_sequence"
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc(index_col))
    )
    return (
        add_row_index(
            chunks_df, [size_bucket, F.xxhash64("doc_id", "start", "length")], index_col
        )
        .join(
            F.broadcast(ranges_df.select(F.struct("*").alias(range_col))),
            join_condition,
        )
        .withColumn("sequence_id", F.expr(sequence_id_expr))
        .drop(range_col)
        .withColumn("offset", cumulative_length - F.col("length"))
        .drop(index_col)
    )


def build_sequences(assigned_df: DataFrame, seq_len: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: padded ``ids``, and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, seq_len * ID_BYTES, F.lit(pack_ids([pad_id]))).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _plan_chunk_ranges(histogram: np.ndarray, max_depth: int) -> list[tuple[int, ...]]:
    """Return the chunk index range and first sequence id for each size in each packing pattern."""
    next_index = (np.cumsum(histogram) - histogram).tolist()
    ranges, next_sequence_id = [], 0
    for pattern in plan_patterns(histogram, max_depth):
        for size, count in pattern.pieces.items():
            first_index = next_index[size]
            next_index[size] += count * pattern.repeats
            ranges.append(
                (size, first_index, next_index[size] - 1, count, next_sequence_id)
            )
        next_sequence_id += pattern.repeats
    return ranges
