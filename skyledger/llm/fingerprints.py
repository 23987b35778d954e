"""Homomorphic fingerprints of a text's paragraphs, built from native Spark expressions.

Each paragraph is hashed to a vector of 96 lanes, and a fingerprint is their sum modulo 2**32, as
in the lattice hash of Bellare and Micciancio (1997). It ignores paragraph order but counts
duplicates, and can be updated after an insertion or deletion without reading the rest of the text.

The first 32 lanes hash the whole paragraph and determine equality. Each sentence contributes to
four of the other 64, so a partly rewritten paragraph retains part of its contribution. Because
these values are small relative to the modulus, they form a sparse random projection of the text,
which ``estimate_jaccard_similarity`` uses to estimate overlap. The hash is not cryptographically
secure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import bind_once, null_to_empty, with_struct_fields

LANES = 96
MODULUS = 2**32

# One 64-bit hash fills a block of four lanes.
_VALUE_BITS = 16
_EQUALITY_BLOCKS, _LIKENESS_BLOCKS = 8, 16
_EQUALITY_LANES = _EQUALITY_BLOCKS * 64 // _VALUE_BITS
_HEX_DIGITS = 8
_SENTENCE_END_PATTERN = "[.!?。！？] *|\n"


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's ``text``, without a shuffle.

    Null and empty texts hash to all zeros. An existing ``fingerprint`` column is overwritten;
    other columns are preserved.
    """
    return docs.withColumn("fingerprint", multiset_hash("text"))


def apply_edit(docs: DataFrame) -> DataFrame:
    """Add ``edited_text`` and ``edited_fingerprint``, hashing only the paragraphs that change.

    Expects ``text``, its ``fingerprint``, and an ``edit`` struct of ``start``, ``length`` and
    ``replacement``. The range is in zero-based code points and is clamped to the text. A null edit
    or start is a no-op; a null length is treated as 0 and a null replacement as empty. A null
    fingerprint stays null. No shuffle is needed, and other columns are preserved.
    """
    text = null_to_empty("text")
    edit = F.when(F.col("edit.start").isNotNull(), F.col("edit"))

    def clamp(position: Column, lower_bound: Column) -> Column:
        return F.least(F.greatest(position, lower_bound), F.length(text)).cast("int")

    def build_edit_result(parts: Column) -> Column:
        head, old, new, tail = (parts[index] for index in range(4))
        line_prefix = F.substring_index(head, "\n", -1)
        line_suffix = F.substring_index(tail, "\n", 1)
        base_fingerprint = delete(
            "fingerprint", F.concat(line_prefix, old, line_suffix)
        )
        return F.struct(
            F.concat(head, new, tail).alias("edited_text"),
            insert(base_fingerprint, F.concat(line_prefix, new, line_suffix)).alias(
                "edited_fingerprint"
            ),
        )

    start = clamp(edit["start"], F.lit(0))
    end = clamp(edit["start"].cast("double") + edit["length"], start)
    head = F.left(text, start)
    old = F.substr(text, start + 1, end - start)
    parts = F.array(
        head, old, null_to_empty(edit["replacement"]), F.substr(text, end + 1)
    )
    return with_struct_fields(
        docs, bind_once(parts, build_edit_result), ["edited_text", "edited_fingerprint"]
    )


def multiset_hash(text: Column | str) -> Column:
    """Return the fingerprint array of a text's non-empty lines, or all zeros if there are none."""

    def compute_equality_lanes(paragraphs: Column) -> Column:
        def get_block_terms(block: Column) -> Column:
            return F.transform(
                paragraphs, lambda p: _weighted_hash_term(p, F.xxhash64(block, p))
            )

        return _sum_lanes(_EQUALITY_BLOCKS, get_block_terms)

    def hash_sentence(sentence: Column) -> Column:
        block = F.crc32(sentence) % _LIKENESS_BLOCKS
        return _weighted_hash_term(sentence, F.xxhash64(sentence)).withField(
            "block", block.cast("int")
        )

    def compute_similarity_lanes(terms: Column) -> Column:
        def get_block_terms(block: Column) -> Column:
            return F.filter(terms, lambda term: term["block"] == block)

        return _sum_lanes(_LIKENESS_BLOCKS, get_block_terms)

    def build_fingerprint(full_text: Column) -> Column:
        paragraphs = F.array_remove(F.split(full_text, "\n"), "")
        terms = F.transform(
            F.array_remove(F.split(full_text, _SENTENCE_END_PATTERN), ""), hash_sentence
        )
        return F.concat(
            bind_once(paragraphs, compute_equality_lanes),
            bind_once(terms, compute_similarity_lanes),
        )

    return bind_once(null_to_empty(text), build_fingerprint)


def insert(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after inserting the lines of ``paragraphs`` anywhere in the text."""
    return _combine_fingerprints(
        fingerprint, multiset_hash(paragraphs), lambda lane, delta: lane + delta
    )


def delete(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing one occurrence of each line of ``paragraphs``."""
    return _combine_fingerprints(
        fingerprint, multiset_hash(paragraphs), lambda lane, delta: lane - delta
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the length-weighted Jaccard similarity of two fingerprints' sentences.

    The estimate is accurate to about 0.1. Equal fingerprints return exactly 1, even for empty
    texts, and a null input returns null. Repeated sentences are weighted by their squared count.
    Beyond roughly a thousand repeats of a sentence, only equality is reliable.
    """
    left, right = (
        F.slice(fingerprint, _EQUALITY_LANES + 1, LANES)
        for fingerprint in (left, right)
    )

    def to_signed(lane: Column) -> Column:
        return (F.pmod(lane + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast(
            "double"
        )

    def sum_elementwise(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: term_fn(to_signed(a), to_signed(b))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def compute_jaccard(dot: Column, sq_dist: Column) -> Column:
        return (
            F.when(sq_dist == 0, 1.0)
            .when(dot <= 0, 0.0)
            .otherwise(dot / (dot + sq_dist))
        )

    dot_expr = sum_elementwise(lambda a, b: a * b)
    sq_dist_expr = sum_elementwise(lambda a, b: (a - b) ** 2)
    return bind_once(
        dot_expr,
        lambda dot: bind_once(
            sq_dist_expr, lambda sq_dist: compute_jaccard(dot, sq_dist)
        ),
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as 768 hexadecimal digits."""
    hex_lanes = F.transform(
        fingerprint, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")
    )
    return F.array_join(hex_lanes, "")


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


def _weighted_hash_term(segment: Column, hash_bits: Column) -> Column:
    """Pair a segment's four-lane hash with a scale that weights the squared values by length."""
    return F.struct(
        hash_bits.alias("bits"), F.ceil(F.sqrt(F.octet_length(segment))).alias("scale")
    )


def _sum_lanes(num_blocks: int, get_block_terms: Callable[[Column], Column]) -> Column:
    """Sum each block's terms lane by lane and flatten the results into one array."""

    def sum_block(terms: Column) -> Column:
        def sum_lane(shift: int) -> Column:
            def add_term(acc: Column, term: Column) -> Column:
                value = F.shiftright(F.shiftleft(term["bits"], shift), 64 - _VALUE_BITS)
                return acc + value * term["scale"]

            return F.pmod(
                F.aggregate(terms, F.lit(0).cast("long"), add_term), F.lit(MODULUS)
            )

        return F.array(*map(sum_lane, range(0, 64, _VALUE_BITS)))

    block_ids = F.lit(list(range(num_blocks)))
    return F.flatten(
        F.transform(
            block_ids, lambda block: bind_once(get_block_terms(block), sum_block)
        )
    )


def _combine_fingerprints(
    left: Column | str, right: Column, combine_fn: Callable[..., Column]
) -> Column:
    return F.zip_with(
        left, right, lambda a, b: F.pmod(combine_fn(a, b), F.lit(MODULUS))
    )
