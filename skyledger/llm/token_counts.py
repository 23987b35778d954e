"""Incremental token counting: only the text around an edit is re-encoded.

Text is split into leaves of whole pre-tokens, at boundaries that no token can cross. Each document
stores a segment tree over its leaves, with character and token counts for every subtree. Character
counts locate the leaves affected by an edit, and the root's token count is the document total.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.columns import null_to_empty, with_struct_fields
from skyledger.llm.vocabularies import make_token_counter

LEAF_CHARS = 128

# Whitespace after a non-whitespace character always starts a pre-token, regardless of context.
_WORD_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)[ \t-\r]")
_TOKEN_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TOKEN_TREE_TYPE, "reencoded_chars": pa.int64()}
)


@dataclass
class TokenTree:
    """A segment tree in heap order: the root is at index 1, and leaves fill each list's second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def build(
        cls, text: str, count: Callable[[str], int], leaf_chars: int
    ) -> "TokenTree":
        """Build a tree by encoding the full text."""
        leaves = _split_into_leaves(text, leaf_chars)
        return cls(
            _build_segment_tree(list(map(len, leaves))),
            _build_segment_tree(list(map(count, leaves))),
        )

    def replace(
        self,
        edited_text: str,
        start: int,
        end: int,
        count: Callable[[str], int],
        leaf_chars: int,
    ) -> int:
        """Update the tree for an edit of ``[start, end)`` and return the re-encoded character count.

        The re-encoded region includes the leaves holding the character on each side of the edit.
        Both ends therefore lie between unchanged characters and remain valid token boundaries.
        """
        first_leaf, region_start = self._locate(start - 1)
        last_leaf, last_leaf_start = self._locate(end)
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(edited_text) - self.chars[1]
        )
        region = edited_text[region_start:region_end]
        n_slots = last_leaf - first_leaf + 1
        if len(region) <= 2 * leaf_chars * n_slots:
            leaves = _split_into_leaves(
                region, max(leaf_chars, -(-len(region) // n_slots))
            )
            for node, leaf in enumerate(
                leaves + [""] * (n_slots - len(leaves)), first_leaf
            ):
                self._set(node, len(leaf), count(leaf))
        else:
            leaves = _split_into_leaves(region, leaf_chars)
            self._regrow(
                first_leaf, last_leaf, [(len(leaf), count(leaf)) for leaf in leaves]
            )
        return len(region)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrow(
        self, first_leaf: int, last_leaf: int, new_leaves: list[tuple[int, int]]
    ) -> None:
        """Replace a range of leaves and rebuild the tree, reusing the other leaves' counts."""
        nodes = list(zip(self.chars, self.tokens))
        leaves = [
            *nodes[len(nodes) // 2 : first_leaf],
            *new_leaves,
            *nodes[last_leaf + 1 :],
        ]
        self.chars = _build_segment_tree([chars for chars, _ in leaves if chars])
        self.tokens = _build_segment_tree([tokens for chars, tokens in leaves if chars])


def count_tokens(
    docs: DataFrame, rank_file: Path | str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and a ``token_tree`` to store with the text. Null text has 0 tokens.

    ``rank_file`` is a byte-level BPE vocabulary. Leaves end at the first whitespace after
    ``leaf_chars``, so a text without whitespace is one leaf and is fully re-encoded on each edit.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf(from_arrow_type(_TOKEN_TREE_TYPE))
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(ranks)
        for texts in batches:
            trees = [
                vars(TokenTree.build(text.as_py(), count, leaf_chars)) for text in texts
            ]
            yield pa.array(trees, _TOKEN_TREE_TYPE)

    return _with_token_count(
        docs.withColumn(
            "token_tree", build_trees.asNondeterministic()(null_to_empty("text"))
        )
    )


def apply_edits(
    docs: DataFrame, rank_file: Path | str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` and update its ``text``, ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of ``start`` (zero-based), ``length`` and ``replacement``, measured in code
    points. Each edit applies to the result of the previous one, and ranges are clamped to the text.
    An edit with a null start is skipped; a null length is 0 and a null replacement is empty. A tree
    that is missing or does not match the text's length is rebuilt from scratch.
    ``reencoded_chars`` reports how many characters had to be encoded.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ranks = Path(rank_file).read_bytes()

    def edit_row(
        text: str, stored_tree: dict | None, edits: list | None, count: Callable
    ) -> dict:
        if stored_tree and stored_tree["chars"][1] == len(text):
            tree = TokenTree(**stored_tree)
            reencoded_chars = 0
        else:
            tree = TokenTree.build(text, count, leaf_chars)
            reencoded_chars = len(text)
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = max(0, min(edit["start"], len(text)))
                end = max(start, min(edit["start"] + (edit["length"] or 0), len(text)))
                text = text[:start] + (edit["replacement"] or "") + text[end:]
                reencoded_chars += tree.replace(text, start, end, count, leaf_chars)
        return {
            "text": text,
            "token_tree": vars(tree),
            "reencoded_chars": reencoded_chars,
        }

    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count = make_token_counter(ranks)
        for columns in batches:
            rows = ((value.as_py() for value in row) for row in zip(*columns))
            yield pa.array([edit_row(*row, count) for row in rows], _EDIT_RESULT_TYPE)

    edit_result = edit_batches.asNondeterministic()(
        null_to_empty("text"), "token_tree", "edits"
    )
    return _with_token_count(
        with_struct_fields(docs, edit_result, _EDIT_RESULT_TYPE.names)
    )


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.expr("bigint(token_tree.tokens[1])"))


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    leaves, start = [], 0
    while boundary := _WORD_BOUNDARY_PATTERN.search(text, start + leaf_chars):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
