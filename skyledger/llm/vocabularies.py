"""Pretrained tokenizers. Their files are read on the driver and serialised with the tasks."""

import base64
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import regex
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MAX_CACHED_WORDS = 600_000
# tiktoken overflows its stack on a million spaces, so texts above this length are split first.
_MAX_UNSPLIT_CHARS = 200_000


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name)


def make_token_counter(ranks: bytes) -> Callable[[str], int]:
    """Build a token-counting function from the contents of a byte-level BPE rank file."""
    lines = map(bytes.split, ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "bpe", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=merges, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_UNSPLIT_CHARS:
            return len(encoder.encode_ordinary(text))
        piece_encoder = tiktoken.Encoding(
            "bpe", pat_str="(?s).+", mergeable_ranks=merges, special_tokens={}
        )
        return sum(
            len(piece_encoder.encode_ordinary(piece[0]))
            for piece in regex.finditer(PRE_TOKEN_PATTERN, text)
        )

    return count_tokens


def make_id_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as 32-bit little-endian token ids.

    A tokenizer that drops whitespace encodes words independently of context, so each distinct word
    is encoded once and cached. Other tokenizers fall back to encoding the full text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer)
    probe = " Étude's  twoWords,\tthe 2nd one!?\r\n\nEnd. ".encode()
    return (
        cache.encode
        if cache.encode(probe) == cache.encode_whole(probe)
        else cache.encode_whole
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """A cache of packed token ids, keyed by word.

    Most cache misses are Latin letters with optional trailing punctuation. These letters are
    normalised with a lookup table and passed directly to the BPE model, at a third of the cost of
    the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._match = re.compile(
            f"({_LATIN_LETTER_PATTERN}+)([.,;:!?#$%&*]*)"
        ).fullmatch
        letters = re.findall(_LATIN_LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
        self._spelling = {ord(letter): self._spell(letter) for letter in letters}
        self._merged: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
            self._merged.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def encode_whole(self, text: bytes) -> bytes:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoded.ids)

    def __missing__(self, word: bytes) -> bytes:
        if latin_match := self._match(word.decode(errors="replace")):
            normalised = latin_match[1].translate(self._spelling)
            if not (ids := self._merged.get(normalised)):
                ids = self._merged[normalised] = pack_ids(
                    [token.id for token in self._merge(normalised)]
                )
            if latin_match[2]:
                ids += self[latin_match[2].encode()]
        else:
            ids = self.encode_whole(word)
        self[word] = ids
        return ids

    def _spell(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter
