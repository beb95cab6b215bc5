"""Vectorised tokenisation and hashing over a batch of texts stored as a single array of code points."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.arrays import GOLDEN_RATIO_64, mix64

# Character class bit flags. BLANK is ASCII whitespace: space and the control characters from tab to carriage return.
BLANK, LETTER, UPPER, DIGIT, MARK = 1, 2, 4, 8, 16

# Polynomial hashes modulo 2^64 can be made to collide on long patterned strings, so longer spans fall back to xxHash.
_MAX_ROLLING_SPAN = 128

# Batches of up to this many characters reuse cached powers of the hash base.
_POWERS_CACHE_LENGTH = 1_250_000


@dataclass(frozen=True)
class Spans:
    """Character spans in text order, with the span count for each text."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


class TextBatch:
    """Concatenated newline-terminated texts. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, texts: pa.Array | Sequence[str]):
        strings = decode(texts) if isinstance(texts, pa.Array) else texts
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le", "replace"), np.uint32
        )
        self.kinds = _char_class_table().take(self.codes)
        self.offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])

    def has(self, char_classes: int) -> np.ndarray:
        """Return a mask of the characters that belong to any of the given classes."""
        return (self.kinds & char_classes) != 0

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters selected by ``mask``, which must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[0::2], boundaries[1::2])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from start and end offsets and count them per text."""
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited tokens, including punctuation."""
        return self.runs(~self.has(BLANK))

    def lower_ascii(self) -> np.ndarray:
        """Return the code points with only A-Z lowercased."""
        return self.codes + (
            (self.codes - np.uint32(ord("A")) < 26).view(np.uint8) << 5
        )

    def lower(self) -> np.ndarray:
        """Return the code points with all Unicode letters lowercased."""
        return _lowercase_table().take(self.codes)


class SpanHasher:
    """Computes 64-bit hashes of code point spans, in constant time for spans up to ``_MAX_ROLLING_SPAN`` long."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        powers, self._inverse_powers = (
            _cached_hash_powers()
            if len(codes) <= _POWERS_CACHE_LENGTH
            else _hash_powers(len(codes))
        )
        self._sums = np.cumulative_sum(
            (codes + np.uint32(1)) * powers[: len(codes)], include_initial=True
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverse_powers.take(starts)
        for index in np.flatnonzero(ends - starts > _MAX_ROLLING_SPAN):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._codes[starts[index] : ends[index]].tobytes()
            )
        return mix64(hashes)


def decode(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode("utf-8", "replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def hash_words(words: str) -> np.ndarray:
    """Return the position-independent hash of each whitespace-delimited word."""
    batch = TextBatch([words])
    spans = batch.words()
    return SpanHasher(batch.codes)(spans.starts, spans.ends)


def _hash_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    bases = GOLDEN_RATIO_64, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    return tuple(np.cumprod(np.broadcast_to(base, length)) for base in bases)


@cache
def _cached_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _hash_powers(_POWERS_CACHE_LENGTH)


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.zeros(len(characters), np.uint8)
    char_classes[np.strings.isalpha(characters)] |= LETTER
    char_classes[np.strings.isupper(characters)] |= UPPER
    char_classes[np.strings.isdecimal(characters)] |= DIGIT
    char_classes[
        [
            code
            for code in range(0x300, 0x1F000)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] |= MARK
    char_classes[[*range(0x09, 0x0E), 0x20]] = BLANK
    return char_classes


@cache
def _lowercase_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() & UPPER)
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes
