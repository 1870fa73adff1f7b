"""Words and their hashes, as column expressions and as arrays over a few megabytes of text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The text that a task works on at a time. Its arrays take some thirty times as much memory.
CHUNK_BYTES = 4 * 1024 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_or_empty(name: str = "text") -> Column:
    """The column as a string, with the empty one for null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """`text_or_empty` as UTF-8, which tasks can split and hash without decoding it."""
    return text_or_empty(name).cast("binary")


def word_count(name: str = "text") -> Column:
    """The number of words in the column."""
    # In Java, \S is exactly the class of WORD, and is matched by a table lookup.
    return F.regexp_count(text_or_empty(name), F.lit(r"\S+")).cast("long")


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, size: int | None = None
) -> Iterator[pa.Array]:
    """Consecutive, about equal slices, none longer than `size` or `CHUNK_BYTES` plus one text."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    marks = np.linspace(0, ends[-1], ends[-1] // (size or CHUNK_BYTES) + 2)
    for start, stop in pairwise(np.unique(np.searchsorted(ends, marks, "right"))):
        yield texts[start:stop]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map in which every bit affects all others."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def extend(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more symbol each."""
    return splitmix64_finalize(hashes * _GOLDEN_RATIO + symbols)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, numbered through.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
    ) -> TokenizedTexts:
        """Split a column of `text_bytes`; `fold_case` lowers A-Z and no other letter."""
        values = texts.to_pylist()
        data = b" ".join([b"", *values, b" " * 8])
        raw = np.frombuffer(data, np.uint8)
        blank = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in values)])
        )
        return cls(data.lower() if fold_case else data, starts, ends, bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words of up to 16 bytes are read as one or two integers."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = extend(lengths.view(np.uint64), heads)
        long = np.flatnonzero(lengths > 8)
        tails = (
            eights[self.starts[long] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[long] - 8, 8)]
        )
        hashes[long] = extend(hashes[long], tails)
        longer = long[lengths[long] > 16]
        spans = zip(self.starts[longer].tolist(), self.ends[longer].tolist())
        hashes[longer] = np.fromiter(
            (xxh3_64_intdigest(self.data[a:b]) for a, b in spans), "u8"
        )
        return hashes

    def ngrams(
        self, n: int, symbols: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of `n` words within one text.

        `symbols` stand in for the words' own hashes, to get n-grams of word classes.
        """
        symbols = self.hashes if symbols is None else symbols
        size = max(len(symbols) - n + 1, 0)
        hashes = np.full(size, n, np.uint64)
        for offset in range(n):
            hashes *= _GOLDEN_RATIO
            hashes += symbols[offset : offset + size]
        firsts = np.flatnonzero(self.owners[:size] == self.owners[n - 1 :])
        return firsts, splitmix64_finalize(hashes[firsts])

    def spaced(self, keep: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The words that `keep` marks, each followed by a space, and every word's offset there."""
        steps = np.zeros(len(self.data), np.int8)
        steps[self.starts[keep]] = 1
        steps[self.ends[keep] + 1] -= 1
        raw = np.frombuffer(self.data, np.uint8).copy()
        raw[self.ends] = 0x20
        offsets = np.cumulative_sum(
            (self.ends - self.starts + 1) * keep, include_initial=True
        )
        return raw[np.cumsum(steps, dtype=np.int8).view(bool)].tobytes(), offsets
