"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

Distinguishing keys that occur once from those that occur twice takes a few counters per key, so at
scale the sketch does not fit on one machine. It is sharded into slices whose number grows with the
corpus. All counters for a key lie in one bucket of one slice, so they share a 32-bit address.

Each block's sketch is mostly empty, so it is shuffled in sparse form, as addresses and increments.
The task that owns a slice merges the per-block sketches by summing them, and replies to each block
with the minimum counter at each of its addresses. The estimate is never below the true count, and
is too high for about one key in two hundred, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isotherm.llm.blocks import (
    BlockedCorpus,
    flatten_column,
    build_shard_messages,
    build_replies,
)

_DEPTH = 3
_COLUMN_BITS = 4
_LINE_BITS = 32 - _DEPTH * _COLUMN_BITS


@dataclass(frozen=True)
class CountMin:
    """Sketch configuration: the number of slices and the count at which counters saturate."""

    slices: int
    ceiling: int = np.iinfo(np.int16).max

    def merge(
        self, corpus: BlockedCorpus, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Build a sketch of each block's hashed keys and merge the sketches for use by `estimates`."""
        sketches_df = corpus.apply(
            lambda block: self._sparse_sketch(block, extract_keys(block)),
            "shard long, address array<int>, increment array<short>, block long",
        )
        return sketches_df.groupBy("shard").applyInArrow(
            lambda messages: self._merge_slice(messages),
            "shard long, estimate array<short>, block long",
        )

    def estimates(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return an upper bound on the corpus-wide count of each of a block's keys."""
        _, inverse_indices = np.unique(self._addresses(keys), return_inverse=True)
        return flatten_column(replies, "estimate")[inverse_indices]

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.slices << 32)).view(np.int64)

    def _sparse_sketch(self, block: pa.Table, keys: np.ndarray) -> pa.Table:
        addresses, counts = np.unique(self._addresses(keys), return_counts=True)
        counts = np.minimum(counts, self.ceiling).astype(np.int16)
        return build_shard_messages(
            addresses >> 32, block, address=addresses.astype(np.int32), increment=counts
        )

    def _merge_slice(self, messages: pa.Table) -> pa.Table:
        addresses = flatten_column(messages, "address").view(np.uint32)
        # float32 counts are exact well beyond the ceiling and cannot wrap around to a low value.
        increments = flatten_column(messages, "increment").astype(np.float32)
        bucket_offsets = addresses >> (32 - _LINE_BITS) << _COLUMN_BITS
        min_counts = np.full(len(addresses), self.ceiling, np.float32)
        for row in range(_DEPTH):
            counter_indices = bucket_offsets | (addresses >> row * _COLUMN_BITS) & (
                (1 << _COLUMN_BITS) - 1
            )
            counters = np.zeros(1 << (_LINE_BITS + _COLUMN_BITS), np.float32)
            np.add.at(counters, counter_indices, increments)
            np.minimum(min_counts, counters[counter_indices], out=min_counts)
        return build_replies(messages, "address", estimate=min_counts.astype(np.int16))
