"""Batch per-word values into arrays to avoid per-row shuffle overhead.

Documents are grouped into blocks of a few megabytes. Each block deduplicates its keys, so frequent
keys cause no skew, and sends each shard of the key space one *message*: a row whose columns are
arrays. Replies preserve request order, so they do not need to repeat the keys. Block assignment
depends only on the rows, so it is deterministic across task retries.
"""

from __future__ import annotations

import gc
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.steps import doc_id
from isotherm.llm.words import CHUNK_BYTES, text_bytes

# Bytes of input text per shard of the key space: about two million words.
SHARD_BYTES = 12 * 1024 * 1024

_FILE_GROUPS = 1024


def corpus_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so empty rows count too."""
    return docs_df.agg(_total_bytes()).first()[0]


def block_count(n_bytes: int) -> int:
    """Return the number of blocks for a corpus of `n_bytes`."""
    return max(math.ceil(n_bytes / CHUNK_BYTES), 1)


def shard_count(n_bytes: int) -> int:
    """Return the number of key shards for a corpus of `n_bytes`."""
    return max(math.ceil(n_bytes / SHARD_BYTES), 1)


@cache
def prepare_worker() -> None:
    """Tune a Python worker, once per process, for many short tasks on arrays of a few megabytes."""
    # Workers run garbage collection after every task, which would otherwise scan all loaded modules.
    gc.freeze()
    # After freeing an allocation this large, glibc reuses smaller ones instead of mmapping each.
    np.empty(30 * 1024 * 1024, np.uint8)


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus with a `block` ID on every row. UDFs receive each block sorted by all columns."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs_df: DataFrame, *extra_cols: str) -> BlockedCorpus:
        """Measure `docs_df` and assign rows to blocks, keeping `doc_id`, `text` and `extra_cols`."""
        rows = docs_df.select(doc_id(), text_bytes().alias("text"), *extra_cols)
        return cls._dealt(rows, corpus_bytes(docs_df))

    @classmethod
    def in_parts(
        cls, docs_df: DataFrame, max_parts: int, file_col: Column | None = None
    ) -> list[BlockedCorpus]:
        """Like `of`, but split the corpus into at most `max_parts` disjoint parts of similar size.

        If `file_col` gives each row's source file, a part reads only the files containing its rows.
        A file that spans a part boundary is split by row hash.
        """
        file_group = F.pmod(
            F.xxhash64(F.lit("") if file_col is None else file_col), F.lit(_FILE_GROUPS)
        )
        rows = docs_df.select(
            doc_id(), text_bytes().alias("text"), file_group.alias("group")
        )
        group_sizes = dict(sorted(rows.groupBy("group").agg(_total_bytes()).collect()))
        groups = list(group_sizes)
        offsets = list(accumulate(group_sizes.values(), initial=0))
        n_parts = min(max_parts, shard_count(offsets[-1]))
        if n_parts == 1:
            return [cls._dealt(rows.drop("group"), offsets[-1])]

        def find_split_offset(part_index: int) -> int:
            target = offsets[-1] * part_index // n_parts
            nearest = min(offsets, key=lambda offset: abs(offset - target))
            # Snap to a nearby group boundary to avoid rereading a whole file for a small fraction of it.
            return (
                nearest
                if abs(nearest - target) < offsets[-1] / n_parts / 20
                else target
            )

        def build_part(start: int, stop: int) -> BlockedCorpus:
            first = bisect_right(offsets, start) - 1
            last = bisect_left(offsets, stop) - 1
            part_df = rows.filter(F.col("group").between(groups[first], groups[last]))
            for index in {first, last}:
                position = (
                    F.pmod(_spread(), F.lit(group_sizes[groups[index]]))
                    + offsets[index]
                )
                part_df = part_df.filter(
                    (F.col("group") != groups[index])
                    | position.between(start, stop - 1)
                )
            return cls._dealt(part_df.drop("group"), stop - start)

        return [
            build_part(start, stop)
            for start, stop in pairwise(map(find_split_offset, range(n_parts + 1)))
        ]

    @classmethod
    def _dealt(cls, rows: DataFrame, n_bytes: int) -> BlockedCorpus:
        block_id = F.pmod(_spread(), F.lit(block_count(n_bytes)))
        return cls(rows.withColumn("block", block_id), n_bytes)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the combined output."""
        return self.rows.groupBy("block").applyInArrow(
            lambda rows: func(_sort_by_all_columns(rows)), schema
        )

    def apply_with(
        self,
        replies_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its replies, sorted by shard, and apply `func` to the pair."""
        cogrouped = self.rows.groupBy("block").cogroup(replies_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_replies: func(
                _sort_by_all_columns(rows), block_replies.sort_by("shard")
            ),
            schema,
        )


def _total_bytes() -> Column:
    return F.zeroifnull(F.sum(F.octet_length(text_bytes()) + 16))


def _spread() -> Column:
    return F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))


def _sort_by_all_columns(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in rows.column_names])


def build_shard_messages(
    shard_ids: np.ndarray, source_block: pa.Table | None = None, **values: np.ndarray
) -> pa.Table:
    """Build one row per shard with its slice of each array in `values`.

    `shard_ids` must be ascending. If `source_block` is given, rows include its ID to route replies.
    """
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    columns = {
        "shard": shard_ids[starts],
        **_to_list_arrays(values, np.append(starts, len(shard_ids))),
    }
    if source_block is not None:
        columns["block"] = pa.repeat(source_block["block"][0], len(starts))
    return pa.table(columns)


def flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(messages[name]).to_numpy()


def build_replies(
    messages: pa.Table, request_col: str, **values: np.ndarray
) -> pa.Table:
    """Split `values`, which align with the flattened `request_col`, into one reply per message."""
    sizes = pc.list_value_length(messages[request_col]).to_numpy()
    reply_columns = _to_list_arrays(
        values, np.cumulative_sum(sizes, include_initial=True)
    )
    return pa.table(
        {"shard": messages["shard"], **reply_columns, "block": messages["block"]}
    )


def pack_shard_messages(shard_ids: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Build shard messages with binary arrays, which Spark copies in bulk instead of per element."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return pa.table(
        {
            "shard": shard_ids[starts],
            **to_binary_arrays(values, np.append(starts, len(shard_ids))),
        }
    )


def unpack_column(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Decode a binary column into a flat, read-only NumPy array of `dtype`."""
    chunked = messages[name]
    column = chunked.chunk(0) if chunked.num_chunks == 1 else chunked.combine_chunks()
    if not len(column):
        return np.empty(0, dtype)
    _, offsets_buffer, data_buffer = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, column.offset + len(column) + 1
    )
    return np.frombuffer(
        memoryview(data_buffer)[offsets[column.offset] : offsets[-1]], dtype
    )


def to_binary_arrays(
    values: dict[str, np.ndarray], offsets: np.ndarray
) -> dict[str, pa.BinaryArray]:
    """Convert each array to a binary column whose row `i` holds `array[offsets[i]:offsets[i + 1]]`."""

    def to_binary_array(array: np.ndarray) -> pa.BinaryArray:
        offsets_buffer = pa.array(offsets * array.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(array))]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    return {name: to_binary_array(array) for name, array in values.items()}


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _to_list_arrays(
    values: dict[str, np.ndarray], offsets: np.ndarray
) -> dict[str, pa.ListArray]:
    return {name: to_list_array(array, offsets) for name, array in values.items()}
