"""Compaction of the small files left by frequent appends, without changing the data."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.frames import conform_to_schema, fingerprint
from isotherm.sinks.table import RowMismatchError, Table

log = logging.getLogger(__name__)

MIN_FILE_BYTES = 64 * 1024 * 1024

# Shuffle adjacent rows in chunks so that they still compress well in the output files.
_ROWS_PER_SHUFFLE_CHUNK = 1024


@dataclass(frozen=True)
class PartitionFileStats:
    """A partition's data file count and total size in bytes."""

    files: int
    size: int

    def fitting(self, file_bytes: int) -> int:
        """Return the number of files of size `file_bytes` needed to hold the partition."""
        return math.ceil(self.size / file_bytes)


@dataclass(frozen=True)
class CompactionResult:
    """The partitions eligible for compaction, and every partition's file stats before and after."""

    closed: list[str]
    before: dict[str, PartitionFileStats]
    after: dict[str, PartitionFileStats]


def get_partition_file_stats(table: Table) -> dict[str, PartitionFileStats]:
    """Return the file count and total size of each partition, ordered by partition value."""
    if not table.location.exists():
        return {}
    # With the content column pruned, binaryFile returns one row per file without opening any.
    files = table.spark.read.load(table.path, "binaryFile")
    totals = (
        conform_to_schema(files, f"{table.schema}, length bigint")
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("files"), F.sum("length").alias("size"))
        .orderBy(*table.partition_by)
        .select(table.partition_name(), "files", "size")
    )
    return {
        name: PartitionFileStats(count, size) for name, count, size in totals.collect()
    }


def compact(
    table: Table, open_partitions: int = 1, min_file_bytes: int = MIN_FILE_BYTES
) -> CompactionResult:
    """Compact each partition to at most `ceil(size / min_file_bytes)` files.

    Skips the newest `open_partitions`, which are still being written, and partitions that are
    already compact. If a partition has a directory per city, each is compacted separately.
    """
    if table.owned_by_stream:
        raise ValueError(
            f"{table.path} belongs to a stream's file sink; seal its days instead"
        )
    table.resume()
    before = after = get_partition_file_stats(table)
    closed_partitions = list(before)[: max(len(before) - open_partitions, 0)]
    if table.folder_columns != table.partition_by:
        _compact_within_folders(table, closed_partitions, min_file_bytes)
        return CompactionResult(
            closed_partitions, before, get_partition_file_stats(table)
        )
    # Merging improves compression, so the first pass may still leave too many files for the new
    # size. Targeting twice the minimum file size ensures that every pass reduces the file count.
    while target_file_counts := {
        name: after[name].fitting(2 * min_file_bytes)
        for name in closed_partitions
        if after[name].files > after[name].fitting(min_file_bytes)
    }:
        _rewrite_partitions(table, target_file_counts)
        after = get_partition_file_stats(table)
        log.info("compacted %d partitions of %s", len(target_file_counts), table.path)
    return CompactionResult(closed_partitions, before, after)


def build_compaction_report(silver: Table, compaction: CompactionResult) -> DataFrame:
    """Summarize each silver partition's rows and its file counts before and after compaction."""
    files_before, files_after = (
        _lookup_by_partition(
            silver, {name: stats.files for name, stats in partition_stats.items()}
        )
        for partition_stats in (compaction.before, compaction.after)
    )
    return (
        silver.read()
        .groupBy(*silver.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("cities"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .withColumn("compacted", silver.partition_name().isin(compaction.closed))
        .withColumns({"files_before": files_before, "files_after": files_after})
    )


def _lookup_by_partition(table: Table, mapping: dict[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, bigint>")[
        table.partition_name()
    ]


def _make_integrity_check(
    original: DataFrame, table: Table
) -> Callable[[DataFrame], None]:
    def check_rows_unchanged(rewritten: DataFrame) -> None:
        if fingerprint(rewritten) != fingerprint(
            conform_to_schema(original, table.schema)
        ):
            raise RowMismatchError(f"compacting {table.path} would change its rows")

    return check_rows_unchanged


def _compact_within_folders(
    table: Table, closed_partitions: list[str], min_file_bytes: int
) -> None:
    """Rewrite the `closed_partitions` that contain a directory with too many files."""
    if not closed_partitions:
        return
    files = table.spark.read.load(table.path, "binaryFile")
    folders = (
        conform_to_schema(files, f"{table.schema}, path string, length bigint")
        .groupBy(*table.partition_by, F.regexp_replace("path", "/[^/]*$", ""))
        .agg((F.count("*") > F.ceil(F.sum("length") / min_file_bytes)).alias("crowded"))
    )
    if to_compact := sorted(
        set(table.partitions_of(folders.filter("crowded"))) & set(closed_partitions)
    ):
        original = table.read_partitions(to_compact)
        table.rewrite(table.clustered(original), _make_integrity_check(original, table))
        log.info("compacted %d partitions of %s", len(to_compact), table.path)


def _rewrite_partitions(table: Table, target_file_counts: dict[str, int]) -> None:
    original = table.scan().filter(
        table.partition_name().isin(list(target_file_counts))
    )
    # Distribute rows by source file and position, not by value, so that duplicates spread evenly
    # and task retries are deterministic.
    chunk_index = F.floor(F.col("_metadata.row_index") / _ROWS_PER_SHUFFLE_CHUNK)
    chunk_hash = F.xxhash64("_metadata.file_path", chunk_index)
    # Use one task per output file; hash partitioning would give some tasks several and others none.
    file_offsets = dict(
        zip(target_file_counts, accumulate(target_file_counts.values(), initial=0))
    )
    file_id = _lookup_by_partition(table, file_offsets) + F.pmod(
        chunk_hash, _lookup_by_partition(table, target_file_counts)
    )
    repartitioned = original.repartitionById(
        sum(target_file_counts.values()), file_id.cast("int")
    )
    table.rewrite(
        conform_to_schema(repartitioned, table.schema),
        _make_integrity_check(original, table),
    )
