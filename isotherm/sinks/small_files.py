"""Append small Parquet files to a large number of partitions on a local or mounted filesystem.

Without its native library, Hadoop forks a process to set permissions on every directory, data file
and checksum file. That is far slower than writing a few rows, so tasks write with PyArrow instead.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.files import Location
from isotherm.workspace import materialize

_Batches = Iterator[pa.RecordBatch]

_STAGING, _FOLDER = "_appends", "_folder"
_BYTES_PER_CHECKSUM = 512
# Characters that Spark escapes in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def is_locally_accessible(table: Location) -> bool:
    """Return whether `table` is a local path and the JVM encodes filenames as UTF-8, like Python."""
    encoding = table.spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return table.qualified().startswith("file:") and encoding == "UTF-8"


def append_to_partitions(
    rows: DataFrame,
    table: Location,
    partition_cols: Sequence[str],
    sort_by: Sequence[str],
    null_placeholder: str,
) -> None:
    """Append one file per task and partition, like `partitionBy(*partition_cols)`.

    Each task attempt writes to a staging directory. Once all tasks succeed, only files from the
    accepted attempts are renamed into the table, so task retries do not create duplicates.
    Partition values must not contain NUL characters.
    """
    values = (
        F.coalesce(F.col(column).cast("string"), F.lit(null_placeholder))
        for column in partition_cols
    )
    keyed_df = rows.withColumn(_FOLDER, F.concat_ws("\0", *values)).drop(
        *partition_cols
    )
    root = table.qualified().removeprefix("file:")

    with (table / _STAGING).scratch() as scratch:
        staging = scratch.qualified().removeprefix("file:")

        def stage_files(batches: _Batches) -> _Batches:
            for files in batched(
                _write_files(batches, Path(staging, uuid.uuid4().hex)), 10_000
            ):
                yield pa.RecordBatch.from_pylist(list(files))

        def commit_files(batches: _Batches) -> _Batches:
            for batch in batches:
                for file in batch.to_pylist():
                    _move_with_checksum(
                        Path(file["path"]),
                        Path(root, _partition_path(partition_cols, file["folder"])),
                    )
                yield batch

        sorted_df = keyed_df.sortWithinPartitions(_FOLDER, *sort_by)
        manifest_df = materialize(
            sorted_df.mapInArrow(stage_files, "path string, folder string")
        )
        manifest_df.mapInArrow(commit_files, manifest_df.schema).write.save(
            format="noop", mode="overwrite"
        )


def _write_files(batches: _Batches, attempt_dir: Path) -> Iterator[dict[str, str]]:
    """Write one file per partition to `attempt_dir`, yielding its `path` and key (`folder`)."""
    attempt_dir.mkdir(parents=True)
    for index, (partition_key, chunks) in enumerate(
        groupby(_split_by_partition(batches), itemgetter(0))
    ):
        path = f"{attempt_dir}/part-{index:05}-{attempt_dir.name}.snappy.parquet"
        _, first_chunk = next(chunks)
        with (
            pa.OSFile(path, "wb") as file,
            pa.BufferedOutputStream(file, 1 << 16) as output_stream,
            pq.ParquetWriter(
                output_stream, first_chunk.schema, store_schema=False
            ) as writer,
        ):
            writer.write_batch(first_chunk)
            for _, chunk in chunks:
                writer.write_batch(chunk)
        _write_checksums(Path(path))
        yield {"path": path, "folder": partition_key}


def _checksum_path(file: Path) -> Path:
    return file.with_name(f".{file.name}.crc")


def _write_checksums(file: Path) -> None:
    """Write the `.crc` sidecar file that Hadoop uses to detect corruption on local reads."""
    with file.open("rb") as data_file, _checksum_path(file).open("wb") as crc_file:
        crc_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4))
        while chunk := data_file.read(_BYTES_PER_CHECKSUM):
            crc_file.write(zlib.crc32(chunk).to_bytes(4))


def _split_by_partition(batches: _Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_keys = pc.run_end_encode(batch[_FOLDER])
        rows = batch.drop_columns(_FOLDER)
        spans = pairwise([0, *encoded_keys.run_ends.to_pylist()])
        for partition_key, (start, stop) in zip(encoded_keys.values.to_pylist(), spans):
            yield partition_key, rows[start:stop]


def _partition_path(partition_cols: Sequence[str], folder: str) -> str:
    values = _PATH_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", folder
    ).split("\0")
    return "/".join(
        f"{column}={value}"
        for column, value in zip(partition_cols, values, strict=True)
    )


def _move_with_checksum(file: Path, folder: Path) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    # On a task retry, some files may already have been moved.
    for source in (_checksum_path(file), file):
        if not (folder / source.name).exists():
            source.rename(folder / source.name)
