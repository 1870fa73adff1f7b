"""An input directory where another program writes one file per object.

Spark's file sources skip empty files and names that start with `_` or `.`. In an inbox these are
regular data, and an empty document must fail its run. Tasks therefore list, read and move the
files directly through Arrow's file systems: local and mounted disks, S3, GCS and HDFS.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.files import Location
from isotherm.functions.clock import from_instant
from isotherm.workspace import materialize

_Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_overlooked(file: fs.FileInfo) -> bool:
    """Return whether Spark's file sources may skip this file as empty or hidden."""
    return file.size == 0 or file.base_name.startswith(("_", "."))


@dataclass(frozen=True)
class Inbox:
    """A source for the files under `folder`, optionally filtered by the `takes` predicate.

    `name_of` converts a relative path to an object name, reversing any escaping.
    """

    spark: SparkSession
    folder: str
    name_of: Callable[[str], str] = str
    takes: Callable[[fs.FileInfo], bool] = lambda _: True

    def read(self) -> DataFrame:
        """Read the current files as raw objects keyed by "raw/" + name, with a `path` column.

        Listing and reading are distributed. Files that land after their directory has been listed
        are not included.
        """
        location = Location(self.spark, self.folder)
        name_of = self.name_of
        location.require()
        uri = location.qualified()

        @F.arrow_udf("name string, body binary")
        def read_files(paths: pa.Array) -> pa.Array:
            filesystem, root = resolve_filesystem(uri)

            def read_file(path: str) -> dict:
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    return {"name": name_of(path), "body": file.read()}

            result_type = pa.struct({"name": pa.string(), "body": pa.binary()})
            return pa.array(map(read_file, paths.to_pylist()), result_type)

        paths_df = self._list(uri).repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        objects_df = paths_df.withColumn("file", read_files("path")).select(
            F.concat(F.lit("raw/"), "file.name").alias("object_key"),
            from_instant(F.timestamp_micros("micros")).alias("landed_at"),
            F.col("file.body").cast("string").alias("body"),
            "path",
        )
        return materialize(objects_df)

    def move_out(self, objects_df: DataFrame, target: str) -> int:
        """Move the objects' files to a new directory under `target`, on the same file system."""
        source = Location(self.spark, self.folder).qualified()
        destination = f"{Location(self.spark, target).qualified()}/{uuid.uuid4().hex}"

        @F.arrow_udf("boolean")
        def move_files(paths: pa.Array) -> pa.Array:
            (filesystem, root), (_, new_root) = resolve_filesystem(
                source
            ), resolve_filesystem(destination)
            # On a task retry, some files may already have been moved.
            file_infos = filesystem.get_file_info(
                [f"{root}/{path}" for path in paths.to_pylist()]
            )
            paths_to_move = [
                file.path.removeprefix(root) for file in file_infos if file.is_file
            ]
            for directory in {
                posixpath.dirname(new_root + path) for path in paths_to_move
            }:
                filesystem.create_dir(directory)
            for path in paths_to_move:
                filesystem.move(root + path, new_root + path)
            return pa.array([file.is_file for file in file_infos], pa.bool_())

        return (
            objects_df.select(move_files("path").alias("moved"))
            .agg(F.count_if("moved"))
            .first()[0]
        )

    def _list(self, uri: str) -> DataFrame:
        """List file paths and mtimes breadth-first, so a task holds one directory at a time."""
        file_filter = self.takes
        n_tasks = self.spark.sparkContext.defaultParallelism

        def iter_entries(dir_batches: _Batches) -> Iterator[dict]:
            filesystem, root = resolve_filesystem(uri)
            for subdir in (
                path for batch in dir_batches for path in batch["path"].to_pylist()
            ):
                # A subdirectory may be removed before its level is listed.
                selector = fs.FileSelector(f"{root}/{subdir}", allow_not_found=True)
                for entry in filesystem.get_file_info(
                    selector if subdir else fs.FileSelector(root)
                ):
                    path = entry.path.removeprefix(f"{root}/")
                    if entry.type == fs.FileType.Directory:
                        yield {"path": path, "micros": 0, "is_folder": True}
                    elif entry.is_file and file_filter(entry):
                        yield {
                            "path": path,
                            "micros": entry.mtime_ns // 1000,
                            "is_folder": False,
                        }

        def list_directories(dir_batches: _Batches) -> _Batches:
            for entries in batched(iter_entries(dir_batches), 10_000):
                yield pa.RecordBatch.from_pylist(list(entries))

        schema = "path string, micros bigint, is_folder boolean"
        file_dfs = []
        dirs_df = self.spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
        while True:
            entries_df = materialize(dirs_df.mapInArrow(list_directories, schema))
            file_dfs.append(
                entries_df.filter(~F.col("is_folder")).select("path", "micros")
            )
            subdirs_df = entries_df.filter("is_folder").select("path")
            if subdirs_df.isEmpty():
                return reduce(DataFrame.union, file_dfs)
            dirs_df = subdirs_df.repartition(n_tasks, "path")
