"""File system operations missing from the DataFrame API, for any Hadoop-compatible path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on HDFS, an object store or local disk. Metadata operations only."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def require(self) -> str:
        """Return the path, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self.path

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        fs, path = self._resolved
        return fs.makeQualified(path).toString().rstrip("/")

    def feeds(self, df: DataFrame) -> bool:
        """Return whether `df` reads this file or any file under this directory.

        The DataFrame's root paths are checked first. Its input files, which can number in the
        millions, are listed only if this location is nested under one of those roots.
        """
        prefix = _to_path_prefix(self.qualified())
        roots = [_to_path_prefix(root) for root in _get_root_paths(df)]
        if any(root.startswith(prefix) for root in roots):
            return True
        return any(prefix.startswith(root) for root in roots) and any(
            _to_path_prefix(unquote(uri)).startswith(prefix) for uri in df.inputFiles()
        )

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children; empty if it is missing."""
        fs, path = self._resolved
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob such as "year=*/month=*"."""
        fs, path = (self / pattern)._resolved
        return len(fs.globStatus(path) or ())

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._resolved
        fs.createNewFile(path)

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self._resolved
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to `target`, which must not exist."""
        fs, path = self._resolved
        _, target_path = target._resolved
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def scratch(self) -> Iterator[Location]:
        """Yield a uniquely named temporary subdirectory.

        It is removed if the block succeeds, and kept for recovery or inspection if it fails.
        """
        temp_dir = self / uuid.uuid4().hex
        yield temp_dir
        fs, path = temp_dir._resolved
        fs.delete(path, True)

    @contextmanager
    def flag(self) -> Iterator[None]:
        """Create this marker file on entry and delete it only if the block succeeds."""
        fs, path = self._resolved
        if not fs.createNewFile(path):
            raise FileExistsError(self.path)
        yield
        fs.delete(path, False)

    @cached_property
    def _resolved(self):
        """The Hadoop `FileSystem` and `Path`, cached because each lookup step is a JVM call."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _get_root_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources in the analyzed plan of `df`."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() != "LogicalRelation":
            continue
        if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            yield from (paths.apply(index).toString() for index in range(paths.size()))


def _to_path_prefix(uri: str) -> str:
    """Normalize `uri` for prefix matching: strip the scheme and end with a single slash."""
    return f"{uri.partition(':')[2].strip('/')}/"
