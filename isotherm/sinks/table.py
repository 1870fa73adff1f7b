"""A Parquet table with a declared schema, and the write operations that jobs use on it.

Every write except `append` is safe to retry. Each partition supports one writer at a time.
Replacement rows are written to a staging directory and then swapped in by renaming, so a failed
write leaves the table unchanged. The replaced data is retained under `_replaced`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm.files import Location
from isotherm.operators.frames import conform_to_schema, empty_frame, null_safe_join
from isotherm.session import SMALL_SPLIT_SETTINGS, applying_defaults
from isotherm.sinks.small_files import append_to_partitions, is_locally_accessible

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_REWRITES = "_rewrites"
_PUBLISHING = "_PUBLISHING"
_RESUMED = "_RESUMED"
_WHOLE = "_WHOLE"
_CLEARED = "_CLEARED"
_REPLACED = "_replaced"
_NOTES = "_notes"
_FEW_PARTITIONS_THRESHOLD = 100
_FEW_CITY_FOLDERS = 5000
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Opening a file costs more than writing a small one, so a small write to many partitions should
# not be coalesced into one task. The number of output files stays the same.
_MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# With a partition per city, data size does not predict a task's cost, so disable AQE coalescing.
_CITY_PARTITION_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Concurrent writers keep one file open per partition, avoiding the pre-write sort and its spill.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class RowMismatchError(RuntimeError):
    """Raised when a copy does not contain the same rows as its source."""


def _partition_dir_name(column: str) -> Column:
    """Build Spark's partition directory name for a number, date, timestamp or simple string."""
    escaped = F.replace(F.col(column).cast("string"), F.lit(":"), F.lit("%3A"))
    return F.concat(
        F.lit(f"{column}="), F.coalesce(escaped, F.lit(NULL_PARTITION_NAME))
    )


def _partition_value_from_path(column: str, levels_up: int) -> Column:
    """Parse the string value of `column` from the directory `levels_up` above a row's file."""
    path = F.col("_metadata.file_path")
    dir_name = F.substring_index(F.substring_index(path, "/", -levels_up - 1), "/", 1)
    layout_error = F.raise_error(F.concat(path, F.lit(f" is in no folder of {column}")))
    escaped = F.when(
        dir_name.startswith(f"{column}="), F.substr(dir_name, F.lit(len(column) + 2))
    )
    # Values are escaped twice: once for the directory name and again for the URI.
    value = _unescape_path_name(_unescape_path_name(escaped.otherwise(layout_error)))
    return F.when(dir_name != f"{column}={NULL_PARTITION_NAME}", value)


def _unescape_path_name(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


@dataclass(frozen=True)
class Table:
    """A Parquet table. `partition_by` lists calendar-based columns of bounded cardinality."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @classmethod
    def discover(cls, spark: SparkSession, path: str) -> Table:
        """Load the table at `path`, inferring its partition columns and merged schema."""
        df = spark.read.parquet(path, mergeSchema=True)
        sample_file = df.inputFiles()[0]
        partition_cols = tuple(
            name for name in df.columns if f"/{name}=" in sample_file
        )
        if partition_cols[-1:] == ("city",):
            logical_df = df.withColumn("city", F.col("city").cast("string")).drop(
                "exact_city"
            )
            return CityPartitionedTable(
                spark, path, logical_df.schema.toDDL(), partition_cols[:-1]
            )
        return cls(spark, path, df.schema.toDDL(), partition_cols)

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def notes(self) -> Location:
        """The directory for marker files that are preserved when the table's data is replaced."""
        return self.location / _NOTES

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not self.location.exists():
            return empty_frame(self.spark, self.schema)
        return conform_to_schema(self.scan(), self.schema)

    def scan(self, *paths: str) -> DataFrame:
        """Scan the table, or only the directories in `paths`, keeping Spark's `_metadata`."""
        return self._open(self.spark.read, paths)

    def partition_name(self) -> Column:
        """Return each row's partition path, such as "year=2024/month=3"."""
        return F.concat_ws("/", *map(_partition_dir_name, self.partition_by))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in `df`."""
        names_df = (
            df.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return [name for (name,) in names_df.collect()]

    def read_partitions(self, names: Sequence[str]) -> DataFrame:
        """Read the named partitions.

        A small set is read directly by path, so the cost of a batch does not grow with the table.
        """
        if len(names) > _FEW_PARTITIONS_THRESHOLD:
            return self.read().filter(self.partition_name().isin(list(names)))
        partition_dirs = [self.location / name for name in names]
        existing_paths = [
            directory.path for directory in partition_dirs if directory.exists()
        ]
        if not existing_paths:
            return empty_frame(self.spark, self.schema)
        return conform_to_schema(self.scan(*existing_paths), self.schema)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in `df` belong to."""
        if not self.partition_by or not self.location.exists():
            return self.read()
        return self.read_partitions(self.partitions_of(df))

    def least_by_partition(self, df: DataFrame, column: str) -> dict[str, int | str]:
        """Return the minimum of `column` in `df`, keyed by partition name."""
        min_df = df.groupBy(*self.partition_by).agg(F.min(column).alias("least"))
        return dict(min_df.select(self.partition_name(), "least").collect())

    def read_from(
        self, column: str, min_by_partition: Mapping[str, int | str]
    ) -> DataFrame:
        """Read the given partitions, keeping rows where `column` is at least the overall minimum.

        If the column increases with each append, Parquet statistics let Spark skip older files.
        It must be numeric or a string: Spark ignores statistics for `timestamp_ntz`.
        """
        lower_bound = min(min_by_partition.values(), default=None)
        return self.read_partitions(list(min_by_partition)).filter(
            F.col(column) >= lower_bound
        )

    def replace(self, df: DataFrame, arranged: bool = False) -> None:
        """Replace the entire table with `df`, which must not read from the table's directory.

        Set `arranged` to skip the shuffle when each task already covers only a few partitions.
        """
        if self.location.exists():
            replace_tables([(self, self.clustered(df, arranged))])
        else:
            self.overwrite(df, arranged)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the table in place. Unlike `replace`, a failed write can lose the old data."""
        self._write(self.clustered(df, arranged), "overwrite", "static")

    def replace_partitions(
        self, df: DataFrame, also: Sequence[str] = (), arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any in `also` that receive no rows.

        When `also` is given, `df` may be derived from the table itself.
        """
        self.resume()
        if also:
            self.rewrite(self.clustered(df, arranged), also=also)
        else:
            self._write(self.clustered(df, arranged), "overwrite", "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append `df`. Unlike the other writes, this is not idempotent: retries add duplicates."""
        self.resume()
        self._write(self.clustered(df), "append")

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], growing: str | None = None
    ) -> None:
        """Append the rows whose key does not already exist in their partition.

        `growing` names a non-null, increasing key column suitable for `read_from`. It keeps the
        lookup cost constant as a partition fills up over the day.
        """
        self.resume()
        if growing and self.location.exists():
            existing_df = self.read_from(growing, self.least_by_partition(df, growing))
        else:
            existing_df = self.read_touched(df)
        self.append(null_safe_join(df, existing_df.select(*keys), keys, "left_anti"))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing rows with the same key. The key must determine the partition."""
        self.resume()
        existing_df = self.read_touched(df)
        if existing_df.isEmpty():
            self.replace_partitions(df)
        else:
            retained_df = null_safe_join(
                existing_df, df.select(*keys), keys, "left_anti"
            )
            self.rewrite(
                self.clustered(
                    retained_df.unionByName(conform_to_schema(df, self.schema))
                )
            )

    def remove(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Delete the rows that match `df` on `keys`, rewriting only the partitions in `df`."""
        self.resume()
        affected = self.partitions_of(df)
        if not affected:
            return
        retained_df = null_safe_join(
            self.read_partitions(affected), df.select(*keys), keys, "left_anti"
        )
        self.replace_partitions(retained_df, also=affected)

    def remove_where(self, condition: Column) -> None:
        """Delete the rows that match `condition`, rewriting only the affected partitions."""
        self.resume()
        if affected := self.partitions_of(self.read().filter(condition)):
            retained_df = self.read_partitions(affected).filter(
                ~condition.eqNullSafe(True)
            )
            with applying_defaults(self.spark, self.copy_settings):
                self.replace_partitions(retained_df, also=affected, arranged=True)

    def rewrite(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        also: Sequence[str] = (),
    ) -> None:
        """Replace partitions with a DataFrame derived from those same partitions.

        The rows are staged first, one file per task and partition, and `validate` may raise to
        reject them. If the subsequent swap is interrupted, `resume` completes it.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to rewrite")
        with self._swapping(df) as staging_dir:
            staged = self._staged(staging_dir)
            if validate:
                validate(staged.read())
            for name in also:
                (staged.location / name).make_folder()

    def resume(self) -> None:
        """Complete any swap that was interrupted after it started modifying the table."""
        rewrites_dir = self.location / _REWRITES
        for name in rewrites_dir.names():
            staging_dir = rewrites_dir / name
            if (staging_dir / _PUBLISHING).exists() and not (
                staging_dir / _RESUMED
            ).exists():
                self._publish(staging_dir)
                (staging_dir / _RESUMED).touch()

    def stored_partitions(self) -> list[str]:
        """List the names of the partitions that have a directory in storage."""
        names = [""]
        for column in self.partition_by:
            names = [
                f"{parent}/{name}".lstrip("/")
                for parent in names
                for name in (self.location / parent).names()
                if name.startswith(f"{column}=")
            ]
        return names

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure Spark's exactly-once file sink, which commits each micro-batch atomically."""
        return (
            self._as_stored(self.clustered(df))
            .writeStream.format("parquet")
            .outputMode("append")
            .partitionBy(*self.folder_columns)
            .option("path", self.path)
        )

    @property
    def owned_by_stream(self) -> bool:
        """Whether the table has a file sink metadata log, in which case no other job may write."""
        return (self.location / "_spark_metadata").exists()

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The physical partition columns, one per directory level."""
        return self.partition_by

    @property
    def write_settings(self) -> Mapping[str, str]:
        """Session settings tuned for writing this partition layout."""
        return _MANY_PARTITIONS_SETTINGS if self.partition_by else {}

    @property
    def copy_settings(self) -> Mapping[str, str]:
        """Session settings tuned for copying `arranged` rows directly from other files."""
        if self.sort_by or self.folder_columns != self.partition_by:
            return SMALL_SPLIT_SETTINGS
        return SMALL_SPLIT_SETTINGS | _CONCURRENT_WRITER_SETTINGS

    @property
    def _stored_schema(self) -> str:
        return self.schema

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def clustered(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Cluster rows by output directory. Rebalancing splits skewed partitions across tasks.

        Rows already `arranged` by partition skip the shuffle, unless the table has subpartitions.
        """
        df = conform_to_schema(df, self.schema)
        if arranged and self.folder_columns == self.partition_by:
            return df
        return df.hint("rebalance", *self.folder_columns)

    def _open(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        if paths:
            reader = reader.option("basePath", self.path)
        # Cap listing parallelism: by default, Spark launches one task per directory.
        listing_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with applying_defaults(
            self.spark, {_LISTING_PARALLELISM_SETTING: listing_tasks}
        ):
            return reader.schema(self._stored_schema).parquet(*(paths or [self.path]))

    def _staged(self, staging_dir: Location) -> Table:
        return replace(self, path=(staging_dir / "rows").path)

    @contextmanager
    def _swapping(self, df: DataFrame) -> Iterator[Location]:
        """Write `df` to a staging directory and publish it if the `with` block succeeds."""
        with (self.location / _REWRITES).scratch() as staging_dir:
            self._staged(staging_dir)._write(df, "errorifexists")
            yield staging_dir
            with (staging_dir / _PUBLISHING).flag():
                self._publish(staging_dir)

    @contextmanager
    def _replacing(self, df: DataFrame) -> Iterator[None]:
        """Stage and publish `df` like `_swapping`, but replace the entire table."""
        if self.location.feeds(df):
            raise ValueError(f"replacing {self.path} would destroy the job's own input")
        self.resume()
        with self._swapping(df) as staging_dir:
            (staging_dir / _WHOLE).touch()
            yield

    def _publish(self, staging_dir: Location) -> None:
        """Rename the staged data into the table. Safe to retry after a failure at any point."""
        staged = self._staged(staging_dir)
        replace_all = (staging_dir / _WHOLE).exists()
        names = staged.location.names() if replace_all else staged.stored_partitions()
        backup_dir = self.location / _REPLACED / uuid.uuid4().hex
        if replace_all and not (staging_dir / _CLEARED).exists():
            for name in set(self.location.names()) - {
                *names,
                _REWRITES,
                _REPLACED,
                _NOTES,
            }:
                (self.location / name).move_to(backup_dir / name)
            (staging_dir / _CLEARED).touch()
        for name in names:
            if (self.location / name).exists():
                (self.location / name).move_to(backup_dir / name)
            if replace_all or (staged.location / name).names():
                (staged.location / name).move_to(self.location / name)

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        output_df = self._as_stored(df)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.folder_columns, *self.sort_by
            )
        writer = output_df.write.mode(mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        with applying_defaults(df.sparkSession, self.write_settings):
            writer.partitionBy(*self.folder_columns).parquet(self.path)


def replace_tables(replacements: Iterable[tuple[Table, DataFrame]]) -> None:
    """Replace each table's data, keeping row order. All are staged before any is published."""
    with ExitStack() as stack:
        for table, df in replacements:
            stack.enter_context(table._replacing(df))


class CityPartitionedTable(Table):
    """A table whose partitions are subpartitioned by city.

    City names are external input, and one that is not a valid directory name must not fail a job.
    Such names are hashed in the path; the data files always store the original name.
    """

    # Escaping can triple a name's length, and directory names are limited to 255 bytes.
    LONGEST_FOLDER_NAME = 80
    # Matches empty names, NUL bytes, Spark's null partition name and a suffix that listings skip.
    UNUSABLE_FOLDER_NAME = rf"^$|\x00|^{NULL_PARTITION_NAME}$|\._COPYING_$"

    def scan(self, *paths: str) -> DataFrame:
        return self._scan_stored(*paths).withColumn(
            "city", F.coalesce("exact_city", "city")
        )

    def read_city(self, city: str) -> DataFrame:
        """Read the rows for one city, scanning only its partitions."""
        pruned_df = self._scan_stored().filter(
            F.col("city") == self._folder_of(F.lit(city))
        )
        city_df = pruned_df.filter(F.coalesce("exact_city", "city") == city)
        return conform_to_schema(city_df.withColumn("city", F.lit(city)), self.schema)

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (*self.partition_by, "city")

    @property
    def write_settings(self) -> Mapping[str, str]:
        return _CITY_PARTITION_SETTINGS

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, exact_city string"

    def _as_stored(self, df: DataFrame) -> DataFrame:
        city = F.col("city")
        return df.withColumns({"exact_city": city, "city": self._folder_of(city)})

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        if mode != "append" or not is_locally_accessible(self.location):
            return super()._write(df, mode, overwrite_mode)
        output_df = self._as_stored(df)
        with applying_defaults(df.sparkSession, self.write_settings):
            append_to_partitions(
                output_df,
                self.location,
                self.folder_columns,
                self.sort_by,
                NULL_PARTITION_NAME,
            )

    def _scan_stored(self, *paths: str) -> DataFrame:
        """Scan the files, with `city` holding the partition value from the directory name.

        Spark's partition discovery is quadratic in the number of partitions. When there are many,
        the values are parsed from each file's path instead. Filters on them still skip whole files.
        """
        partition_cols = self.folder_columns
        pattern = (
            "city=*" if paths else "/".join(f"{column}=*" for column in partition_cols)
        )
        roots = (Location(self.spark, root) for root in paths or [self.path])
        if sum(root.count(pattern) for root in roots) <= _FEW_CITY_FOLDERS:
            return super().scan(*paths)
        df = self._open(self.spark.read.option("recursiveFileLookup", True), paths)
        partition_values = {
            column: _partition_value_from_path(column, levels_up).cast(
                df.schema[column].dataType
            )
            for levels_up, column in enumerate(reversed(partition_cols), 1)
        }
        return df.withColumns(partition_values)

    def _folder_of(self, city: Column) -> Column:
        is_too_long = F.octet_length(city) > self.LONGEST_FOLDER_NAME
        is_invalid = is_too_long | city.rlike(self.UNUSABLE_FOLDER_NAME)
        return F.when(is_invalid, F.sha2(city, 256)).otherwise(city)
