"""Shared utilities for starting streaming queries and persisting state between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.files import Location
from isotherm.operators.frames import empty_frame
from isotherm.session import applying, applying_defaults
from isotherm.sinks.table import Table

# Keep unbounded state off-heap in RocksDB, and checkpoint only its changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables AQE for stateful streams, so every task would write a file to every partition.
# Re-enabling it in the batch handler is safe because the stateful operators are already planned.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}
# A plain rename is atomic on a mounted file system. There, Spark's default manager spawns several
# processes per rename to check for symlinks, and every state store renames files in every batch.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Each consumer has its own checkpoint, so each reads every record. With `every=None` the query
    processes all available data and stops; on restart it resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = "1 minute"

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer` with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        is_mounted = Location(spark, self.checkpoint).qualified().startswith("file:")
        with applying_defaults(
            spark,
            {
                **_get_shuffle_partition_conf(spark),
                **(_CHECKPOINT_MANAGER_CONF if is_mounted else {}),
            },
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def append_to(
        self, rows: DataFrame, table: Table, **options: str
    ) -> StreamingQuery:
        """Append the stream to `table` exactly once, passing `options` to Spark's file sink."""
        spark = rows.sparkSession
        with applying_defaults(spark, table.write_settings):
            return self.start(spark, table.stream_writer(rows).options(**options))

    def for_each_batch(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        cache: bool = True,
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its ID. A batch may be replayed after a restart.

        Disable `cache` if the handler reads its batch only once.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if cache:
                batch_df.persist()
            try:
                with applying(batch_df.sparkSession, _AQE_CONF):
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        return self.start(rows.sparkSession, writer)

    def upsert_into(
        self, rows: DataFrame, table: Table, keys: Sequence[str]
    ) -> StreamingQuery:
        """Sync `table` with a streaming aggregation by upserting each batch's updated groups."""
        return self.for_each_batch(
            rows, lambda batch_df, _: table.upsert(batch_df, keys), "update"
        )


def _get_shuffle_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return a default shuffle partition setting based on the available parallelism.

    Each partition has a state store that commits every batch, and the checkpoint fixes the count.
    Spark's default of 200 overloads a single machine and underuses a large cluster. Clusters still
    get at least 200, since some executors may not have started yet.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    return {
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions))
    }


def append_batch(rows: DataFrame, batch_id: int, table: Table) -> None:
    """Append to a table partitioned by `batch_id`. A replayed batch overwrites its partitions."""
    table.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)))


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its exception if it failed."""
    query.awaitTermination()


def run_with_periodic_restarts(
    start_query: Callable[[], StreamingQuery], interval: timedelta
) -> None:
    """Run a query until it terminates, restarting it with `start_query` after every `interval`."""
    terminated = False
    while not terminated:
        query = start_query()
        try:
            terminated = query.awaitTermination(interval.total_seconds())
        finally:
            query.stop()


@dataclass(frozen=True)
class BatchStateTable:
    """State carried between micro-batches, persisted as a table in shared storage.

    Batches alternate between two directories, so a replayed batch can still read the previous
    batch's state and storage does not grow with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str

    _SAVED_BY = "_SAVED_BY_"

    def before(self, batch_id: int) -> DataFrame:
        """Return the previous batch's state, or raise `FileNotFoundError` if it is missing."""
        if batch_id == 0:
            return empty_frame(self.spark, self.schema)
        if batch_id - 1 not in self._saved_batches():
            raise FileNotFoundError(
                f"{self.path} lacks the state of batch {batch_id - 1}"
            )
        return self._slot(batch_id - 1).read()

    def latest(self) -> DataFrame:
        """Return the most recently saved state."""
        return self.before(max(self._saved_batches(), default=-1) + 1)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save `rows` as the state for the next batch, then write a commit marker."""
        slot = self._slot(batch_id)
        slot.overwrite(rows)
        (slot.location / f"{self._SAVED_BY}{batch_id}").touch()

    def _slot(self, batch_id: int) -> Table:
        return Table(self.spark, f"{self.path}/{batch_id % 2}", self.schema)

    def _saved_batches(self) -> list[int]:
        names = (name for slot in (0, 1) for name in self._slot(slot).location.names())
        return [
            int(n.removeprefix(self._SAVED_BY))
            for n in names
            if n.startswith(self._SAVED_BY)
        ]
