"""The raw topic, backed by Kafka or by a directory of Parquet files.

Both backends return records matching `schemas.TOPIC_RECORDS`, and both accept messages with a
`value` and optional `sent_at` and `response_id`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.files import Location
from isotherm.functions.clock import from_instant, to_instant, utc_now
from isotherm.operators.frames import conform_to_schema
from isotherm.schemas import TOPIC_RECORDS
from isotherm.sinks.table import Table
from isotherm.sources.folders import read_parquet_stream

DEFAULT_TOPIC = "weather_raw"

_MESSAGE_SCHEMA = "value binary, sent_at timestamp_ntz, response_id bigint"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Backend-independent interface to the raw topic."""

    spark: SparkSession

    def read(self, since_millis: int | None = None) -> DataFrame:
        """Read all current records, or those sent at or after the epoch time `since_millis`."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset, skipping lost offsets."""

    def backlog(self) -> dict[int, int] | None:
        """Return the current record count per partition, if it is cheap to compute."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append one keyless record per message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector, which receives `options`."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, since_millis: int | None = None) -> dict[str, str]:
        """Return the connector options for reading from the earliest offset or an epoch time."""
        start_options = {"startingOffsets": "earliest"}
        if since_millis is not None:
            start_options = {
                "startingTimestamp": str(since_millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            # Split skewed topic partitions across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, since_millis: int | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options(since_millis))
        )

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def backlog(self) -> None:
        """Return None, since each micro-batch already reads from every partition with a backlog."""

    def publish(self, messages_df: DataFrame) -> None:
        to_kafka(messages_df).write.save(
            format="kafka", mode="append", **self.write_options()
        )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with `sent_at` and `response_id` as headers."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("sent_at", "response_id")
    )
    non_null_headers = F.filter(
        F.array(*headers), lambda header: header["value"].isNotNull()
    )
    return conform_to_schema(messages_df, _MESSAGE_SCHEMA).select(
        "value", non_null_headers.alias("headers")
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(
            _get_header("sent_at", "timestamp_ntz"), from_instant("timestamp")
        ).alias("sent_at"),
        "value",
        _get_header("response_id", "bigint").alias("response_id"),
    )


def _get_header(name: str, data_type: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return F.get(matching_headers, 0)["value"].cast("string").try_cast(data_type)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used for topic exports or when no broker is available."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, since_millis: int | None = None) -> DataFrame:
        records_df = Table(self.spark, self.path, TOPIC_RECORDS).read()
        if since_millis is None:
            return records_df
        return records_df.filter(F.unix_millis(to_instant("sent_at")) >= since_millis)

    def stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.path, TOPIC_RECORDS, **self.options)

    def backlog(self) -> dict[int, int]:
        return dict(self.read().groupBy("partition_id").count().collect())

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to a new topic partition per task, so unique offsets need no sort."""
        (next_partition_id,) = (
            self.read().agg(F.zeroifnull(F.max("partition_id") + 1)).first()
        )
        records_df = conform_to_schema(messages_df, _MESSAGE_SCHEMA).withColumns(
            {
                "partition_id": F.spark_partition_id() + next_partition_id,
                "msg_offset": F.monotonically_increasing_id().bitwiseAND(
                    _ROW_INDEX_MASK
                ),
                "sent_at": F.coalesce("sent_at", utc_now()),
            }
        )
        self.mirror(records_df)

    def mirror(self, records_df: DataFrame) -> None:
        """Append records from another topic, preserving partitions, offsets and timestamps."""
        conform_to_schema(records_df, TOPIC_RECORDS).write.mode("append").parquet(
            self.path
        )


def open_topic(spark: SparkSession, location: str, may_be_new: bool = False) -> Topic:
    """Open the topic at `location`: either `kafka://host:port[,host:port][/name]` or a directory.

    Source options go in the query string. `?maxOffsetsPerTrigger=50000000`, or
    `?maxBytesPerTrigger=50g` for a directory, splits a backlog across several micro-batches.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name or DEFAULT_TOPIC, options)
    if not may_be_new:
        Location(spark, address).require()
    return FolderTopic(spark, address, options)
