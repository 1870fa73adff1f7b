"""Batch jobs that publish to the raw topic or store its rejected records as dead letters."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of, to_instant
from isotherm.operators.documents import (
    encode_observation,
    filter_json_objects,
    poll_succeeded,
    rejected_records,
)
from isotherm.schemas import RECORD_KEY, RECORD_POSITION
from isotherm.sinks.table import Table
from isotherm.sources.topic import Topic

log = logging.getLogger(__name__)

_DEAD_LETTER_SCHEMA = (
    f"{RECORD_POSITION}, sent_at timestamp_ntz, reason string, cod int, value_bytes bigint, "
    "value binary, sent_date date"
)


@dataclass(frozen=True)
class PublishReport:
    """Counts of responses present on the topic and responses skipped as invalid."""

    published: int
    skipped: int


def publish_responses(responses: DataFrame, topic: Topic) -> PublishReport:
    """Publish responses with status 200 and a JSON object body, leaving the body unchanged.

    Each record carries its `response_id`, so responses already on the topic are not resent. The
    published count includes them along with the newly sent ones.
    """
    first_fetch_ms = F.unix_millis(to_instant(F.min("fetched_at")))
    total_count, since_ms = responses.agg(F.count("*"), first_fetch_ms).first()

    def read_published_ids() -> DataFrame:
        return topic.read(since_ms).select("response_id")

    valid_df = filter_json_objects(responses.filter(poll_succeeded()), "body")
    messages = valid_df.withColumnsRenamed({"body": "value", "fetched_at": "sent_at"})
    topic.publish(messages.join(read_published_ids(), "response_id", "left_anti"))

    published_count = responses.join(
        read_published_ids(), "response_id", "left_semi"
    ).count()
    log.info(
        "published %d responses and skipped %d",
        published_count,
        total_count - published_count,
    )
    return PublishReport(published_count, total_count - published_count)


def replay_history(batch_silver: DataFrame, topic: Topic) -> None:
    """Re-encode every batch silver row as a raw event and publish it to the topic."""
    topic.publish(
        batch_silver.select(encode_observation("observation_time").alias("value"))
    )


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected records and their raw payloads, partitioned by send date."""
    return Table(spark, path, _DEAD_LETTER_SCHEMA, ("sent_date",))


def dead_letter_rows(records: DataFrame) -> DataFrame:
    """Return the records the silver stream rejects, with their payload, reason and send date."""
    return rejected_records(records).withColumn("sent_date", date_of("sent_at"))


def store_dead_letters(topic: Topic, dead_letters: Table) -> None:
    """Append new rejected records to the dead-letter table to keep them past topic retention."""
    dead_letters.append_missing(dead_letter_rows(topic.read()), RECORD_KEY)
