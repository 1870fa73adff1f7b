"""Audits of the ingestion sources: API polls, the topic and the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import SECONDS_PER_HOUR, date_of, hour_start, add_seconds
from isotherm.functions.numbers import floor_div
from isotherm.functions.text import json_shape
from isotherm.operators.documents import (
    accepted_events,
    is_accepted,
    observation_time,
    poll_succeeded,
    with_parsed_document,
)
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.sequences import with_adjacent, with_preceding_max
from isotherm.plans.raw_files import is_document_key, with_observation
from isotherm.schemas import MEASURED_VALUES, OBSERVATION_KEY, SEND_ORDER
from isotherm.workspace import materialize

# The JSON paths declared in `schemas.WEATHER_DOCUMENT`.
DECLARED_PATHS = (
    "name",
    "dt",
    "main",
    "main.temp",
    "main.humidity",
    "weather",
    "weather[]",
    "weather[].description",
    "cod",
)


def summarize_failed_polls(responses: DataFrame) -> DataFrame:
    """Count non-200 polls by hour, status and message, with their share of the hour's polls."""
    polls = responses.withColumn("fetch_hour", hour_start("fetched_at"))
    failed_polls = polls.filter(~poll_succeeded())
    # Parse as a variant to keep the JSON type; a string field would also accept numbers and objects.
    message = F.col("document.message")
    message_text = F.when(
        F.schema_of_variant(message) == "STRING", message.cast("string")
    )
    failure_counts = (
        with_parsed_document(failed_polls, "body", "message variant")
        .groupBy("fetch_hour", "http_status", message_text.alias("message"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("requested_city").alias("cities"),
        )
    )
    return (
        failure_counts.join(polls.groupBy("fetch_hour").count(), "fetch_hour")
        .withColumn("share", F.col("failures") / F.col("count"))
        .drop("count")
    )


def find_outages(responses: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Find each city's runs of consecutive failed polls and their recovery time, if any.

    Polls are ordered by `response_id`. The failures in a run and the success that ends it share the
    same preceding successful poll, so that poll's ID is the grouping key.
    """
    response_id = F.col("response_id")
    succeeded = F.col("succeeded")
    fetched_at = F.col("fetched_at")
    polls = with_preceding_max(
        responses.select(
            "requested_city",
            response_id,
            fetched_at,
            poll_succeeded().alias("succeeded"),
        ),
        keys=["requested_city"],
        block=floor_div(response_id, block_size),
        order=["response_id"],
        value=F.when(succeeded, response_id),
        name="success_before",
    )
    runs = polls.groupBy(F.col("requested_city").alias("city"), "success_before").agg(
        F.min(F.when(~succeeded, fetched_at)).alias("first_failed"),
        F.max(F.when(~succeeded, fetched_at)).alias("last_failed"),
        F.count_if(~succeeded).alias("failures"),
        F.max(F.when(succeeded, fetched_at)).alias("recovered_at"),
    )
    return runs.filter(F.col("failures") > 0).drop("success_before")


def compute_poll_yield(
    responses: DataFrame, stale_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count the polls per city that returned a new observation, a duplicate, or nothing usable.

    A high `repeats` count means a city is polled more often than the service updates it, which
    wastes API quota. `stale` counts the responses that were over `stale_seconds` old when fetched.
    """
    observed_at = F.col("observed")
    poll_count = F.col("polls")
    is_usable = observed_at.isNotNull()
    parsed_responses = with_parsed_document(
        responses, "body", "dt bigint, cod int"
    ).withColumn(
        "observed", F.when(poll_succeeded() & is_accepted(), observation_time())
    )
    is_stale = observed_at < add_seconds("fetched_at", -stale_seconds)
    return (
        parsed_responses.groupBy(F.col("requested_city").alias("city"), observed_at)
        .agg(F.count("*").alias("polls"), F.count_if(is_stale).alias("stale"))
        .groupBy("city")
        .agg(
            F.sum(poll_count).alias("polls"),
            F.count(observed_at).alias("observations"),
            F.sum(F.when(is_usable, poll_count - 1).otherwise(0)).alias("repeats"),
            F.sum(F.when(is_usable, 0).otherwise(poll_count)).alias("unusable"),
            F.sum("stale").alias("stale"),
        )
    )


def find_offset_gaps(records: DataFrame, block_size: int = 512) -> DataFrame:
    """Find the ranges of missing offsets between records within each topic partition.

    Nearly every record has both adjacent offsets, which can be checked within a small block. Only
    the records at a gap boundary are then paired across the whole topic partition.
    """
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    boundaries = (
        with_adjacent(
            records.select(*SEND_ORDER), "partition_id", offset, 1, block_size
        )
        .filter(F.isnull("previous") | F.isnull("next"))
        .select(*SEND_ORDER, F.isnull("previous").alias("follows_gap"))
    )
    paired_boundaries = with_preceding_max(
        materialize(boundaries),
        keys=["partition_id"],
        block=floor_div(offset, block_size**2),
        order=["msg_offset"],
        value=F.struct("msg_offset", "sent_at"),
        name="previous",
    )
    return paired_boundaries.filter(
        F.col("follows_gap") & previous_offset.isNotNull()
    ).select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("lost_records"),
        F.col("previous.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )


def detect_schema_drift(raw_files: DataFrame) -> DataFrame:
    """List each JSON path and type with its file count, landing times and whether it is declared.

    Most documents share their structure with many others, so they are aggregated by shape before
    the shapes are exploded into paths.
    """
    shapes = raw_files.groupBy(json_shape("body").alias("shape")).agg(
        F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    path_and_type = F.col("pair")
    return (
        shapes.withColumn(
            "pair", F.explode(F.from_json("shape", "array<array<string>>"))
        )
        .groupBy(path_and_type[0].alias("path"), path_and_type[1].alias("json_type"))
        .agg(
            F.sum("files").alias("files"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
        .withColumn("declared", F.col("path").isin(*DECLARED_PATHS))
    )


def reconcile_ingest_paths(raw_files: DataFrame, records: DataFrame) -> DataFrame:
    """Count the observations per date found only in the files, only in the topic, or in both.

    An observation found in both sources matches if at least one version is identical in both.
    """
    version_columns = (*OBSERVATION_KEY, *MEASURED_VALUES)
    file_rows = with_observation(raw_files.filter(is_document_key()))
    file_rows = file_rows.withColumnRenamed("observation_time", "actual_weather_time")
    combined_rows = file_rows.select(
        *version_columns, F.lit(True).alias("filed")
    ).union(accepted_events(records).select(*version_columns, F.lit(False)))
    in_files = F.col("in_files")
    on_topic = F.col("on_topic")
    has_match = F.col("agrees")
    return (
        drop_null_rows(combined_rows, *OBSERVATION_KEY)
        .groupBy(*version_columns)
        .agg(
            F.bool_or("filed").alias("in_files"),
            F.bool_or(~F.col("filed")).alias("on_topic"),
        )
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.bool_or(in_files).alias("in_files"),
            F.bool_or(on_topic).alias("on_topic"),
            F.bool_or(in_files & on_topic).alias("agrees"),
        )
        .groupBy(date_of("actual_weather_time").alias("observation_date"))
        .agg(
            F.count_if(~on_topic).alias("only_files"),
            F.count_if(~in_files).alias("only_topic"),
            F.count_if(has_match).alias("agreeing"),
            F.count_if(in_files & on_topic & ~has_match).alias("differing"),
        )
    )
