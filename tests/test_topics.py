"""Tests for publishing to and reading from the topic. Hosts and corrupt payloads are synthetic."""

from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.plans.topic import (
    PublishReport,
    dead_letter_table,
    store_dead_letters,
    publish_responses,
)
from isotherm.sources.topic import FolderTopic, from_kafka, open_topic, to_kafka
from isotherm.streaming.runtime import Schedule, await_termination
from tests.samples import (
    time_at,
    deliver,
    make_document,
    epoch_seconds,
    make_df,
    make_record,
    make_response,
    values,
)


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = open_topic(spark, "kafka://a.invalid:9092,b.invalid:9092")
    assert topic.read_options().items() >= {
        ("kafka.bootstrap.servers", "a.invalid:9092,b.invalid:9092"),
        ("subscribe", "weather_raw"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
    }


def test_topic_uri_sets_topic_name_and_options(spark):
    topic = open_topic(spark, "kafka://a.invalid:9092/other?maxOffsetsPerTrigger=5")
    assert topic.write_options()["topic"] == "other"
    assert topic.read_options()["maxOffsetsPerTrigger"] == "5"


def test_backlog_can_be_consumed_in_bounded_batches(spark, tmp_path):
    for offset in range(3):
        deliver(tmp_path / "topic", [make_record(offset, time_at(), make_document())])
    stream_df = open_topic(spark, f"{tmp_path}/topic?maxFilesPerTrigger=2").stream()

    batch_sizes = []
    config = Schedule(str(tmp_path / "progress"), every=None)
    await_termination(
        config.for_each_batch(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [2, 1]


def test_sent_at_and_response_id_round_trip_through_kafka_headers(spark):
    schema = "value string, sent_at timestamp_ntz, response_id bigint"
    produced_df = to_kafka(
        make_df(spark, schema, [("імла", time_at(0.01), 7), ("plain", None, None)])
    )
    assert "key" not in produced_df.columns

    broker_time = F.timestamp_seconds(F.lit(epoch_seconds(time_at(5))))
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(1), "offset": F.lit(2), "timestamp": broker_time}
    )
    assert values(from_kafka(consumed_df), "sent_at", "value", "response_id") == [
        (time_at(0.01), "імла".encode(), 7),
        (time_at(5), b"plain", None),
    ]


def test_publish_skips_failed_and_already_published_responses(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    responses = [
        make_response(1, make_document()),
        make_response(2, make_document(), 203),
        make_response(3, "<html>"),
    ]
    assert publish_responses(
        make_df(spark, schemas.RESPONSES, responses), topic
    ) == PublishReport(1, 2)

    responses += [make_response(4, make_document()), make_response(5, None, None)]
    assert publish_responses(
        make_df(spark, schemas.RESPONSES, responses), topic
    ) == PublishReport(2, 3)
    assert values(topic.read(), "response_id") == [1, 4]
    assert topic.read().select(*schemas.RECORD_KEY).distinct().count() == 2


def test_store_dead_letters_preserves_raw_bytes_and_is_idempotent(spark, tmp_path):
    deliver(
        tmp_path / "topic",
        [
            make_record(0, time_at(), make_document()),
            make_record(1, time_at(), b"\xff\x00"),
        ],
    )
    dead_letters = dead_letter_table(spark, str(tmp_path / "letters"))
    for _ in range(2):
        store_dead_letters(FolderTopic(spark, str(tmp_path / "topic")), dead_letters)
    assert values(dead_letters.read(), "value", "reason") == [
        (b"\xff\x00", "not_object")
    ]
