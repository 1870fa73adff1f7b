"""Stopped, resumed and replayed streams produce the same tables as an uninterrupted stream."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import batched
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isotherm.operators.frames import union_by_name
from isotherm.plans.silver import merged_table
from isotherm.plans.sql import DEAD_LETTERS
from isotherm.plans.topic import dead_letter_table
from isotherm.schemas import SEND_ORDER
from isotherm.session import applying
from isotherm.sinks import lake
from isotherm.sinks.landing import ARCHIVE, QUARANTINE, LandingZone
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from isotherm.sources.dataset import Dataset
from isotherm.sources.folders import read_raw_file_stream
from isotherm.sources.topic import FolderTopic
from isotherm.streaming import alerts, gate, ingest, live, monitoring, sql
from isotherm.streaming.runtime import (
    BatchStateTable,
    Schedule,
    run_with_periodic_restarts,
    await_termination,
)
from tests.faults import stopped_at
from tests.samples import (
    time_at,
    list_data_files,
    deliver,
    make_document,
    epoch_seconds,
    make_df,
    make_record,
    corrupt_data_files,
    unreadable_rows,
    values,
)


@dataclass
class StreamHarness:
    """The source topic, checkpoint config and output path of a stream under test."""

    topic: FolderTopic
    schedule: Schedule
    output: str

    def deliver(self, *records):
        deliver(Path(self.topic.path), records)

    def in_three_runs(
        self, records: list[dict], run_stream: Callable[[], None], fail_after=None
    ):
        """Deliver records over three runs. If set, fail batch two after `fail_after` and retry."""
        for batch_index, batch in enumerate(batched(records, len(records) // 3)):
            self.deliver(*batch)
            if fail_after and batch_index == 1:
                with stopped_at(*fail_after, after=True):
                    run_stream()
            run_stream()


@pytest.fixture
def rig(spark, tmp_path):
    config = Schedule(str(tmp_path / "checkpoint"), every=None)
    return StreamHarness(
        FolderTopic(spark, str(tmp_path / "topic")), config, str(tmp_path / "output")
    )


@pytest.fixture
def in_send_order(odd):
    records = pq.read_table(f"{odd.folder}/topic_messages.parquet")
    return records.sort_by([(name, "ascending") for name in SEND_ORDER]).to_pylist()


@pytest.fixture
def in_any_order(in_send_order):
    return Random(0).sample(in_send_order, len(in_send_order))


def read_without_partition_columns(table):
    return table.read().drop(*table.partition_by)


def test_silver_ingests_exactly_once_and_ignores_uncommitted_files(
    spark, odd, rig, in_any_order
):
    silver = lake.stream_silver_table(spark, rig.output)
    rig.in_three_runs(
        in_any_order,
        lambda: await_termination(
            ingest.start_silver(rig.topic.stream(), silver, rig.schedule)
        ),
    )
    committed_file = Path(rig.output, min(list_data_files(rig.output)))
    committed_file.with_name("part-never-committed.parquet").write_bytes(
        committed_file.read_bytes()
    )

    columns = odd.connection.sql(sql.SILVER_OBSERVATIONS).columns
    odd.assert_matches(silver.read().select(*columns), sql.SILVER_OBSERVATIONS)


def test_concurrent_consumers_stay_active_and_each_read_all_records(
    spark, rig, tmp_path
):
    silver = lake.stream_silver_table(spark, rig.output)
    log_table = monitoring.log_table(spark, str(tmp_path / "log"))
    rig.deliver(make_record(0, time_at(), make_document()))
    queries = [
        start(
            rig.topic.stream(),
            table,
            Schedule(f"{table.path}-progress", every="1 second"),
        )
        for start, table in (
            (ingest.start_silver, silver),
            (monitoring.start_log, log_table),
        )
    ]
    try:
        rig.deliver(make_record(1, time_at(), make_document(temp=None, dt=0)))
        for query in queries:
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in queries:
            query.stop()

    assert values(silver.read(), "msg_offset") == [0, 1]
    assert values(log_table.read(), "line") == [
        "Arden | 5.0°C | 00:00:00",
        "Arden | ??°C | часу немає",
    ]


def test_file_sink_resumes_after_completed_days_are_sealed(spark, rig):
    table = SealedSilver(lake.stream_silver_table(spark, rig.output))

    def ingest_and_seal():
        silver_df = ingest.silver_rows(rig.topic.stream(), ingested_at=F.col("sent_at"))
        await_termination(rig.schedule.append_to(silver_df, table.live))
        table.seal()

    rig.in_three_runs(
        [make_record(day, time_at(days=day), make_document()) for day in range(3)],
        ingest_and_seal,
    )
    corrupt_data_files(f"{rig.output}/year=2024/month=3/day=5")
    assert values(table.read(), "msg_offset", "city") == [
        (n, "Arden") for n in range(3)
    ]


def test_sink_log_expires_only_files_of_sealed_days(spark, rig):
    table = SealedSilver(lake.stream_silver_table(spark, rig.output))
    log_dir = Path(rig.output, "_spark_metadata")
    with applying(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "3"}):
        for batch_id, day in enumerate((0, 5)):
            rig.deliver(make_record(batch_id, time_at(days=day), make_document()))
            silver_df = ingest.silver_rows(
                rig.topic.stream(), ingested_at=F.col("sent_at")
            )
            await_termination(rig.schedule.append_to(silver_df, table.live))
            # Backdate the sink log to simulate each batch running on the day of its data.
            mtime_field = (
                f'"modificationTime":{1000 * epoch_seconds(time_at(days=day))}'
            )
            log_file = log_dir / str(batch_id)
            log_file.write_text(
                re.sub(r'"modificationTime":\d+', mtime_field, log_file.read_text())
            )
            (log_dir / f".{batch_id}.crc").unlink(missing_ok=True)
        assert table.sink_options(timedelta(days=1)) == {}
        table.seal()
        assert values(table.live.read(), "msg_offset") == [0, 1]
        rig.deliver(make_record(2, time_at(days=6), make_document()))
        ingest.run_silver_stream(rig.topic.stream(), table.live, rig.schedule)

    assert values(table.live.read(), "msg_offset") == [1, 2]
    assert values(table.read(), "msg_offset") == [0, 1, 2]


def test_periodically_restarted_stream_writes_exactly_once(spark, rig):
    table = lake.stream_silver_table(spark, rig.output)
    pending_records = [
        make_record(offset, time_at(offset), make_document()) for offset in range(3)
    ]

    def start_query():
        if pending_records:
            rig.deliver(pending_records.pop())
        config = replace(rig.schedule, every="1 second" if pending_records else None)
        query = ingest.start_silver(rig.topic.stream(), table, config)
        if not pending_records:
            await_termination(query)
        return query

    run_with_periodic_restarts(start_query, timedelta(seconds=1))
    assert values(table.read(), "msg_offset") == [0, 1, 2]
    assert not spark.streams.active


def test_dead_letters_are_written_exactly_once_across_restarts(
    spark, odd, rig, in_any_order
):
    table = dead_letter_table(spark, rig.output)
    rig.in_three_runs(
        in_any_order,
        lambda: await_termination(
            ingest.start_dead_letter_stream(rig.topic.stream(), table, rig.schedule)
        ),
    )
    odd.assert_matches(
        read_without_partition_columns(table).drop("value"), DEAD_LETTERS
    )


def test_upsert_stream_applies_corrections_and_ignores_stale_records(spark, rig):
    table = merged_table(spark, rig.output)
    rig.in_three_runs(
        [
            make_record(n, time_at(minute), make_document(temp=minute))
            for n, minute in enumerate([1, 9, 5])
        ],
        lambda: await_termination(
            ingest.start_upsert_stream(rig.topic.stream(), table, rig.schedule)
        ),
        (Table, "upsert"),
    )
    assert values(table.read(), "temperature", "outcome") == [(9.0, "updated")]


def test_quality_gate_validates_whole_minutes_regardless_of_arrival_order(
    spark, odd, rig, in_any_order
):
    tables = {
        name: gate.quality_gate_table(spark, f"{rig.output}/{name}")
        for name in ("silver", "quarantine")
    }
    quality_gate = gate.MinuteQualityGate(*tables.values(), rig.schedule)
    rig.in_three_runs(
        in_any_order,
        lambda: quality_gate.run(rig.topic.stream()),
        (BatchStateTable, "save"),
    )

    output_dfs = (
        table.read().selectExpr("*", f"'{name}' AS destination")
        for name, table in tables.items()
    )
    columns = odd.connection.sql(sql.GATED_EVENTS).columns
    odd.assert_matches(union_by_name(*output_dfs).select(*columns), sql.GATED_EVENTS)


def test_quality_gate_buffers_a_minute_until_its_window_closes(spark, rig):
    silver, quarantine = (
        gate.quality_gate_table(spark, f"{rig.output}/{name}") for name in "sq"
    )
    quality_gate = gate.MinuteQualityGate(silver, quarantine, rig.schedule)

    rig.deliver(
        make_record(0, time_at(0), make_document()),
        make_record(1, time_at(5), make_document()),
    )
    await_termination(quality_gate.start(rig.topic.stream()))
    assert values(silver.read(), "msg_offset") == [0]

    rig.deliver(
        make_record(2, time_at(5.5), make_document(temp=99)),
        make_record(3, time_at(9), make_document()),
    )
    await_termination(quality_gate.start(rig.topic.stream()))
    assert values(silver.read(), "msg_offset") == [0]
    assert values(quarantine.read(), "msg_offset") == [1, 2]


def test_quality_gate_partitions_by_hour_and_does_not_scan_earlier_minutes(spark, rig):
    silver, quarantine = (
        gate.quality_gate_table(spark, f"{rig.output}/{name}") for name in "sq"
    )
    quality_gate = gate.MinuteQualityGate(silver, quarantine, rig.schedule)
    rig.deliver(
        make_record(0, time_at(0), make_document()),
        make_record(1, time_at(5), make_document()),
    )
    await_termination(quality_gate.start(rig.topic.stream()))

    rig.deliver(
        make_record(2, time_at(65), make_document()),
        make_record(3, time_at(70), make_document()),
    )
    with unreadable_rows(silver.path):
        await_termination(quality_gate.start(rig.topic.stream()))
    assert values(silver.read(), "msg_offset", "hour") == [(0, 0), (1, 0), (2, 1)]


def test_dedup_stream_drops_duplicates_across_restarts(spark, odd, rig, in_any_order):
    table = ingest.deduplicated_table(spark, rig.output)
    written_files = set()

    def run_stream():
        await_termination(
            ingest.start_dedup_stream(rig.topic.stream(), table, rig.schedule)
        )
        assert written_files <= list_data_files(rig.output)
        written_files.update(list_data_files(rig.output))

    rig.in_three_runs(in_any_order, run_stream, (Table, "replace_partitions"))
    keys_df = read_without_partition_columns(table).select(
        "city", "actual_weather_time"
    )
    odd.assert_matches(
        keys_df,
        f"SELECT city, actual_weather_time FROM ({sql.DEDUPLICATED_OBSERVATIONS})",
    )
    assert {row[:5] for row in read_without_partition_columns(table).collect()} <= set(
        odd.rows(sql.SILVER_OBSERVATIONS)
    )


@pytest.mark.parametrize(
    ("start", "open_table", "expected"),
    [
        (live.start_hourly_gold, lake.live_gold, sql.HOURLY_GOLD_FROM_TOPIC),
        (live.start_conditions, live.conditions_table, sql.LIVE_CONDITIONS),
        (monitoring.start_health, monitoring.health_table, sql.HEALTH_COUNTERS),
    ],
    ids=["gold", "conditions", "health"],
)
def test_live_tables_are_unaffected_by_arrival_order_and_replays(
    spark, odd, rig, in_any_order, start, open_table, expected
):
    table = open_table(spark, rig.output)
    rig.in_three_runs(
        in_any_order,
        lambda: await_termination(start(rig.topic.stream(), table, rig.schedule)),
        (Table, "upsert"),
    )
    odd.assert_matches(
        table.read().select(*odd.connection.sql(expected).columns), expected
    )


def test_correction_rewrites_only_the_affected_live_gold_partition(spark, rig):
    def run_and_list_files():
        gold = lake.live_gold(spark, rig.output)
        await_termination(
            live.start_hourly_gold(rig.topic.stream(), gold, rig.schedule)
        )
        return list_data_files(rig.output)

    rig.deliver(
        make_record(0, time_at(0), make_document()),
        make_record(1, time_at(60), make_document(time=time_at(60))),
    )
    files_before = run_and_list_files()
    rig.deliver(make_record(2, time_at(70), make_document(temp=7)))

    assert [Path(name).parent.name for name in files_before - run_and_list_files()] == [
        "hour=0"
    ]
    gold_df = lake.hourly_gold_table(spark, rig.output).read()
    assert values(gold_df, "report_hour", "avg_temp") == [
        (time_at(0), 7.0),
        (time_at(60), 5.0),
    ]


def test_stateful_stream_does_not_write_a_file_per_task(spark, rig):
    table = ingest.deduplicated_table(spark, rig.output)
    rig.deliver(
        *(make_record(n, time_at(), make_document(f"City {n}")) for n in range(50))
    )
    await_termination(
        ingest.start_dedup_stream(rig.topic.stream(), table, rig.schedule)
    )
    assert len(list_data_files(rig.output)) == 1


def test_country_windows_handle_restarts_and_out_of_order_records(
    spark, odd, rig, in_any_order
):
    table = live.country_window_table(spark, rig.output)
    cities_df = Dataset(spark, odd.folder).cities()

    def run_stream():
        await_termination(
            live.start_country_window_stream(
                rig.topic.stream(), cities_df, table, rig.schedule
            )
        )

    rig.in_three_runs(in_any_order, run_stream, (Table, "upsert"))
    odd.assert_matches(
        read_without_partition_columns(table).filter("events > 0").drop("late_events"),
        sql.COUNTRY_WINDOWS,
    )


def test_events_more_than_two_hours_late_are_counted_separately(spark, rig):
    table = live.country_window_table(spark, rig.output)
    cities_df = make_df(spark, "city string, country string", [])
    rig.deliver(
        *(
            make_record(n, time_at(minute), make_document())
            for n, minute in enumerate([120, 120.01, 500])
        )
    )
    await_termination(
        live.start_country_window_stream(
            rig.topic.stream(), cities_df, table, rig.schedule
        )
    )

    assert (
        values(table.read().filter("events > 0"), "country", "events")
        == [("unknown", 1)] * 4
    )
    assert live.count_late_events(table) == 2


def test_sessions_handle_restarts_and_out_of_order_records(
    spark, odd, rig, in_any_order
):
    partial_sessions = monitoring.partial_session_table(spark, rig.output)
    rig.in_three_runs(
        in_any_order,
        lambda: await_termination(
            monitoring.start_session_stream(
                rig.topic.stream(), partial_sessions, rig.schedule
            )
        ),
    )
    odd.assert_matches(monitoring.merge_sessions(partial_sessions), sql.FEED_SESSIONS)


def test_gap_equal_to_timeout_does_not_end_a_session(spark, rig):
    partial_sessions = monitoring.partial_session_table(spark, rig.output)
    rig.in_three_runs(
        [
            make_record(n, time_at(minute), make_document())
            for n, minute in enumerate([0, 90, 180.001])
        ],
        lambda: await_termination(
            monitoring.start_session_stream(
                rig.topic.stream(), partial_sessions, rig.schedule
            )
        ),
    )
    sessions = values(monitoring.merge_sessions(partial_sessions), "events", "ended")
    assert sessions == [(1, False), (2, True)]


def test_each_frost_alert_is_raised_once_across_restarts(
    spark, odd, rig, in_send_order
):
    monitor = alerts.FrostMonitor(alerts.alert_table(spark, rig.output), rig.schedule)
    rig.in_three_runs(
        in_send_order,
        lambda: await_termination(monitor.start(rig.topic)),
        (BatchStateTable, "save"),
    )
    odd.assert_matches(read_without_partition_columns(monitor.alerts), sql.FROST_ALERTS)


def test_frost_monitor_waits_for_lagging_partition_and_fails_on_late_events(spark, rig):
    def make_reading(minute, temp, partition):
        return make_record(
            minute,
            time_at(minute),
            make_document(time=time_at(minute), temp=temp),
            partition,
        )

    rig.deliver(make_reading(0, -1, 0), make_reading(600, -2, 0))
    rig.deliver(make_reading(300, 5, 1))
    topic = FolderTopic(spark, rig.topic.path, {"maxFilesPerTrigger": "1"})
    monitor = alerts.FrostMonitor(alerts.alert_table(spark, rig.output), rig.schedule)
    await_termination(monitor.start(topic))
    raised_alerts = values(monitor.alerts.read(), "sent_at", "alert")
    assert raised_alerts == [
        (time_at(0), "frost"),
        (time_at(300), "thaw"),
        (time_at(600), "frost"),
    ]

    rig.deliver(make_reading(100, 5, 2))
    with pytest.raises(Exception, match="EventTooLate"):
        await_termination(monitor.start(topic))


def test_landing_files_are_ingested_once_and_validated_independently(
    spark, rig, tmp_path
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    silver = lake.batch_silver(spark, rig.output)
    landing_zone = LandingZone(spark, f"{tmp_path}/landing")

    def run_stream():
        raw_files_df = read_raw_file_stream(spark, str(input_dir))
        await_termination(
            ingest.start_file_ingest(raw_files_df, silver, landing_zone, rig.schedule)
        )

    # The truncated document is synthetic test data.
    bodies = {
        "a.json": make_document("A"),
        "b.json": make_document("B")[:-9],
        "c.tmp": make_document("C"),
    }
    for name, body in bodies.items():
        (input_dir / name).write_text(body)
    with stopped_at(Table, "append_missing", call=2, after=True):
        run_stream()
    (input_dir / "d.json").write_text(bodies["a.json"])
    run_stream()

    assert values(silver.read(), "object_key") == ["raw/a.json", "raw/d.json"]
    assert values(landing_zone.objects(ARCHIVE, QUARANTINE), "new_key", "body") == [
        ("archive/a.json", bodies["a.json"]),
        ("archive/d.json", bodies["a.json"]),
        ("quarantine/b.json", bodies["b.json"]),
    ]


def test_file_ingest_processes_empty_and_hidden_files_once(spark, rig, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    silver = lake.batch_silver(spark, rig.output)
    landing_zone = LandingZone(spark, f"{tmp_path}/landing")
    for name, body in {
        "a.json": make_document("A"),
        "_b.json": make_document("B"),
        "c.json": "",
    }.items():
        (input_dir / name).write_text(body)
    for _ in range(2):
        ingest.run_file_ingest(str(input_dir), silver, landing_zone, rig.schedule)

    assert values(silver.read(), "city") == ["A", "B"]
    keys = values(landing_zone.objects(ARCHIVE, QUARANTINE), "new_key")
    assert keys == ["archive/_b.json", "archive/a.json", "quarantine/c.json"]
