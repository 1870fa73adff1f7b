"""End-to-end tests that run every job through the CLI."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import isotherm
from isotherm import cli
from isotherm.session import applying
from isotherm.sinks.database import SETTINGS_PREFIX, configured_or_in_process
from isotherm.sources.dataset import TABLE_SETTINGS_PREFIX
from tests.samples import (
    time_at,
    make_document,
    make_record,
    make_response,
    silver_row,
    values,
    write_dataset,
)

# Keyed by minute offset: two valid documents, then one hours later that fails the range check.
BODIES = {
    0: make_document("09", temp=-1),
    1: make_document("Arden"),
    300: make_document("Arden", time_at(300), 99),
}


@pytest.fixture
def lake(spark, tmp_path):
    """Return a helper to run CLI commands and read tables in `tmp_path` (`~` in commands)."""
    write_dataset(
        tmp_path,
        api_responses=[
            make_response(n, body, fetched_at=time_at(n)) for n, body in BODIES.items()
        ],
        topic_messages=[
            make_record(n, time_at(n), body)
            for n, body in {**BODIES, 301: None}.items()
        ],
    )

    class Lake:
        def run(self, command):
            argv = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
            cli.run(spark, cli.build_parser().parse_args(argv))

        def values(self, table, *columns):
            return values(spark.read.parquet(str(tmp_path / table)), *columns)

    return Lake()


def test_streaming_pipeline_from_responses_to_report(spark, lake):
    lake.run("publish --responses ~/api_responses.parquet --topic ~/topic")
    lake.run(
        "stream-silver --topic ~/topic --silver ~/silver --checkpoint ~/progress --once"
    )
    lake.run("seal --silver ~/silver")
    lake.run("catch-up-hourly --silver ~/silver --gold ~/gold")
    assert lake.values("gold", "avg_temp") == [-1.0, 5.0, 99.0]

    lake.run(
        "streaming-path --responses ~/api_responses.parquet --topic ~/topic --silver ~/silver "
        "--gold ~/gold --checkpoint ~/progress"
    )
    assert lake.values("silver", "temperature") == [-1.0, 5.0, 99.0]

    lake.run(
        "report --silver ~/silver --gold ~/gold --reports ~/out --run-time 2024-03-04T12+02"
    )
    report = lake.values("out/snapshots/20240304_100000", "city", "avg_temp")
    assert report == [("09", -1.0), ("Arden", 52.0)]

    with pytest.raises(ValueError, match=SETTINGS_PREFIX):
        lake.run("export --gold ~/gold")
    with configured_or_in_process(spark) as database:
        with applying(spark, {f"{SETTINGS_PREFIX}url": database.url}):
            lake.run("export --gold ~/gold")
        assert spark.read.jdbc(database.url, "daily_weather_stats").count() == 3


def test_batch_pipeline_from_responses_to_dashboard(lake):
    lake.run("land --responses ~/api_responses.parquet --landing ~/landing")
    lake.run("gate-runs --landing ~/landing --batch-silver ~/batch")
    lake.run("recover --landing ~/landing --batch-silver ~/batch")
    lake.run(
        "batch-path --landing ~/landing --batch-silver ~/batch --daily-gold ~/daily"
    )
    lake.run("refresh-daily --batch-silver ~/batch --daily-gold ~/daily")
    lake.run("refresh-daily --batch-silver ~/batch --daily-gold ~/daily --incremental")
    lake.run("dashboard --daily-gold ~/daily --output ~/out")
    assert lake.values("out/figures", "avg_global_label", "total_measurements") == [
        ("2.00 °C", 2)
    ]

    lake.run(
        "refresh-hourly --silver ~/silver_stream.parquet --batch-silver ~/batch --gold ~/gold"
    )
    assert lake.values("gold", "city") == ["09", "Arden"]

    lake.run(
        "unify --silver ~/silver_stream.parquet --batch-silver ~/batch --output ~/unified"
    )
    lake.run("compact --table ~/unified")
    assert lake.values("unified", "origin") == ["batch", "batch"]

    lake.run("replay --batch-silver ~/batch --topic ~/topic")
    assert [json.loads(value)["name"] for value in lake.values("topic", "value")] == [
        "09",
        "Arden",
    ]


@pytest.mark.parametrize("mode", ["", "--incremental"])
def test_report_and_dashboard_include_stream_and_batch_silver(lake, tmp_path, mode):
    stream_rows = [silver_row(temp=1.0)]
    batch_rows = [silver_row(temp=9.0), silver_row("Old", time_at(days=-9))]
    write_dataset(tmp_path, silver_stream=stream_rows, silver_legacy=batch_rows)
    silver_args = (
        "--silver ~/silver_stream.parquet --batch-silver ~/silver_legacy.parquet"
    )

    lake.run(f"report {silver_args} --gold ~/gold --reports ~/reports {mode}")
    lake.run("dashboard --gold ~/gold --output ~/out")
    assert lake.values("reports/latest", "city", "avg_temp") == [
        ("Arden", 1.0),
        ("Old", 5.0),
    ]
    assert lake.values("out/figures", "avg_global_label", "total_measurements") == [
        ("3.00 °C", 2)
    ]


def test_history_is_repaired_for_gold_and_sets_streaming_outlier_limits(lake, tmp_path):
    history = [silver_row(), silver_row("ARDEN ", time_at(1), temp=280.15)]
    (tmp_path / "old").mkdir()
    write_dataset(tmp_path / "old", silver_stream=history, cities=[{"city": "Arden"}])
    silver_args = "--silver ~/old/silver_stream.parquet"

    lake.run(
        f"refresh-hourly {silver_args} --cities ~/old/cities.parquet --repair --gold ~/gold"
    )
    assert lake.values("gold", "city", "avg_temp") == [("Arden", 6.0)]

    lake.run(
        f"stream-outliers {silver_args} --topic ~/topic_messages.parquet --output ~/out "
        "--checkpoint ~/progress --once"
    )
    assert lake.values("out", "temperature", "high_limit") == [(99.0, 5.0)]


def test_forecast_uses_previously_trained_model(lake, tmp_path):
    write_dataset(
        tmp_path, silver_stream=[silver_row(), silver_row("Silent", time_at(days=-1))]
    )
    path_args = "--silver ~/silver_stream.parquet --model ~/model"

    lake.run(f"train-forecast {path_args}")
    lake.run(f"forecast {path_args} --output ~/out --run-time 2024-03-04T02:30+02")
    assert lake.values("out", "city", "target_hour", "predicted_temp") == [
        ("Arden", time_at(180), 5.0)
    ]


def test_queries_can_read_job_output_tables(spark, lake, tmp_path):
    lake.run("publish --responses ~/api_responses.parquet --topic ~/topic")
    lake.run(
        "stream-silver --topic ~/topic --silver ~/silver --checkpoint ~/progress --once"
    )
    lake.run("land --responses ~/api_responses.parquet --landing ~/landing")
    lake.run("gate-runs --landing ~/landing --batch-silver ~/batch")
    table_dirs = {
        "topic_messages": "topic",
        "silver_stream": "silver",
        "raw_files": "landing",
        "silver_legacy": "batch",
    }
    table_settings = {
        TABLE_SETTINGS_PREFIX + name: str(tmp_path / path)
        for name, path in table_dirs.items()
    }

    with applying(spark, table_settings):
        for name in (
            "silver_rule_violations",
            "batch_stream_parity",
            "dashboard_trend_lines",
        ):
            lake.run(f"query --name {name} --output ~/{name}")
    assert lake.values("silver_rule_violations", "city", "temperature") == [
        ("Arden", 99.0)
    ]
    assert lake.values("batch_stream_parity", "agreeing", "only_topic") == [(3, 0)]
    assert lake.values("dashboard_trend_lines", "city") == ["09", "Arden"]


def test_raw_files_can_be_imported_or_streamed(lake, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.json").write_text(make_document())

    lake.run(
        "stream-files --files ~/files --landing ~/watched --batch-silver ~/batch --flat "
        "--checkpoint ~/progress --once"
    )
    lake.run("import-files --files ~/files --landing ~/imported")
    assert not any((tmp_path / "files").iterdir())
    assert lake.values("imported/raw", "object_key") == ["raw/a.json"]
    assert lake.values("batch", "object_key") == ["raw/a.json"]


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("dead-letters --output ~/out", "reason", ["empty"]),
        ("backfill --output ~/out", "temperature", [-1.0, 5.0, 99.0]),
        ("merge --output ~/out", "outcome", ["inserted"] * 3),
        ("stream-gated --silver ~/passed --quarantine ~/out", "temperature", [99.0]),
        ("stream-log --output ~/out", "msg_offset", [0, 1, 300, 301]),
        ("stream-health --output ~/out", "rejected", [0, 1]),
        (
            "stream-sessions --output ~/out",
            "last_sent",
            [time_at(0), time_at(1), time_at(300)],
        ),
        ("stream-dedup --output ~/out", "msg_offset", [0, 1, 300]),
        ("stream-gold --gold ~/out", "avg_temp", [-1.0, 5.0, 99.0]),
        ("stream-conditions --output ~/out", "temperature", [-1.0, 99.0]),
        (
            "stream-countries --cities ~/cities.parquet --output ~/out",
            "avg_temp",
            [2.0] * 4,
        ),
        ("stream-frost --output ~/out", "alert", ["frost"]),
        ("stream-dead-letters --output ~/out", "reason", ["empty"]),
        ("stream-merge --output ~/out", "outcome", ["inserted"] * 3),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_topic_consumers_write_expected_output(lake, line, column, expected):
    stream_args = "--checkpoint ~/progress --once" if line.startswith("stream") else ""
    lake.run(f"{line} --topic ~/topic_messages.parquet {stream_args}")
    assert lake.values("out", column) == expected


@pytest.mark.parametrize(
    "line",
    [
        "refresh-hourly --silver ~/mistyped --gold ~/out",
        "refresh-daily --batch-silver ~/mistyped --daily-gold ~/out",
        "backfill --topic ~/mistyped --output ~/out",
    ],
)
def test_missing_input_path_fails_without_writing_output(lake, tmp_path, line):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        lake.run(line)
    assert not (tmp_path / "out").exists()


def test_trigger_interval_defaults_to_one_minute_and_can_be_overridden():
    argv = ["stream-log", "--topic", "t", "--output", "o", "--checkpoint", "c"]
    parser = cli.build_parser()
    assert parser.parse_args(argv).every == "1 minute"
    assert parser.parse_args([*argv, "--every", "5 seconds"]).every == "5 seconds"


def test_cli_runs_as_subprocess(tmp_path):
    write_dataset(
        tmp_path,
        topic_messages=[
            make_record(n, time_at(), make_document()) for n in range(1500)
        ],
    )
    topic = tmp_path / "topic_messages.parquet"
    checkpoint = tmp_path / "progress"
    argv = ["stream-log", "--topic", topic, "--checkpoint", checkpoint, "--once"]

    subprocess.check_call(
        [sys.executable, "-m", "isotherm", *argv, "--output", tmp_path / "log"],
        cwd=Path(isotherm.__file__).parent.parent,
        timeout=180,
    )
    lines = pq.read_table(tmp_path / "log")["line"].to_pylist()
    assert lines == ["Arden | 5.0°C | 00:00:00"] * 1500


def test_query_does_not_overwrite_existing_output(lake):
    lake.run("query --name decode_topic_events --data ~ --output ~/out")
    assert lake.values("out", "cod") == [None, 200, 200, 200]
    with pytest.raises(Exception, match="already exists"):
        lake.run("query --name decode_topic_events --data ~ --output ~/out")
