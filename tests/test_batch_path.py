"""Tests for file landing, quality gates and routing. The corrupt documents are synthetic."""

import os
from datetime import datetime

import pytest

from isotherm import schemas
from isotherm.files import Location
from isotherm.plans import raw_files
from isotherm.sinks import lake
from isotherm.sinks.landing import ARCHIVE, QUARANTINE, RAW, LandingZone
from isotherm.sinks.table import Table
from isotherm.sources.inbox import Inbox
from tests.faults import stopped_at
from tests.samples import (
    time_at,
    make_document,
    make_df,
    make_raw_object,
    make_response,
    unreadable_rows,
    values,
)

OBJECTS = [
    make_raw_object("a.json", time_at(0), make_document("A")),
    make_raw_object("raw/b.json", time_at(29.99), "not read"),
    make_raw_object("c.json", time_at(30), make_document("C")),
    make_raw_object("d.json", time_at(45), make_document("D", temp=70.01)),
    make_raw_object("e.lock", time_at(60), ""),
]
EXPECTED_ROUTED_KEYS = [
    "archive/a.json",
    "archive/raw/b.json",
    "quarantine/c.json",
    "quarantine/d.json",
    "raw/e.lock",
]


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def silver(spark, tmp_path):
    return lake.batch_silver(spark, str(tmp_path / "silver"))


def land(zone, objects):
    zone.land(make_df(zone.spark, schemas.RAW_OBJECTS, objects))


def keys(zone):
    return values(zone.objects(RAW, ARCHIVE, QUARANTINE), "new_key")


def test_runs_are_all_or_nothing_and_reprocessing_is_idempotent(
    spark, zone, silver, tmp_path
):
    gold = lake.daily_gold(spark, str(tmp_path / "gold"))
    for _ in range(2):
        land(zone, OBJECTS)
        raw_files.run_batch_path(zone, silver, gold)

    assert keys(zone) == EXPECTED_ROUTED_KEYS
    assert values(gold.read(), "city", "measurements_count") == [("A", 1)]
    assert values(zone.find("quarantine/d.json"), "body") == [OBJECTS[3]["body"]]
    assert (tmp_path / "silver/year=2024/month=3/day=4/city=A").is_dir()


def test_empty_input_writes_nothing(zone, silver):
    assert raw_files.process_runs(zone, silver) == {}
    assert not silver.location.exists()


def test_job_failure_does_not_quarantine_files(zone, silver):
    land(zone, OBJECTS)
    with stopped_at(Table, "append", call=2):
        raw_files.process_runs(zone, silver)
    assert keys(zone) == sorted(obj["object_key"] for obj in OBJECTS)


@pytest.mark.parametrize("move", [1, 2])
def test_interrupted_move_resumes_without_duplicates(zone, silver, move):
    land(zone, OBJECTS)
    with stopped_at(Location, "move_to", call=move):
        raw_files.process_runs(zone, silver)
    raw_files.process_runs(zone, silver)

    assert keys(zone) == EXPECTED_ROUTED_KEYS
    assert values(silver.read(), "city") == ["A"]


def test_late_file_is_routed_to_same_destination_as_its_run(zone, silver):
    land(zone, OBJECTS)
    raw_files.process_runs(zone, silver)
    land(
        zone,
        [
            make_raw_object(f"late{n}.json", time_at(n), make_document(f"Late{n}"))
            for n in (5, 35)
        ],
    )
    raw_files.process_runs(zone, silver)

    assert keys(zone) == sorted(
        [*EXPECTED_ROUTED_KEYS, "archive/late5.json", "quarantine/late35.json"]
    )
    assert values(silver.read(), "city") == ["A", "Late5"]


def test_duplicate_check_does_not_scan_rows_from_earlier_runs(zone, silver):
    land(zone, OBJECTS[:1])
    raw_files.process_runs(zone, silver)
    land(zone, [make_raw_object("later.json", time_at(90), make_document("Later"))])
    with unreadable_rows(silver.path):
        raw_files.process_runs(zone, silver)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            silver.read().collect()
    assert values(silver.read(), "city") == ["A", "Later"]


def test_closed_only_skips_open_half_hour_window(zone, silver):
    land(
        zone,
        [
            OBJECTS[0],
            make_raw_object("next.json", datetime(9000, 1, 1), make_document()),
        ],
    )
    assert raw_files.process_runs(zone, silver, closed_only=True) == {
        "20240304_000000": "passed"
    }
    assert keys(zone) == ["archive/a.json", "raw/next.json"]


def test_recovery_restores_valid_files_exactly_once_after_interruption(zone, silver):
    land(zone, OBJECTS)
    raw_files.process_runs(zone, silver)
    with stopped_at(Table, "remove"):
        raw_files.recover_quarantined(zone, silver)
    outcomes_df = raw_files.recover_quarantined(zone, silver)

    assert values(outcomes_df, "city", "outcome") == [
        ("C", "recovered"),
        ("D", "out_of_range"),
    ]
    assert values(silver.read(), "city") == ["A", "C"]
    assert keys(zone) == sorted(
        key.replace("quarantine/c", "archive/c") for key in EXPECTED_ROUTED_KEYS
    )


def test_repeated_landing_keeps_one_document_per_key(spark, zone):
    responses = [
        make_response(1, '{"n": 1}', fetched_at=time_at(0.01)),
        make_response(2, '{"n": 2}'),
        make_response(3, '{"n": 3}', status=404, fetched_at=time_at(0.01)),
        make_response(4, "cut {", fetched_at=time_at(1)),
    ]
    for _ in range(2):
        raw_files.land_responses(make_df(spark, schemas.RESPONSES, responses), zone)

    assert values(zone.objects(RAW), "object_key", "replaced", "body") == [
        ("raw/weather_Arden_20240304_000000.json", 1, '{\n    "n": 1\n}')
    ]


def test_inbox_import_handles_each_file_exactly_once_after_interruption(
    spark, zone, silver, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    files = {
        "_x.json": (0, make_document("X")),
        ".y.json": (0, make_document("Y")),
        "good.json": (1800, make_document()),
        "empty.json": (1800, ""),
        "z.lock": (3600, ""),
    }
    for name, (mtime, body) in files.items():
        (inbox_dir / name).write_text(body)
        os.utime(inbox_dir / name, (mtime, mtime))
    inbox = Inbox(spark, str(inbox_dir))

    with stopped_at(Inbox, "move_out"):
        raw_files.import_inbox(inbox, zone, silver)
    runs_df = raw_files.import_inbox(inbox, zone, silver)

    assert values(runs_df, "verdict", "silver_rows") == [
        ("empty", 0),
        ("failed", 0),
        ("passed", 0),
    ]
    assert values(silver.read(), "city") == ["X", "Y"]
    assert values(zone.find("quarantine/empty.json"), "body") == [""]
    assert [path.name for path in inbox_dir.iterdir()] == ["z.lock"]


def test_multiple_runs_write_one_file_per_city_and_date_partition(
    zone, silver, tmp_path
):
    land(
        zone,
        [
            make_raw_object(f"{n}.json", time_at(10 * n), make_document(f"C{n % 4}"))
            for n in range(24)
        ],
    )
    raw_files.process_runs(zone, silver)

    assert silver.read().count() == 24
    suffixes = [
        path.suffix for path in (tmp_path / "silver").rglob("*") if path.is_file()
    ]
    assert sorted(suffixes) == [".crc"] * 4 + [".parquet"] * 4
