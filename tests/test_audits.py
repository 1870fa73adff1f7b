"""Tests for audits and repairs, using small inputs that are easy to verify by hand."""

import math

import pytest

from isotherm.analytics.places import detect_level_shifts
from isotherm.audits.feeds import find_offset_gaps
from isotherm.audits.silver import find_revised_hours
from isotherm.operators.repairs import (
    compute_temperature_repairs,
    with_repaired_temperatures,
)
from isotherm.schemas import TOPIC_RECORDS
from tests.samples import time_at, make_df, make_record, silver, silver_row, values


def test_kelvin_is_converted_only_when_consistent_with_same_day_readings(spark):
    # The invalid temperatures are synthetic test data.
    silver_df = silver(
        spark,
        silver_row(time=time_at(0), temp=5.0),
        silver_row(time=time_at(1), temp=279.4),
        silver_row(time=time_at(2), temp=300.0),
        silver_row(time=time_at(3), temp=-999.0),
        silver_row(time=time_at(4), temp=math.nan),
        silver_row(time=time_at(5), temp=None),
        silver_row(time=time_at(days=1), temp=279.4),
    )
    repaired_rows = values(
        with_repaired_temperatures(silver_df), "actual_weather_time", "temperature"
    )

    assert [temperature for _, temperature in repaired_rows] == [5.0, 6.25, *[None] * 5]
    assert values(compute_temperature_repairs(silver_df), "repair") == [
        *["blanked"] * 4,
        "from_kelvin",
    ]


def test_hour_is_revised_by_late_data_but_not_late_duplicates(spark):
    silver_df = silver(
        spark,
        *(silver_row(city) for city in ("Copied", "Corrected", "In time")),
        silver_row("Copied", ingested_at=time_at(200)),
        silver_row("Corrected", temp=7.0, ingested_at=time_at(91)),
        silver_row("In time", temp=7.0, ingested_at=time_at(90)),
        silver_row("Late", ingested_at=time_at(200)),
    )
    assert values(
        find_revised_hours(silver_df), "city", "first_avg_temp", "avg_temp"
    ) == [
        ("Corrected", 5.0, 7.0),
        ("Late", None, 5.0),
    ]


def test_detects_level_shift_for_step_change_but_not_constant_offset(spark):
    deviations = {
        "Failing": [0.0] * 4 + [6.0] * 5,
        "Hill": [-6.0] * 9,
        "New": [0.0, 0.0, 6.0, 6.0],
    }
    deviations_df = make_df(
        spark,
        "city string, report_date date, neighbours bigint, deviation double",
        [
            (city, time_at(days=day).date(), 3, deviation)
            for city, series in deviations.items()
            for day, deviation in enumerate(series)
        ],
    )
    assert values(
        detect_level_shifts(deviations_df), "city", "shift_date", "shift", "shifted"
    ) == [
        ("Failing", time_at(days=4).date(), 6.0, True),
        ("Hill", time_at(days=3).date(), 0.0, False),
    ]


@pytest.mark.parametrize("block_offsets", [1, 4, 512])
def test_finds_offset_gaps_regardless_of_block_boundaries(spark, block_offsets):
    offsets = [2, 3, 4, 7, 8, 10, 16, 2**40, 2**40 + 1]
    records_df = make_df(
        spark,
        TOPIC_RECORDS,
        [make_record(offset, time_at(), None) for offset in offsets],
    )
    gaps = values(
        find_offset_gaps(records_df, block_offsets), "first_missing", "last_missing"
    )
    assert gaps == [(5, 6), (9, 9), (11, 15), (17, 2**40 - 1)]
