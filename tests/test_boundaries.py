"""Boundary tests for each rule, with hand-computed expected results."""

from itertools import permutations

import pytest

from isotherm.catalog import QUERIES
from isotherm.functions.numbers import exact_rounded_mean
from tests.samples import (
    time_at,
    make_document,
    make_df,
    make_record,
    make_response,
    silver_row,
    values,
    write_dataset,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns."""

    def run_query(name, *columns, **tables):
        return values(
            QUERIES[name](spark, str(write_dataset(tmp_path, **tables))), *columns
        )

    return run_query


@pytest.fixture
def run(ask):
    """Return a helper that runs a query on one city's temperatures, keyed by minute offset."""

    def run_query(name, temperatures, *columns):
        rows = [
            silver_row(time=time_at(minute), temp=temp)
            for minute, temp in temperatures.items()
        ]
        city = {"city": "Arden", "utc_offset_seconds": -1800}
        return ask(
            name, *columns, silver_stream=rows, silver_legacy=rows, cities=[city]
        )

    return run_query


def test_gap_fill_interpolates_at_most_six_missing_hours(run):
    hourly_temps = run(
        "hourly_gap_fill", {0: 0.0, 7 * 60: 7.0, 15 * 60: 15.0}, "avg_temp"
    )
    assert hourly_temps == pytest.approx([0, 1, 2, 3, 4, 5, 6, 7, 15])


def test_reporting_gap_must_exceed_two_hours(run):
    gaps = run(
        "reporting_gaps", {0: 1.0, 120: 1.0, 240.05: 1.0}, "gap_start", "gap_seconds"
    )
    assert gaps == [(time_at(120), 7203)]


def test_spike_must_exceed_eight_degrees(run):
    readings = {0: 0.1, 10: 8.1, 20: 0.1, 30: 8.11, 40: 0.1}
    assert run("temperature_spikes", readings, "temperature") == [8.11]


def test_stuck_sensor_run_spans_midnight_and_requires_three_hours(run):
    long_enough = dict.fromkeys([-90, -60, -30, 30, 60, 90], 2.0)
    too_short = dict.fromkeys([100, 130, 160, 190, 220, 279], 3.0)
    runs = run(
        "stuck_sensor_runs", long_enough | too_short, "run_start", "run_end", "readings"
    )
    assert runs == [(time_at(-90), time_at(90), 6)]


def test_rolling_day_window_covers_23_preceding_hours(run):
    rolling_averages = run(
        "rolling_day_temperature", {0: 0.0, 23 * 60: 2.0, 24 * 60: 10.0}, "avg_temp"
    )
    assert rolling_averages == [0.0, 1.0, 6.0]


def test_sky_condition_duration_is_capped_at_one_hour_per_reading(run):
    assert run("sky_condition_durations", {0: 1.0, 10: 1.0, 500: 1.0}, "seconds") == [
        600 + 3600
    ]


def test_frost_spell_ends_at_zero_degrees(run):
    readings = {
        1440 * day: temp
        for day, temp in enumerate([-1.0, -3.0, -0.01, 0.0, -9.0, -9.0])
    }
    assert run("frost_spells", readings, "days", "min_temp") == [(3, -3.0)]


def test_negative_half_hour_utc_offset_shifts_local_midnight(run):
    profile = run("local_hour_profile", {29: 1.0, 30: 3.0}, "local_hour", "departure")
    assert profile == [(0, 1.0), (23, -1.0)]


def test_trend_regresses_on_calendar_days_not_row_numbers(run):
    (coefficients,) = run(
        "city_temperature_trend", {0: 1.0, 1440: 3.0, 5760: 9.0}, "slope", "intercept"
    )
    assert coefficients == pytest.approx((2.0, 1.0))


def test_baseline_requires_seven_of_last_fourteen_days_and_record_high_excludes_ties(
    run,
):
    readings = {MINUTES_PER_DAY * day: 1.0 for day in range(7)} | {
        MINUTES_PER_DAY * 14: 8.0,
        MINUTES_PER_DAY * 15: 8.0,
        MINUTES_PER_DAY * 17: 9.0,
    }
    columns = "full_date", "baseline_days", "anomaly", "day_change", "record_high"
    assert [
        row[1:] for row in run("daily_anomaly_vs_baseline", readings, *columns)[6:]
    ] == [
        (6, None, 0.0, False),
        (7, 7.0, None, True),
        (7, 6.0, 0.0, False),
        (6, None, None, True),
    ]


def test_monthly_summary_weights_days_equally_and_breaks_ties_by_earliest_date(run):
    readings = {
        0: 6.0,
        10: 0.0,
        20: 0.0,
        MINUTES_PER_DAY: 6.0,
        2 * MINUTES_PER_DAY: -2.0,
    }
    columns = "avg_temp", "warmest_date", "frost_days", "measurements_count"
    assert run("monthly_climate_summary", readings, *columns) == [
        (2.0, time_at().date(), 1, 5)
    ]


def test_rollup_starts_weeks_at_monday_midnight_and_counts_distinct_cities(run):
    monday = time_at().date()
    previous_monday = time_at(days=-7).date()
    columns = "grain", "country", "week_start", "cities", "avg_temp"
    assert run(
        "country_week_rollup", {-1: 9.0, 0: 1.0, 7 * MINUTES_PER_DAY - 1: 2.0}, *columns
    ) == [
        ("country", "unknown", None, 1, 4.0),
        ("country_week", "unknown", previous_monday, 1, 9.0),
        ("country_week", "unknown", monday, 1, 1.5),
        ("total", None, None, 1, 4.0),
        ("week", None, previous_monday, 1, 9.0),
        ("week", None, monday, 1, 1.5),
    ]


def test_ingest_lag_is_late_above_one_hour_and_early_below_zero(ask):
    rows = [
        silver_row(time=time_at(60 - lag / 60), ingested_at=time_at(60))
        for lag in (-0.5, 0, 3600, 3601)
    ]
    columns = (
        "min_lag",
        "p50_lag",
        "p95_lag",
        "early_rows",
        "late_rows",
        "other_day_rows",
    )
    assert ask("ingest_lag_profile", *columns, silver_stream=rows) == [
        (-1, 0, 3601, 1, 1, 1)
    ]


def test_outage_stays_open_until_status_200(ask):
    statuses = enumerate([500, None, 203, 200, 200, 429])
    polls = [
        make_response(n, None, status, fetched_at=time_at(n)) for n, status in statuses
    ]
    outages = ask(
        "poll_outages", "first_failed", "failures", "recovered_at", api_responses=polls
    )
    assert outages == [(time_at(0), 3, time_at(3)), (time_at(5), 1, None)]


def test_response_exactly_one_hour_old_is_not_stale(ask):
    polls = [
        make_response(minute, make_document(), fetched_at=time_at(minute))
        for minute in (0, 60, 61)
    ]
    polls += [
        make_response(62, make_document(cod=500)),
        make_response(63, make_document(), status=404),
    ]
    columns = "polls", "observations", "repeats", "unusable", "stale"
    assert ask("poll_yield_by_city", *columns, api_responses=polls) == [(5, 1, 2, 2, 1)]


def test_lost_valid_rows_are_attributed_only_to_sole_failing_city(ask):
    single_failure_rows = [
        silver_row("Arden", temp=70.01),
        silver_row("Arden", temp=70.0),
        silver_row("Brill"),
    ]
    multi_failure_rows = [
        silver_row(city, time_at(1), sky=None) for city in ("Arden", "Brill")
    ]
    rows = [*single_failure_rows, *multi_failure_rows, silver_row("Corve", time_at(1))]
    columns = "city", "failed_batches", "failed_alone", "sound_rows_lost"
    failing_cities = ask("gate_culprit_cities", *columns, silver_stream=rows)
    assert failing_cities == [("Arden", 2, 1, 2), ("Brill", 1, 0, 0)]


def test_alert_is_counted_once_per_accepted_record(ask):
    gale = {"level": 2, "description": "gale"}
    payloads = (
        make_document(alerts=[gale, gale]),
        make_document(alerts=[gale]),
        make_document(alerts=[gale], cod=500),
    )
    records = [
        make_record(n, time_at(n), payload) for n, payload in enumerate(payloads)
    ]
    alerts = ask(
        "backfill_service_alerts", "records", "last_sent", topic_messages=records
    )
    assert alerts == [(2, time_at(1))]


def test_poll_list_backfill_keeps_existing_values_and_fills_coordinates_as_pair(ask):
    existing_city = {"city": "Arden", "latitude": 10.0, "utc_offset_seconds": 0}
    first = make_document(
        sys={"country": "AA"}, coord={"lat": 1.0, "lon": 2.0}, timezone=3600
    )
    second = make_document(sys={"country": "BB"}, coord={"lat": 91.0, "lon": 3.0})
    records = [make_record(0, time_at(0), first), make_record(1, time_at(1), second)]
    columns = "country", "latitude", "longitude", "utc_offset_seconds"
    backfilled = ask(
        "backfill_poll_list", *columns, cities=[existing_city], topic_messages=records
    )
    assert backfilled == [("BB", 1.0, 2.0, 0)]


@pytest.mark.parametrize("huge", [1e9, 1e17, 1e300])
def test_mean_is_order_independent_when_large_values_cancel(spark, huge):
    orderings = enumerate(permutations([huge, 1.0, -huge]))
    df = make_df(
        spark,
        "trial int, x double",
        [(n, x) for n, ordering in orderings for x in ordering],
    )
    means_df = (
        df.coalesce(1).groupBy("trial").agg(exact_rounded_mean("x").alias("mean"))
    )
    assert values(means_df, "mean") == [0.33] * 6
