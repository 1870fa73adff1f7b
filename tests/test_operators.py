"""Tests for shared operators, using hand-written cases and brute-force checks on random data."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from isotherm.operators.cities import with_city_details, with_canonical_city_names
from isotherm.operators.components import find_connected_components
from isotherm.operators.dedup import latest_with_duplicate_stats, valid_readings
from isotherm.operators.frames import fingerprint, union_by_name
from isotherm.operators.gold import hourly_stats
from isotherm.operators.quality import DEFAULT_RULES, QualityRules, validate_batches
from isotherm.operators.sequences import with_preceding_max, with_neighbours
from isotherm.schemas import MEASURED_VALUES
from isotherm.sources.dataset import Dataset
from tests.samples import time_at, make_df, silver, silver_row, values


def test_dedup_keeps_entire_latest_record_including_nulls(spark):
    versions_df = silver(
        spark,
        silver_row(temp=9.0, ingested_at=time_at(1)),
        silver_row(temp=math.nan, humidity=10, sky="rain", ingested_at=time_at(2)),
        silver_row(temp=None, humidity=20, sky=None, ingested_at=time_at(2)),
    )
    latest_rows = values(
        latest_with_duplicate_stats(versions_df),
        *MEASURED_VALUES,
        "copies",
        "conflicting"
    )
    assert latest_rows == [(None, 20, None, 3, True)]


def test_out_of_range_correction_does_not_replace_valid_reading(spark):
    versions_df = silver(
        spark, silver_row(temp=9.0), silver_row(temp=-999.0, ingested_at=time_at(2))
    )
    assert values(valid_readings(versions_df), "temperature") == [9.0]


def test_current_sky_uses_latest_observation_even_if_null(spark):
    df = silver(
        spark,
        silver_row(time=time_at(50), sky=None),
        silver_row(time=time_at(10), sky="rain", ingested_at=time_at(90)),
        silver_row(time=None, sky="fog", ingested_at=time_at(90)),
    )
    sky_conditions = values(hourly_stats(df), "report_hour", "current_sky")
    assert sky_conditions == [(None, "fog"), (time_at(0), None)]


def test_hourly_gold_ignores_order_partitioning_and_duplicates(spark, odd):
    df = Dataset(spark, odd.folder).silver_stream()
    shuffled_df = df.union(df).repartition(13).sortWithinPartitions(F.rand(1))
    assert set(hourly_stats(shuffled_df).collect()) == set(hourly_stats(df).collect())


def test_range_rule_is_inclusive_and_only_null_rule_flags_nulls(spark):
    temperatures = [70.0, 70.01, -70.0, -70.01, math.nan, None]
    df = silver(spark, *(silver_row(temp=value) for value in temperatures))
    flags = df.select(DEFAULT_RULES.out_of_range(), DEFAULT_RULES.has_null()).collect()
    assert [row[0] for row in flags] == [False, True, False, True, True, False]
    assert [row[1] for row in flags] == [False] * 5 + [True]


def test_invalid_row_fails_only_its_own_batch(spark):
    df = silver(
        spark,
        silver_row(ingested_at=time_at(1)),
        silver_row(sky=None, temp=99.0, ingested_at=time_at(1)),
        silver_row(time=None, ingested_at=time_at(2)),
    )
    columns = ("ingested_at", "judged_rows", "null_rows", "anomalies", "verdict")
    results = values(validate_batches(df, "ingested_at"), *columns)
    assert results == [(time_at(1), 2, 1, 1, "failed"), (time_at(2), 1, 0, 0, "passed")]

    custom_rules = QualityRules(required=("actual_weather_time",), highest=100)
    results = values(
        validate_batches(df, "ingested_at", custom_rules), "ingested_at", "verdict"
    )
    assert results == [(time_at(1), "passed"), (time_at(2), "failed")]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_maximum_is_independent_of_block_size(spark, block_size):
    rng = Random(block_size)
    rows = [
        (
            step,
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, rng.randrange(step)]),
        )
        for step in sorted(rng.sample(range(1, 400), 200))
    ]
    expected = [
        max((v for _, k, v in rows[:index] if k == key and v is not None), default=None)
        for index, (_, key, _) in enumerate(rows)
    ]
    df = make_df(spark, "step int, key string, value int", rows)
    block = F.floor(F.col("step") / block_size)
    result = with_preceding_max(df, ["key"], block, ["step"], F.col("value"), "before")
    assert [
        preceding_max for _, preceding_max in values(result, "step", "before")
    ] == expected


@pytest.mark.parametrize("block_seconds", [120, 3600])
def test_neighbours_are_found_across_block_boundaries(spark, block_seconds):
    minutes = sorted(Random(0).sample(range(600), 100))
    df = make_df(
        spark,
        "key int, time timestamp_ntz, minute int",
        [(1, time_at(minute), minute) for minute in minutes],
    )

    def neighbour_or_none(current, candidate):
        return (
            candidate
            if candidate is not None and abs(current - candidate) <= 5
            else None
        )

    triples = zip([None, *minutes], minutes, [*minutes[1:], None])
    result = with_neighbours(df, "key", "time", 300, ["minute"], block_seconds)
    assert values(result, "minute", "previous.minute", "next.minute") == [
        (current, neighbour_or_none(current, before), neighbour_or_none(current, after))
        for before, current, after in triples
    ]


def test_connected_components_of_long_chains_in_random_order(spark):
    nodes = Random(0).sample(range(300), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(999, 999)]

    components_df = find_connected_components(make_df(spark, "a int, b int", edges * 2))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert values(components_df, "node", "root") == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_city_details_join_neither_drops_nor_duplicates_rows(spark, broadcast_bytes):
    cities = ["Arden"] * 100 + ["Elsewhere", None]
    df = make_df(spark, "number int, city string", enumerate(cities))
    details_df = make_df(
        spark, "city string, country string", [("Arden", "XA"), ("Unused", "XB")]
    )

    joined_df = with_city_details(df, details_df, "number", "left", broadcast_bytes)
    assert values(joined_df, "number", "country") == list(
        enumerate(["XA"] * 100 + [None, None])
    )


def test_ambiguous_city_name_is_not_canonicalized(spark):
    cities_df = make_df(spark, "city string", [("Zoë",), ("Arden",), ("arden",)])
    df = silver(spark, *map(silver_row, [" ZOË", "ARDEN", "arden", None]))
    assert values(with_canonical_city_names(df, cities_df), "city") == [
        None,
        "ARDEN",
        "Zoë",
        "arden",
    ]


def test_union_matches_columns_by_name(spark):
    union_df = union_by_name(
        make_df(spark, "a int, b int", [(1, 2)]), make_df(spark, "b int", [(3,)])
    )
    assert values(union_df, "a", "b") == [(None, 3), (1, 2)]


def test_fingerprint_depends_on_values_and_duplicates_but_not_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(make_df(spark, "a int, b int", rows))

    assert fingerprint_rows((1, 2), (3, None)) == fingerprint_rows((3, None), (1, 2))
    assert fingerprint_rows((3, None)) != fingerprint_rows((None, 3))
    assert fingerprint_rows((1, 2), (1, 2)) != fingerprint_rows((3, 4), (3, 4))
