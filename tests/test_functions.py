"""Tests comparing column expressions with plain Python equivalents."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from isotherm.functions import clock, geo, numbers, text
from tests.samples import epoch_seconds, make_df

TIMES = [
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 45),  # DST gap: does not exist in the session time zone
    datetime(2024, 11, 3, 1, 30),  # DST overlap: occurs twice in the session time zone
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(1582, 10, 10, 12, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (clock.hour_start, lambda t: t.replace(minute=0, second=0, microsecond=0)),
        (clock.date_of, datetime.date),
        (clock.stamp, lambda t: t.strftime("%Y%m%d_%H%M%S")),
        (lambda x: clock.from_instant(clock.to_instant(x)), lambda t: t),
        (lambda x: clock.seconds_between(clock.epoch(), x), epoch_seconds),
        (lambda x: clock.period_number(x, 1800), lambda t: epoch_seconds(t) // 1800),
        (lambda x: clock.add_seconds(x, -3600), lambda t: t - timedelta(hours=1)),
    ],
    ids=["hour", "date", "stamp", "instant", "seconds", "period", "shift"],
)
def test_time_arithmetic_ignores_session_time_zone(spark, build, expected):
    results = evaluate(spark, "timestamp_ntz", [*TIMES, None], build("x"))
    assert results == [*map(expected, TIMES), None]


def test_out_of_range_epoch_seconds_return_null(spark):
    min_seconds = clock.FIRST_EPOCH_SECOND
    max_seconds = clock.LAST_EPOCH_SECOND
    seconds = [min_seconds - 1, min_seconds, max_seconds, max_seconds + 1, 2**63 - 1]
    timestamps = evaluate(
        spark, "bigint", seconds, clock.from_epoch_seconds(F.col("x")).cast("string")
    )
    assert timestamps == [
        None,
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        None,
        None,
    ]


def test_format_time_of_day_handles_any_epoch_second(spark):
    formatted = evaluate(
        spark, "bigint", [1, -1, 2**63 - 1], clock.format_time_of_day(F.col("x"))
    )
    assert formatted == ["00:00:01", "23:59:59", "15:30:07"]


def test_invalid_date_parts_return_null(spark):
    parts = [(2024, 2, 29), (2023, 2, 29), (2024, 13, 1), (2024, None, 1)]
    dates_df = make_df(spark, "year int, month int, day int", parts).select(
        clock.date_from_parts()
    )
    assert [row[0] for row in dates_df.collect()] == [
        date(2024, 2, 29),
        None,
        None,
        None,
    ]


def test_floor_division_is_exact_beyond_double_precision(spark):
    dividends = [7, -7, -8, 0, 2**62 + 3]
    quotients = evaluate(spark, "bigint", dividends, numbers.floor_div(F.col("x"), 2))
    assert quotients == [value // 2 for value in dividends]


def test_non_finite_values_become_null(spark):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "double", inputs, numbers.finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def compute_rounded_means(spark, groups):
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    grouped = make_df(spark, "number int, x double", rows).groupBy("number")
    return [
        mean
        for _, mean in sorted(grouped.agg(numbers.exact_rounded_mean("x")).collect())
    ]


def test_mean_rounds_halves_away_from_zero(spark):
    groups = [
        [0.01, 0.02],
        [-0.01, -0.02],
        [1.005],
        [-1.005],
        [None],
        [None, 3.0],
        [1e300, 3e300],
    ]
    assert compute_rounded_means(spark, groups) == [
        0.02,
        -0.02,
        1.01,
        -1.01,
        None,
        3.0,
        2e300,
    ]


def test_mean_matches_decimal_arithmetic(spark):
    rng = Random(0)

    def make_random_decimal():
        unscaled = rng.randint(-30, 30) * rng.choice([1, 5, 1001])
        return Decimal(unscaled).scaleb(-rng.choice([0, 2, 2, 3, 3, 9]))

    groups = [
        [make_random_decimal() for _ in range(rng.randint(1, 4))] for _ in range(3000)
    ]
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in groups
    ]
    means = compute_rounded_means(spark, [map(float, group) for group in groups])
    assert means == [float(mean) for mean in expected]


def test_pretty_print_json_matches_stdlib(spark):
    content = {
        "a": [1, {"b": None}, []],
        'k"{,': "}:[\\",
        "empty": {},
        "імла": -1.5e-07,
    }
    compact = json.dumps(content, separators=(",", ":"))
    indented = evaluate(spark, "string", [compact, None], text.pretty_print_json("x"))
    assert indented == [json.dumps(content, indent=4), None]


def test_pretty_print_json_preserves_numeric_literals(spark):
    (indented,) = evaluate(
        spark, "string", ['{"a":1.10,"b":1e999}'], text.pretty_print_json("x")
    )
    assert indented == '{\n    "a": 1.10,\n    "b": 1e999\n}'


def test_json_shape_includes_nested_paths_and_is_empty_for_non_objects(spark):
    payloads = [
        '{"a": [[1, 1e2], {"b": true}], "c": null}',
        "[1]",
        '{"a": NaN}',
        "[" * 100_000,
    ]
    object_shape, *non_object_shapes = map(
        json.loads, evaluate(spark, "string", payloads, text.json_shape("x"))
    )
    assert list(map(tuple, object_shape)) == [
        ("a", "array"),
        ("a[]", "array"),
        ("a[]", "object"),
        ("a[].b", "boolean"),
        ("a[][]", "fraction"),
        ("a[][]", "integer"),
        ("c", "null"),
    ]
    assert non_object_shapes == [[], [], []]


@pytest.mark.parametrize(
    ("here", "there", "km"),
    [
        ((0, 179.9), (0, -179.9), 22.239),
        ((89.9, 0), (89.9, 180), 22.239),
        ((1, 5), (2, 5), 111.195),
    ],
)
def test_distance_across_antimeridian_and_pole(spark, here, there, km):
    points_df = make_df(spark, "latitude double, longitude double", [here, there])
    pair_df = points_df.agg(
        F.min(geo.unit_vector()).alias("a"), F.max(geo.unit_vector()).alias("b")
    )
    result_df = pair_df.select(
        geo.within_km("a", "b", km - 0.001), geo.within_km("a", "b", km + 0.001)
    )
    assert tuple(result_df.first()) == (False, True)
