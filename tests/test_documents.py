"""Tests for parsing weather documents. The malformed payloads are synthetic test data."""

import json
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from isotherm.operators.documents import (
    accepted_events,
    bronze_events,
    rejected_records,
    with_parsed_document,
)
from isotherm.schemas import MEASURED_VALUES, TOPIC_RECORDS
from tests.samples import START_TIME, make_document, make_df, make_record, values


def records(spark, *payloads):
    return make_df(
        spark,
        TOPIC_RECORDS,
        [make_record(n, START_TIME, payload) for n, payload in enumerate(payloads)],
    )


def collect_by_offset(df, *columns):
    return [row[1:] for row in values(df, "msg_offset", *columns)]


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected = {
        make_document(temp=7, extra={"cod": 1}): (
            "Arden",
            7.0,
            50,
            "clear",
            START_TIME,
        ),
        make_document(city=""): (None, 5.0, 50, "clear", START_TIME),
        make_document(temp="7.5"): ("Arden", None, 50, "clear", START_TIME),
        make_document(temp="NaN"): ("Arden", None, 50, "clear", START_TIME),
        make_document(humidity=50.0): ("Arden", 5.0, None, "clear", START_TIME),
        make_document(humidity=2**31): ("Arden", 5.0, None, "clear", START_TIME),
        make_document(main=[1]): ("Arden", None, None, "clear", START_TIME),
        make_document(weather=[]): ("Arden", 5.0, 50, None, START_TIME),
        make_document(weather={"description": "clear"}): (
            "Arden",
            5.0,
            50,
            None,
            START_TIME,
        ),
        make_document(dt=1.9): ("Arden", 5.0, 50, "clear", None),
        make_document(dt=2**62): ("Arden", 5.0, 50, "clear", None),
    }
    events_df = accepted_events(records(spark, *expected))
    assert collect_by_offset(
        events_df, "city", *MEASURED_VALUES, "actual_weather_time"
    ) == [*expected.values()]


def test_every_rejected_record_has_a_reason(spark):
    expected = {
        None: ("empty", None),
        b"": ("empty", None),
        " ": ("not_object", None),
        b'{"cod": 200, "name": "\xff"}': ("not_object", None),
        make_document()[:-1]: ("not_object", None),
        make_document() * 2: ("not_object", None),
        f"{make_document()},{make_document()}": ("not_object", None),
        f"[{make_document()}]": ("not_object", None),
        '{"name":"X","cod":200},null],"complete":true} junk': ("not_object", None),
        '{"name":"X","cod":200},null],"other":[1': ("not_object", None),
        "{}": ("no_code", None),
        make_document(cod="200"): ("no_code", None),
        make_document(cod=200.0): ("no_code", None),
        make_document(cod=500): ("bad_code", 500),
    }
    topic_df = records(spark, *expected)
    assert collect_by_offset(rejected_records(topic_df), "reason", "cod") == [
        *expected.values()
    ]
    assert accepted_events(topic_df).isEmpty()


def test_bronze_keeps_every_description_in_order(spark):
    weather_arrays = [[{"description": "a"}, {}, {"description": "b"}], [], None]
    bronze_df = bronze_events(
        records(spark, *(make_document(weather=items) for items in weather_arrays))
    )
    assert collect_by_offset(bronze_df, "descriptions") == [
        (["a", None, "b"],),
        ([],),
        (None,),
    ]


def test_type_mismatch_nulls_only_the_affected_weather_item(spark):
    weather_arrays = [[{"description": "a"}, 5], ["b", None, [1], {"description": "c"}]]
    bronze_df = bronze_events(
        records(spark, *(make_document(weather=items) for items in weather_arrays))
    )
    expected = [(["a", None], 200), ([None, None, None, "c"], 200)]
    assert collect_by_offset(bronze_df, "descriptions", "cod") == expected


def test_json_object_detection_matches_stdlib_on_fuzzed_input(spark):
    valid_json = json.dumps(
        json.loads(make_document(sky='a "b"', alerts=[{"level": [1.5, None]}]))
    )
    rng = Random(0)
    texts = [
        valid_json[start:end]
        for start, end in combinations(range(len(valid_json) + 1), 2)
    ]
    for _ in range(5000):
        position = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *"{}[],:\"'\\.-e0 x"])
        texts.append(
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    parsed_df = with_parsed_document(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    results = parsed_df.select("text", F.isnotnull("document")).collect()
    assert [
        text for text, is_parsed in results if is_parsed != is_json_object(text)
    ] == []
