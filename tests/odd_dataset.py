"""Generate a small dataset dominated by edge cases. All names and corrupt payloads are synthetic.

Values are sampled from short lists so that duplicates, ties and conflicts are frequent. Timestamps
span a leap day and the spring daylight saving time gap in the test session's time zone.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.samples import (
    make_document,
    make_raw_object,
    make_record,
    make_response,
    silver_row,
    write_dataset,
)

# city, country, latitude, longitude, utc_offset_seconds, poll_seconds
CITIES = [
    ("Arden", "XA", 10.0, 179.9, 3600, 300),
    ("arden", "XA", 10.0, -179.9, -12600, 600),
    ("09", "XA", 10.0, 179.9, 0, 0),
    ("Zoë/Ost", None, 10.3, 180.0, 20700, None),
    ("Ярів", "XB", 10.6, -179.8, None, 900),
    ("O'Pole", "XB", 90.0, 0.0, -43200, 3600),
    ("Near=Pole%20", "unknown", 89.8, 120.0, 50400, -5),
    ("Nowhere", "XC", None, 3.0, 0, 300),
    ("Beyond", "XC", 91.0, 0.0, 0, 300),
    ("Silent", "XC", 10.1, 179.8, 0, 300),
]
UNLISTED_CITIES = ["ARDEN ", "Zoë/Ost", "9", "a.b`c", "full_date", "Long " * 70]
CITY_NAMES = (
    [city for city, *_ in CITIES[:-1]] * 3 + ["Arden"] * 15 + UNLISTED_CITIES + [None]
)

VALID_TEMPERATURES = [
    -70.0,
    -12.5,
    -0.02,
    -0.01,
    0.0,
    0.01,
    1.005,
    2.0,
    3.33,
    8.0,
    16.01,
    70.0,
]
INVALID_TEMPERATURES = [None, -999.0, -70.01, 70.01, 278.15]
SKY_CONDITIONS = [
    "clear",
    "Clear ",
    "light rain",
    "HEAVY SNOW",
    "",
    'haze, "thick"',
    "імла",
    "fog " * 900,
]
INVALID_BODIES = [
    "",
    "null",
    "200",
    "{}",
    "<html>no answer</html>",
    '{"cod": 429, "message": "too many calls"}',
    '{"cod": "404", "message": 404}',
    make_document()[:-20],
    make_document() + " tail",
    f"[{make_document()}]",
    make_document().replace('"', "'"),
]

_FIRST_DAY = datetime(2024, 2, 22)
_LAST_NIGHT = datetime(2024, 3, 9, 22)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> Path:
    rng = Random(seed)
    return write_dataset(
        folder,
        cities=CITIES,
        api_responses=[
            _generate_response(rng, response_id) for response_id in range(300)
        ],
        topic_messages=_generate_records(rng),
        raw_files=_generate_raw_objects(rng),
        silver_stream=_generate_stream_rows(rng),
        silver_legacy=_generate_batch_rows(rng),
    )


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_night_time(rng: Random, step_minutes: int) -> datetime:
    return _LAST_NIGHT + timedelta(minutes=rng.randrange(0, 600, step_minutes))


def _generate_body(rng: Random, sent_at: datetime) -> str:
    lag = timedelta(minutes=rng.choice([-60, 0, 0, 0, 10, 10, 30, 120, 130, 4000]))
    fields = _maybe_edge_case(
        rng,
        {
            "wind": {
                "speed": rng.choice([0, 2.5, "calm"]),
                "deg": rng.choice([90, 90.5]),
            }
        },
        *({"cod": code} for code in (None, "200", 200.0, 500, 2**40)),
        *({"dt": seconds} for seconds in (None, 0, -1, 1.5, "7", 253402300800)),
        *({"weather": items} for items in (None, [], [{}, {"description": "second"}])),
        {"main": None},
        {"name": ""},
        {"rain": {"1h": 1}, "snow": {"1h": 0.25}},
    )
    location_fields = {
        "coord": rng.choice(
            [{"lat": 1.5, "lon": 2}] * 3 + [{"lat": 95, "lon": 0}, {"lat": 3}]
        ),
        "sys": {"country": rng.choice(["XD", "XD", "XE", "", None])},
        "timezone": rng.choice([7200, 7200, -1800, "UTC"]),
    }
    alert = {
        "level": rng.choice([1, 3, None]),
        "description": rng.choice([*SKY_CONDITIONS, None]),
    }
    body = make_document(
        rng.choice(CITY_NAMES),
        sent_at - lag,
        _maybe_edge_case(
            rng, rng.choice(VALID_TEMPERATURES), *INVALID_TEMPERATURES, 7, "7.5"
        ),
        _maybe_edge_case(rng, rng.choice([40, 80]), None, 50.5, 255, 2**31),
        _maybe_edge_case(rng, rng.choice(SKY_CONDITIONS), None),
        alerts=_maybe_edge_case(rng, None, [], [alert], [alert, alert]),
        **location_fields,
        **fields,
    )
    return _maybe_edge_case(rng, body, *INVALID_BODIES)


def _generate_response(rng: Random, response_id: int) -> dict:
    fetched_at = _random_night_time(rng, 30) + timedelta(
        microseconds=rng.choice([0, 0, 999_999])
    )
    status = rng.choice([200] * 8 + [None, 203, 302, 399, 400, 429, 599, 600])
    body = _generate_body(rng, fetched_at)
    if status != 200:
        body = rng.choice([body, None, *INVALID_BODIES[4:7]])
    return make_response(response_id, body, status, rng.choice(CITIES)[0], fetched_at)


def _generate_records(rng: Random) -> list[dict]:
    records = []
    for partition, offset in ((0, 0), (1, 65_400), (7, 2**40)):
        for _ in range(200):
            offset += _maybe_edge_case(rng, 1, 2, 70_000)
            sent_at = _random_night_time(rng, 10) + timedelta(
                seconds=_maybe_edge_case(rng, 0, 0.5, 59.9, 60)
            )
            invalid_utf8 = make_document().encode().replace(b"Arden", b"\xff")
            value = _maybe_edge_case(
                rng, _generate_body(rng, sent_at), None, invalid_utf8
            )
            records.append(make_record(offset, sent_at, value, partition))
    return records


def _generate_raw_objects(rng: Random) -> list[dict]:
    objects = [make_raw_object("alone.lock", _FIRST_DAY, "")]
    for i in range(70):
        landed_at = _random_night_time(rng, 30) - timedelta(
            microseconds=rng.choice([0, 1])
        )
        name_template = rng.choice(
            ["{}.json"] * 9 + ["{}.JSON", "{}.json.tmp", "raw/{}.json"]
        )
        objects.append(
            make_raw_object(
                name_template.format(i), landed_at, _generate_body(rng, landed_at)
            )
        )
    return objects


def _generate_stream_rows(rng: Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        time = _FIRST_DAY + timedelta(minutes=rng.randrange(0, 9 * 1440, 30))
        time = _maybe_edge_case(
            rng, time, _random_night_time(rng, 30), time + timedelta(microseconds=1)
        )
        rows.append(
            silver_row(
                rng.choice(CITY_NAMES),
                _maybe_edge_case(
                    rng,
                    time,
                    None,
                    datetime(1970, 1, 1),
                    datetime(1969, 12, 31, 23, 59),
                ),
                _maybe_edge_case(
                    rng,
                    rng.choice(VALID_TEMPERATURES),
                    *INVALID_TEMPERATURES,
                    math.nan,
                    -math.inf,
                ),
                _maybe_edge_case(rng, rng.choice([40, 80]), None, 255),
                _maybe_edge_case(rng, rng.choice(SKY_CONDITIONS), None),
                time
                + timedelta(seconds=rng.choice([-0.5, 60, 60, 60, 3600, 3601, 90_000])),
            )
        )
    stuck_sensor_rows = [
        silver_row("", _FIRST_DAY + timedelta(hours=7 * step), 4.0)
        for step in range(12)
    ]
    return rows + rows[:200] + stuck_sensor_rows


def _generate_batch_rows(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        time = _FIRST_DAY + timedelta(hours=rng.randrange(-6 * 24, 12 * 24, 6))
        row = silver_row(
            rng.choice(CITY_NAMES),
            _maybe_edge_case(
                rng, time, None, datetime(1969, 12, 31, 23, 59, 59, 500_000)
            ),
            _maybe_edge_case(
                rng, rng.choice(VALID_TEMPERATURES), math.nan, math.inf, 99.0
            ),
            _maybe_edge_case(rng, rng.randrange(100), 255, 2**31),
            rng.choice(SKY_CONDITIONS),
        )
        rows.append(
            row | _maybe_edge_case(rng, {}, {"month": 2, "day": 30}, {"month": None})
        )
    return rows + rows[:50]
