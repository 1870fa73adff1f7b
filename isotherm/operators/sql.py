"""The shared operators in DuckDB SQL.

Each package's `sql` module builds on these to state its queries a second time, in the plainest way
and without regard to scale. The tests compare the two.
"""

from __future__ import annotations


def parse_json_object(text: str) -> str:
    """The JSON object in the expression `text`, or null."""
    if_object = f"if(json_type({text}) = 'OBJECT', {text}::JSON, NULL)"
    return f"CASE WHEN json_valid({text}) THEN {if_object} END"


def integer_field(path: str, sql_type: str = "INTEGER") -> str:
    """The field of `doc` at `path`, if it is written as an integer that fits `sql_type`."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"
    )


def numeric_field(path: str) -> str:
    """The field of `doc` at `path`, if it is a number."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN try_cast(doc ->> '$.{path}' AS DOUBLE) END"
    )


def latest_observations(silver: str) -> str:
    """The last ingested version of each observation in the relation `silver`."""
    return f"""
    SELECT * FROM (
        SELECT * REPLACE (if(isfinite(temperature), temperature, NULL) AS temperature) FROM {silver}
    )
    QUALIFY row_number() OVER (
        PARTITION BY city, actual_weather_time
        ORDER BY ingested_at DESC NULLS LAST, temperature DESC NULLS LAST,
                 humidity DESC NULLS LAST, sky_condition DESC NULLS LAST) = 1
    """


def hourly_stats(silver: str) -> str:
    """Hourly gold of the relation `silver`, with the mean rounded in integers."""
    return f"""
    SELECT city, report_hour::DATE AS report_date, report_hour,
           (sign(nanos) * ((2 * abs(nanos) + unit) // (2 * unit)))::DOUBLE / 100 AS avg_temp,
           max_temp, min_temp, max_humidity, total_measurements, current_sky
    FROM (
        SELECT city, date_trunc('hour', actual_weather_time) AS report_hour,
               sum((temperature::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS nanos,
               count(temperature) * 10000000 AS unit,
               max(temperature) AS max_temp, min(temperature) AS min_temp,
               max(humidity) AS max_humidity, count(*) AS total_measurements,
               first(sky_condition ORDER BY actual_weather_time DESC) AS current_sky
        FROM ({latest_observations(silver)})
        GROUP BY ALL
    )
    """


def daily_stats(silver: str) -> str:
    """Daily gold of the relation `silver`."""
    return f"""
    SELECT city, year, month, day,
           avg(temperature) FILTER (isfinite(temperature)) AS avg_temp,
           max(temperature) FILTER (isfinite(temperature)) AS max_temp,
           min(temperature) FILTER (isfinite(temperature)) AS min_temp,
           avg(humidity) AS avg_humidity, count(*) AS measurements_count
    FROM {silver}
    GROUP BY ALL
    """


def date_parts(time: str) -> str:
    """The year, month and day columns of the expression `time`."""
    return ", ".join(
        f"{part}({time})::INTEGER AS {part}" for part in ("year", "month", "day")
    )


def seconds_between(start: str, end: str) -> str:
    """Whole seconds between two expressions, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


_DT = integer_field("dt", "BIGINT")
_OBSERVATION_COLUMNS = f"""
    nullif(doc ->> '$.name', '') AS city, {numeric_field("main.temp")} AS temperature,
    {integer_field("main.humidity")} AS humidity,
    doc ->> '$.weather[0].description' AS sky_condition,
    CASE WHEN {_DT} BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp({_DT} * 1000000) END AS actual_weather_time,
    {_DT} AS dt, {integer_field("cod")} AS cod
"""

HAS_NULL = (
    "(city IS NULL OR temperature IS NULL OR humidity IS NULL OR sky_condition IS NULL)"
)
OUT_OF_RANGE = "coalesce(temperature NOT BETWEEN -70 AND 70, false)"
FULL_DATE = "try(make_date(year, month, day))"
LAST_INGEST_DATE = "(SELECT max(ingested_at)::DATE FROM silver_stream)"

DECODED_RECORDS = f"""
SELECT *, {_OBSERVATION_COLUMNS}
FROM (
    SELECT *, {parse_json_object("text")} AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
)
"""

ACCEPTED_EVENTS = (
    f"SELECT *, sent_at AS ingested_at FROM ({DECODED_RECORDS}) WHERE cod = 200"
)

DECODED_RESPONSES = f"""
SELECT *, {_OBSERVATION_COLUMNS} FROM (SELECT *, {parse_json_object("body")} AS doc FROM api_responses)
"""

VALIDATED_OBJECTS = f"""
SELECT *, CASE WHEN files_read = 0 THEN 'empty'
               WHEN null_rows + anomalies > 0 THEN 'failed' ELSE 'passed' END AS verdict
FROM (
    SELECT *, actual_weather_time AS observation_time,
           count(*) FILTER (is_read) OVER run AS files_read,
           count(*) FILTER (is_read AND {HAS_NULL}) OVER run AS null_rows,
           count(*) FILTER (is_read AND {OUT_OF_RANGE}) OVER run AS anomalies
    FROM (
        SELECT *, {_OBSERVATION_COLUMNS}, time_bucket(INTERVAL 30 MINUTE, landed_at) AS run_start,
               regexp_full_match(object_key, 'raw/[^/]*[.]json') AS is_read
        FROM (SELECT *, {parse_json_object("body")} AS doc FROM raw_files)
    )
    WINDOW run AS (PARTITION BY run_start)
)
"""

HOURLY_GOLD = hourly_stats("silver_stream")
DAILY_GOLD = daily_stats("silver_legacy")

VALID_CITY_DAYS = f"""
SELECT *, {FULL_DATE} AS full_date FROM ({DAILY_GOLD})
WHERE city IS NOT NULL AND avg_temp IS NOT NULL AND {FULL_DATE} IS NOT NULL
"""

VALID_READINGS = f"""
SELECT *, actual_weather_time::DATE AS report_date,
       date_trunc('hour', actual_weather_time) AS report_hour
FROM ({latest_observations("(FROM silver_stream WHERE temperature BETWEEN -70 AND 70)")})
WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
"""

COMBINED_SILVER = """
SELECT 'stream' AS origin, * FROM silver_stream
UNION ALL BY NAME
SELECT 'batch' AS origin, * RENAME (observation_time AS actual_weather_time) FROM silver_legacy
"""
