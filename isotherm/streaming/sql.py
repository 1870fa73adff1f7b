"""DuckDB SQL for the expected output tables of the streaming jobs after all input is consumed."""

from isotherm.audits.sql import CLIPPED_LIMITS
from isotherm.operators import sql as shared

# The silver table, excluding columns derived from processing time.
SILVER_OBSERVATIONS = f"""
SELECT city, temperature, humidity, sky_condition, actual_weather_time
FROM ({shared.ACCEPTED_EVENTS})
"""

GATED_EVENTS = f"""
SELECT partition_id, msg_offset, date_trunc('minute', sent_at) AS batch_minute,
       if(bool_or({shared.HAS_NULL} OR {shared.OUT_OF_RANGE})
              OVER (PARTITION BY date_trunc('minute', sent_at)),
          'quarantine', 'silver') AS destination,
       city, temperature, humidity, sky_condition, actual_weather_time
FROM ({shared.ACCEPTED_EVENTS})
"""

ROWS_BY_RUN = f"""
SELECT partition_id, count(*) FILTER (early) AS first_run_rows,
       count(*) FILTER (NOT early) AS second_run_rows, 0::BIGINT AS third_run_rows,
       count(*) AS silver_rows, count(DISTINCT msg_offset) AS distinct_offsets,
       max(msg_offset) AS last_offset
FROM (
    SELECT *, sent_at::DATE < (SELECT max(sent_at)::DATE FROM topic_messages) AS early
    FROM ({shared.ACCEPTED_EVENTS})
)
GROUP BY partition_id
"""

HOURLY_GOLD_FROM_RESPONSES = shared.hourly_stats(f"""(
    SELECT *, fetched_at AS ingested_at FROM ({shared.DECODED_RESPONSES})
    WHERE http_status = 200 AND cod = 200
    )""")

HOURLY_GOLD_FROM_TOPIC = shared.hourly_stats(f"({shared.ACCEPTED_EVENTS})")

# Which duplicate is kept depends on micro-batch boundaries. This query assumes a single batch.
DEDUPLICATED_OBSERVATIONS = f"""
SELECT city, temperature, humidity, sky_condition, actual_weather_time, partition_id, msg_offset
FROM ({shared.ACCEPTED_EVENTS})
WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, actual_weather_time ORDER BY partition_id, msg_offset) = 1
"""

FILES_BY_DESTINATION = f"""
SELECT object_key,
       if({shared.HAS_NULL} OR {shared.OUT_OF_RANGE}, 'quarantine', 'silver') AS destination,
       city, temperature, humidity, sky_condition, observation_time
FROM ({shared.VALIDATED_OBJECTS})
WHERE is_read
"""

LOG_LINES = f"""
SELECT *, concat(city, ' | ', coalesce(temperature::VARCHAR, '??'), '°C | ', time_text) AS line
FROM (
    SELECT partition_id, msg_offset, coalesce(doc ->> '$.name', 'Невідоме місто') AS city,
           temperature,
           coalesce(strftime(make_timestamp(nullif(dt, 0) % 86400 * 1000000), '%H:%M:%S'),
                    'часу немає') AS time_text
    FROM ({shared.DECODED_RECORDS})
)
"""

HEALTH_COUNTERS = f"""
SELECT partition_id, time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, count(*) AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes, max(msg_offset) AS last_offset,
       count(*) FILTER (cod = 200) AS accepted,
       count(*) FILTER (cod IS DISTINCT FROM 200) AS rejected,
       count(*) FILTER (cod = 200 AND {shared.HAS_NULL}) AS null_rows,
       count(*) FILTER (cod = 200 AND {shared.OUT_OF_RANGE}) AS anomalies
FROM ({shared.DECODED_RECORDS})
GROUP BY ALL
"""

FEED_SESSIONS = f"""
WITH events AS (
    SELECT city, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY city ORDER BY sent_at) + INTERVAL 90 MINUTE
               AS after_pause
    FROM ({shared.ACCEPTED_EVENTS})
    WHERE city IS NOT NULL
)
SELECT city, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS events,
       (SELECT max(sent_at) FROM events) > max(sent_at) + INTERVAL 90 MINUTE AS ended
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY sent_at) AS pauses
    FROM events
)
GROUP BY city, pauses
"""

LIVE_CONDITIONS = f"""
SELECT city, actual_weather_time, sent_at, temperature, humidity, sky_condition AS current_sky,
       count(*) OVER (PARTITION BY city) AS events
FROM ({shared.ACCEPTED_EVENTS})
WHERE city IS NOT NULL AND actual_weather_time <= sent_at
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY actual_weather_time DESC, sent_at DESC, partition_id DESC, msg_offset DESC) = 1
"""

COUNTRY_WINDOWS = f"""
SELECT country, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM (
    SELECT coalesce(country, 'unknown') AS country, temperature,
           time_bucket(INTERVAL 15 MINUTE, actual_weather_time)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({shared.ACCEPTED_EVENTS}) LEFT JOIN cities USING (city)
    WHERE temperature BETWEEN -70 AND 70
      AND sent_at BETWEEN actual_weather_time AND actual_weather_time + INTERVAL 2 HOUR
)
GROUP BY ALL
"""

FROST_ALERTS = f"""
WITH ever_newer AS (
    FROM ({shared.ACCEPTED_EVENTS})
    WHERE city IS NOT NULL AND actual_weather_time <= sent_at AND temperature BETWEEN -70 AND 70
    QUALIFY coalesce(actual_weather_time > max(actual_weather_time) OVER (
        PARTITION BY city ORDER BY sent_at, partition_id, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), decisive AS (
    SELECT city, actual_weather_time, if(temperature <= 0, 'frost', 'thaw') AS alert, sent_at,
           temperature
    FROM ever_newer
    WHERE temperature <= 0 OR temperature >= 2
)
FROM decisive
QUALIFY alert <> lag(alert, 1, 'thaw') OVER (PARTITION BY city ORDER BY actual_weather_time)
"""

CITY_OUTLIERS = f"""
SELECT partition_id, msg_offset, city, actual_weather_time, temperature, low_limit, high_limit,
       NOT ({shared.HAS_NULL} OR {shared.OUT_OF_RANGE}) AS passes_gate
FROM ({shared.ACCEPTED_EVENTS}) JOIN ({CLIPPED_LIMITS}) USING (city)
WHERE round(greatest(low_limit - temperature, temperature - high_limit), 6) > 1
"""
