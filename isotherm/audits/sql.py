"""DuckDB SQL versions of the audit queries, run against the dataset's tables."""

from isotherm.operators import sql as shared

FAILED_POLLS = f"""
SELECT fetch_hour, http_status,
       if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', NULL) AS message,
       count(*) AS failures, count(DISTINCT requested_city) AS cities,
       count(*) / any_value(polls) AS share
FROM (
    SELECT *, date_trunc('hour', fetched_at) AS fetch_hour,
           count(*) OVER (PARTITION BY date_trunc('hour', fetched_at)) AS polls
    FROM ({shared.DECODED_RESPONSES})
)
WHERE http_status IS DISTINCT FROM 200
GROUP BY ALL
"""

POLL_OUTAGES = """
SELECT requested_city AS city, min(fetched_at) FILTER (failed) AS first_failed,
       max(fetched_at) FILTER (failed) AS last_failed, count(*) FILTER (failed) AS failures,
       max(fetched_at) FILTER (NOT failed) AS recovered_at
FROM (
    SELECT *, http_status IS DISTINCT FROM 200 AS failed,
           count(*) FILTER (http_status = 200)
               OVER (PARTITION BY requested_city ORDER BY response_id DESC) AS successes_to_come
    FROM api_responses
)
GROUP BY requested_city, successes_to_come
HAVING failures > 0
"""

POLL_YIELD = f"""
SELECT requested_city AS city, count(*) AS polls, count(DISTINCT observed) AS observations,
       count(observed) - observations AS repeats, polls - count(observed) AS unusable,
       count(*) FILTER (observed < fetched_at - INTERVAL 1 HOUR) AS stale
FROM (
    SELECT requested_city, fetched_at,
           if(http_status = 200 AND cod = 200, actual_weather_time, NULL) AS observed
    FROM ({shared.DECODED_RESPONSES})
)
GROUP BY requested_city
"""

OFFSET_GAPS = """
SELECT partition_id, lag(msg_offset) OVER offsets + 1 AS first_missing,
       msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS lost_records,
       lag(sent_at) OVER offsets AS sent_before, sent_at AS sent_after
FROM topic_messages
WINDOW offsets AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY lost_records > 0
"""

SCHEMA_DRIFT = rf"""
SELECT *, path IN ('name', 'dt', 'cod', 'main', 'main.temp', 'main.humidity',
                   'weather', 'weather[]', 'weather[].description') AS declared
FROM (
    SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
                WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                ELSE lower(node.type) END AS json_type,
           count(DISTINCT object_key) AS files,
           min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM (SELECT *, {shared.parse_json_object("body")} AS doc FROM raw_files), json_tree(doc) AS node
    WHERE node.fullkey <> '$'
    GROUP BY 1, 2
)
"""

PATH_PARITY = f"""
WITH files AS (
    SELECT city, actual_weather_time, list(row(temperature, humidity, sky_condition)) AS filed
    FROM ({shared.VALIDATED_OBJECTS})
    WHERE is_read
    GROUP BY ALL
), topic AS (
    SELECT city, actual_weather_time, list(row(temperature, humidity, sky_condition)) AS sent
    FROM ({shared.ACCEPTED_EVENTS})
    GROUP BY ALL
)
SELECT actual_weather_time::DATE AS observation_date,
       count(*) FILTER (sent IS NULL) AS only_files, count(*) FILTER (filed IS NULL) AS only_topic,
       count(*) FILTER (list_has_any(filed, sent)) AS agreeing,
       count(*) FILTER (NOT list_has_any(filed, sent)) AS differing
FROM files FULL JOIN topic USING (city, actual_weather_time)
WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
GROUP BY 1
"""

RULE_VIOLATIONS = f"""
SELECT city, temperature, humidity, sky_condition, actual_weather_time, ingested_at,
       concat_ws(',', if(city IS NULL, 'city', NULL), if(temperature IS NULL, 'temperature', NULL),
                 if(humidity IS NULL, 'humidity', NULL),
                 if(sky_condition IS NULL, 'sky_condition', NULL)) AS null_columns,
       {shared.OUT_OF_RANGE} AS out_of_range
FROM silver_stream
WHERE {shared.HAS_NULL} OR {shared.OUT_OF_RANGE}
"""

QUALITY_PROFILE = f"""
SELECT ingested_at::DATE AS ingest_date, count(*) AS total_rows,
       count(*) - count(city) AS null_city, count(*) - count(temperature) AS null_temperature,
       count(*) - count(humidity) AS null_humidity, count(*) - count(sky_condition) AS null_sky,
       count(*) - count(actual_weather_time) AS null_time,
       count(*) FILTER ({shared.HAS_NULL}) AS null_rows,
       count(*) FILTER ({shared.OUT_OF_RANGE}) AS anomalies,
       count(DISTINCT ingested_at) AS batches,
       count(DISTINCT ingested_at) FILTER (failed) AS failed_batches,
       count(*) FILTER (failed) AS failed_batch_rows
FROM (
    SELECT *, bool_or({shared.HAS_NULL} OR {shared.OUT_OF_RANGE})
              OVER (PARTITION BY ingested_at) AS failed
    FROM silver_stream
)
GROUP BY 1
"""

BATCH_VERDICTS = f"""
SELECT ingested_at, count(*) AS judged_rows, count(*) FILTER ({shared.HAS_NULL}) AS null_rows,
       count(*) FILTER ({shared.OUT_OF_RANGE}) AS anomalies,
       if(null_rows + anomalies > 0, 'failed', 'passed') AS verdict
FROM silver_stream
GROUP BY ingested_at
"""

LAG_PROFILE = f"""
SELECT ingest_date, count(*) AS timed_rows, min(lag) AS min_lag,
       min(lag) FILTER (100 * up_to >= 50 * total) AS p50_lag,
       min(lag) FILTER (100 * up_to >= 95 * total) AS p95_lag,
       min(lag) FILTER (100 * up_to >= 99 * total) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag > 3600) AS late_rows,
       count(*) FILTER (actual_weather_time::DATE <> ingest_date) AS other_day_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY ingest_date ORDER BY lag) AS up_to,
           count(*) OVER (PARTITION BY ingest_date) AS total
    FROM (
        SELECT actual_weather_time, ingested_at::DATE AS ingest_date,
               {shared.seconds_between("actual_weather_time", "ingested_at")} AS lag
        FROM silver_stream
        WHERE actual_weather_time IS NOT NULL
    )
)
GROUP BY ingest_date
"""

COMPLETENESS = """
SELECT cities.city, ingest_date, count(silver.city) AS received,
       count(DISTINCT actual_weather_time) AS observations,
       if(poll_seconds > 0, 86400 / poll_seconds, NULL) AS expected,
       received / expected AS completeness
FROM (
    SELECT *, unnest((SELECT list(DISTINCT ingested_at::DATE) FROM silver_stream)) AS ingest_date
    FROM cities
) AS cities
LEFT JOIN silver_stream AS silver ON silver.city = cities.city AND ingested_at::DATE = ingest_date
GROUP BY cities.city, ingest_date, poll_seconds
"""

UNLISTED_SPELLINGS = """
SELECT spelling, silver_rows, last_ingested, count(city) AS matches, min(city) AS listed_city
FROM (
    SELECT city AS spelling, count(*) AS silver_rows, max(ingested_at) AS last_ingested
    FROM silver_stream ANTI JOIN cities USING (city)
    WHERE city IS NOT NULL
    GROUP BY city
)
LEFT JOIN cities
  ON lower(nfc_normalize(trim(spelling, ' '))) = lower(nfc_normalize(trim(city, ' ')))
GROUP BY ALL
"""

_EARLIER_SILVER = (
    f"(FROM silver_stream WHERE ingested_at::DATE < {shared.LAST_INGEST_DATE})"
)

STALE_DATES = f"""
WITH silver AS (
    SELECT actual_weather_time::DATE AS report_date, count(*) AS silver_rows,
           count(DISTINCT row(city, actual_weather_time)) AS observations
    FROM silver_stream
    GROUP BY 1
)
SELECT silver.report_date, silver_rows, observations, count(total_measurements) AS gold_rows,
       coalesce(sum(total_measurements), 0)::BIGINT AS gold_measurements,
       observations - gold_measurements AS missing, missing > 0 AS stale
FROM silver
LEFT JOIN ({shared.hourly_stats(_EARLIER_SILVER)}) AS gold
  ON silver.report_date IS NOT DISTINCT FROM gold.report_date
GROUP BY silver.report_date, silver_rows, observations
"""

_INGESTED_IN_TIME = """(
    FROM silver_stream
    WHERE ingested_at <= date_trunc('hour', actual_weather_time) + INTERVAL 90 MINUTE
)"""

REVISED_HOURS = f"""
SELECT report_hour, city, early.avg_temp AS first_avg_temp, settled.avg_temp,
       coalesce(early.total_measurements, 0) AS first_measurements, settled.total_measurements,
       last_ingested
FROM ({shared.HOURLY_GOLD}) AS settled
JOIN (
    SELECT city, date_trunc('hour', actual_weather_time) AS report_hour,
           max(ingested_at) AS last_ingested
    FROM silver_stream
    GROUP BY ALL
) USING (city, report_hour)
LEFT JOIN ({shared.hourly_stats(_INGESTED_IN_TIME)}) AS early USING (city, report_hour)
WHERE early.avg_temp IS DISTINCT FROM settled.avg_temp
   OR early.total_measurements IS DISTINCT FROM settled.total_measurements
"""

SILENCES = f"""
SELECT *, {shared.seconds_between("gap_start", "gap_end")} AS gap_seconds
FROM (
    SELECT city,
           lag(actual_weather_time) OVER (PARTITION BY city ORDER BY actual_weather_time)
               AS gap_start,
           actual_weather_time AS gap_end
    FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
"""

STUCK_RUNS = f"""
SELECT city, min(actual_weather_time) AS run_start, max(actual_weather_time) AS run_end,
       temperature, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY actual_weather_time)
            - row_number() OVER (PARTITION BY city, temperature ORDER BY actual_weather_time) AS run
    FROM ({shared.VALID_READINGS})
)
GROUP BY city, temperature, run
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 3 HOUR
"""

SPIKES = f"""
SELECT city, actual_weather_time, temperature,
       lag(temperature) OVER in_time AS previous_temp, lead(temperature) OVER in_time AS next_temp
FROM ({shared.VALID_READINGS})
WINDOW in_time AS (PARTITION BY city ORDER BY actual_weather_time)
QUALIFY lag(actual_weather_time) OVER in_time >= actual_weather_time - INTERVAL 2 HOUR
    AND lead(actual_weather_time) OVER in_time <= actual_weather_time + INTERVAL 2 HOUR
    AND (round(temperature - previous_temp, 2) > 8 AND round(temperature - next_temp, 2) > 8
      OR round(previous_temp - temperature, 2) > 8 AND round(next_temp - temperature, 2) > 8)
"""

CLIPPED_LIMITS = """
WITH RECURSIVE surviving AS (
    SELECT 0 AS pass, city, temperature FROM silver_stream
    WHERE city IS NOT NULL AND isfinite(temperature)
    UNION ALL
    SELECT pass + 1, city, temperature FROM surviving
    WHERE pass < 10
    WINDOW of_city AS (PARTITION BY city)
    QUALIFY abs(temperature - avg(temperature) OVER of_city)
        <= 3 * stddev_pop(temperature) OVER of_city + 0.000001
), passes AS (
    SELECT city, pass, count(*) AS size, avg(temperature) AS mean,
           stddev_pop(temperature) AS deviation
    FROM surviving
    GROUP BY ALL
)
SELECT city, min(size) AS kept, max(size) - min(size) AS removed,
       (count(DISTINCT size) - 1)::INTEGER AS rounds,
       arg_max(mean, pass) AS mean_temp, arg_max(deviation, pass) AS stddev_temp,
       mean_temp - 3 * stddev_temp AS low_limit, mean_temp + 3 * stddev_temp AS high_limit
FROM passes
GROUP BY city
"""

# Exact counts, used as the baseline for the sketch estimates.
EXACT_DISTINCT_COUNTS = """
WITH keyed AS (
    SELECT ingested_at::DATE AS date, city, row(city, actual_weather_time) AS observation
    FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
)
SELECT ingest_date, count(*) FILTER (date = ingest_date) AS day_rows,
       count(DISTINCT city) FILTER (date = ingest_date) AS day_cities,
       count(DISTINCT observation) FILTER (date = ingest_date) AS day_observations,
       count(DISTINCT city) AS week_cities, count(DISTINCT observation) AS week_observations
FROM (SELECT DISTINCT date AS ingest_date FROM keyed)
JOIN keyed ON date BETWEEN ingest_date - 6 AND ingest_date
GROUP BY ingest_date
"""

EXACT_CITY_ROWS = """
SELECT ingest_date, city, count(*) AS city_rows,
       (sum(count(*)) OVER (PARTITION BY ingest_date))::BIGINT AS day_rows
FROM (SELECT ingested_at::DATE AS ingest_date, city FROM silver_stream WHERE city IS NOT NULL)
GROUP BY ingest_date, city
"""

GATE_CULPRITS = f"""
WITH judged AS (
    SELECT city, ingested_at, {shared.HAS_NULL} OR {shared.OUT_OF_RANGE} AS broken,
           count(*) FILTER (NOT broken) OVER (PARTITION BY ingested_at) AS sound_rows
    FROM silver_stream
), culprits AS (
    SELECT city, sound_rows, count(*) AS bad_rows,
           count(*) OVER (PARTITION BY ingested_at) = 1 AS alone
    FROM judged
    WHERE broken
    GROUP BY city, ingested_at, sound_rows
)
SELECT city, sum(bad_rows)::BIGINT AS bad_rows, count(*) AS failed_batches,
       count(*) FILTER (alone) AS failed_alone,
       sum(if(alone, sound_rows, 0))::BIGINT AS sound_rows_lost
FROM culprits
GROUP BY city
"""
