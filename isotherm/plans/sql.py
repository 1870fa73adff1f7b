"""DuckDB SQL equivalents of the batch job outputs, run against the dataset's tables."""

from isotherm.operators import sql as shared

HOURLY_GOLD = shared.HOURLY_GOLD

COMBINED_HOURLY_GOLD = shared.hourly_stats(f"({shared.COMBINED_SILVER})")

HOURLY_GOLD_WITH_CANONICAL_NAMES = shared.hourly_stats("""(
    SELECT silver_stream.* REPLACE (coalesce(listed_city, city) AS city)
    FROM silver_stream
    LEFT JOIN (
        SELECT lower(nfc_normalize(trim(city, ' '))) AS folded, min(city) AS listed_city
        FROM cities
        GROUP BY folded
        HAVING count(*) = 1
    ) ON folded = lower(nfc_normalize(trim(city, ' ')))
    )""")

_REPAIRED_SILVER = """
SELECT * REPLACE (CASE WHEN plausible THEN temperature WHEN kelvin THEN celsius END AS temperature)
FROM (
    SELECT *, temperature AS reported_temp, round(temperature - 273.15, 2) AS celsius,
           city IS NOT NULL AND actual_weather_time IS NOT NULL AND celsius BETWEEN -70 AND 70
               AND celsius >= min(temperature) FILTER (plausible) OVER city_day - 10
               AND celsius <= max(temperature) FILTER (plausible) OVER city_day + 10 AS kelvin
    FROM (SELECT *, temperature BETWEEN -70 AND 70 AS plausible FROM silver_stream)
    WINDOW city_day AS (PARTITION BY city, actual_weather_time::DATE)
)
"""

TEMPERATURE_REPAIRS = f"""
SELECT city, actual_weather_time, ingested_at, reported_temp,
       if(kelvin, 'from_kelvin', 'blanked') AS repair, temperature
FROM ({_REPAIRED_SILVER})
WHERE NOT plausible
"""

HOURLY_GOLD_AFTER_REPAIRS = shared.hourly_stats(f"({_REPAIRED_SILVER})")

CAUGHT_UP_HOURLY_GOLD = f"""
SELECT *, EXISTS (
    FROM silver_stream
    WHERE ingested_at::DATE = {shared.LAST_INGEST_DATE}
      AND actual_weather_time::DATE IS NOT DISTINCT FROM gold.report_date) AS refreshed
FROM ({HOURLY_GOLD}) AS gold
"""

EXPORTED_DATES = f"""
SELECT report_date, count(*) AS gold_rows, count(DISTINCT city) AS cities,
       sum(total_measurements)::BIGINT AS total_measurements,
       min(min_temp) AS min_temp, max(max_temp) AS max_temp,
       max(length(current_sky))::INTEGER AS longest_sky
FROM ({HOURLY_GOLD})
GROUP BY ALL
"""

GATED_DAILY_GOLD = f"""
SELECT *, bool_and(avg_temp IS NOT NULL) OVER () AS published FROM ({shared.DAILY_GOLD})
"""

BLOCKING_GROUPS = f"""
SELECT city, year, month, day, measurements_count,
       (SELECT count(*) FROM ({shared.DAILY_GOLD})) AS published_rows
FROM ({shared.daily_stats(f"({shared.COMBINED_SILVER})")})
WHERE avg_temp IS NULL
"""

_CITY_REPORT = """
SELECT city, sum(avg_temp * total_measurements) / sum(total_measurements) AS avg_temp,
       count(*) AS gold_rows, sum(total_measurements)::BIGINT AS total_measurements
FROM ({gold})
WHERE city IS NOT NULL AND avg_temp IS NOT NULL
GROUP BY city
"""
_EARLIER_GOLD = shared.hourly_stats(
    f"""(FROM ({shared.COMBINED_SILVER})
    WHERE coalesce(ingested_at, actual_weather_time)::DATE < {shared.LAST_INGEST_DATE})"""
)

# City reports, excluding the report timestamp because it depends on the run time.
CITY_AVERAGES = _CITY_REPORT.format(gold=HOURLY_GOLD)
CITY_AVERAGES_BY_RUN = f"""
SELECT 1 AS run, * FROM ({_CITY_REPORT.format(gold=_EARLIER_GOLD)})
UNION ALL
SELECT 2, * FROM ({_CITY_REPORT.format(gold=COMBINED_HOURLY_GOLD)})
"""

_IS_INVALID = f"({shared.HAS_NULL} OR {shared.OUT_OF_RANGE})"

PURGED_HOURS = f"""
SELECT lost.*, was.avg_temp AS old_avg_temp, stays.avg_temp AS new_avg_temp,
       was.total_measurements AS old_measurements, stays.total_measurements AS new_measurements,
       CASE WHEN stays.total_measurements IS NULL THEN 'deleted'
            WHEN was IS DISTINCT FROM stays THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (
    SELECT city, date_trunc('hour', actual_weather_time) AS report_hour, count(*) AS removed_rows
    FROM silver_stream WHERE {_IS_INVALID} GROUP BY ALL
) AS lost
LEFT JOIN ({HOURLY_GOLD}) AS was
  ON was.city IS NOT DISTINCT FROM lost.city
 AND was.report_hour IS NOT DISTINCT FROM lost.report_hour
LEFT JOIN ({shared.hourly_stats(f"(FROM silver_stream WHERE NOT {_IS_INVALID})")}) AS stays
  ON stays.city IS NOT DISTINCT FROM lost.city
 AND stays.report_hour IS NOT DISTINCT FROM lost.report_hour
"""

RETAINED_DATES = f"""
SELECT report_date, expired, if(expired, stored, 0) AS removed_rows,
       if(expired, 0, stored) AS silver_rows, count(*) AS gold_rows,
       sum(total_measurements)::BIGINT AS total_measurements
FROM ({HOURLY_GOLD})
JOIN (
    SELECT *, coalesce(observed < {shared.LAST_INGEST_DATE} - 13, false) AS expired
    FROM (
        SELECT actual_weather_time::DATE AS observed, count(*) AS stored
        FROM silver_stream GROUP BY ALL
    )
) ON observed IS NOT DISTINCT FROM report_date
GROUP BY report_date, expired, stored
"""

OBSERVATIONS_WITH_DUPLICATE_STATS = f"""
SELECT kept.city, temperature, humidity, sky_condition, kept.actual_weather_time, ingested_at,
       copies, conflicting
FROM ({shared.latest_observations("silver_stream")}) AS kept
JOIN (
    SELECT city, actual_weather_time, count(*) AS copies,
           count(DISTINCT row(finite_temp, humidity, sky_condition)) > 1 AS conflicting
    FROM (SELECT *, if(isfinite(temperature), temperature, NULL) AS finite_temp FROM silver_stream)
    GROUP BY ALL
) AS counted
  ON kept.city IS NOT DISTINCT FROM counted.city
 AND kept.actual_weather_time IS NOT DISTINCT FROM counted.actual_weather_time
"""

UNIFIED_SILVER = f"""
SELECT origin, city, temperature, try_cast(humidity AS INTEGER) AS humidity, sky_condition,
       actual_weather_time, ingested_at, {shared.date_parts("actual_weather_time")}
FROM ({shared.COMBINED_SILVER})
"""

MERGED_SILVER = f"""
SELECT city, temperature, humidity, sky_condition, actual_weather_time, ingested_at,
       CASE WHEN NOT is_change THEN 'kept'
            WHEN count(*) OVER observation = 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS is_change FROM ({shared.latest_observations("silver_stream")})
    UNION ALL BY NAME
    SELECT *, true AS is_change FROM ({shared.latest_observations(f"({shared.ACCEPTED_EVENTS})")})
)
WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
WINDOW observation AS (PARTITION BY city, actual_weather_time)
QUALIFY row_number() OVER (observation ORDER BY ingested_at DESC, is_change) = 1
"""

BRONZE_EVENTS = f"""
SELECT partition_id, msg_offset, sent_at, doc ->> '$.name' AS name, dt, temperature AS temp,
       humidity,
       CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
            THEN [item ->> '$.description' FOR item IN json_extract(doc, '$.weather[*]')]
       END AS descriptions,
       cod
FROM ({shared.DECODED_RECORDS})
"""

DEAD_LETTERS = f"""
SELECT partition_id, msg_offset, sent_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN cod IS NULL THEN 'no_code' ELSE 'bad_code' END AS reason,
       cod, coalesce(octet_length(value), 0) AS value_bytes
FROM ({shared.DECODED_RECORDS})
WHERE cod IS DISTINCT FROM 200
"""

FULL_OBSERVATIONS = f"""
SELECT city, actual_weather_time, temperature, {shared.integer_field("main.pressure")} AS pressure,
       {shared.numeric_field("wind.speed")} AS wind_speed, {shared.integer_field("wind.deg")} AS wind_deg,
       {shared.numeric_field("rain.1h")} AS rain_1h, {shared.numeric_field("snow.1h")} AS snow_1h
FROM ({shared.ACCEPTED_EVENTS})
WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, actual_weather_time ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
) = 1
"""

SERVICE_ALERTS = f"""
SELECT city, {shared.integer_field("level")} AS level, doc ->> '$.description' AS description,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(DISTINCT row(partition_id, msg_offset)) AS records
FROM (
    SELECT city, sent_at, partition_id, msg_offset, unnest(json_extract(doc, '$.alerts[*]')) AS doc
    FROM ({shared.ACCEPTED_EVENTS})
)
WHERE city IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
"""

ENRICHED_POLL_LIST = f"""
WITH told AS (
    SELECT city, row(sent_at, partition_id, msg_offset) AS sent,
           nullif(doc ->> '$.sys.country', '') AS land, {shared.integer_field("timezone")} AS shift,
           {shared.numeric_field("coord.lat")} AS lat, {shared.numeric_field("coord.lon")} AS lon,
           abs(lat) <= 90 AND abs(lon) <= 180 AS placed
    FROM ({shared.ACCEPTED_EVENTS})
), last_told AS (
    SELECT city, arg_max(land, sent) AS land, arg_max(shift, sent) AS shift,
           arg_max(lat, sent) FILTER (placed) AS lat, arg_max(lon, sent) FILTER (placed) AS lon
    FROM told
    GROUP BY city
)
SELECT city, coalesce(country, land) AS country, if(moves, lat, latitude) AS latitude,
       if(moves, lon, longitude) AS longitude,
       coalesce(utc_offset_seconds, shift) AS utc_offset_seconds, poll_seconds
FROM (
    SELECT *, (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE AND lat IS NOT NULL
              AS moves
    FROM cities LEFT JOIN last_told USING (city)
)
"""

PUBLISHED_RESPONSES = f"""
SELECT response_id, body AS value, doc ->> '$.name' AS name, dt, cod
FROM ({shared.DECODED_RESPONSES})
WHERE http_status = 200 AND doc IS NOT NULL
"""

# Replayed events, excluding the JSON text because its whitespace and field order may vary.
REPLAYED_FIELDS = f"""
SELECT city AS name, {shared.seconds_between("TIMESTAMP '1970-01-01'", "observation_time")} AS dt,
       if(isfinite(temperature), temperature, NULL) AS temp, humidity,
       sky_condition AS description, 200 AS cod
FROM silver_legacy
"""

# Landed documents with their original bodies, before pretty-printing.
LANDED_RESPONSES = f"""
SELECT object_key, response_id, count(*) OVER same_key - 1 AS replaced, body
FROM (
    SELECT *, concat('raw/weather_', requested_city, strftime(fetched_at, '_%Y%m%d_%H%M%S.json'))
              AS object_key
    FROM ({shared.DECODED_RESPONSES})
    WHERE http_status NOT BETWEEN 400 AND 599 AND doc IS NOT NULL
)
WINDOW same_key AS (PARTITION BY object_key)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, response_id DESC) = 1
"""

PASSING_RUN_ROWS = f"""
SELECT city, temperature, humidity, sky_condition, observation_time,
       {shared.date_parts("observation_time")}
FROM ({shared.VALIDATED_OBJECTS})
WHERE is_read AND verdict = 'passed'
"""

ROUTED_OBJECTS = f"""
SELECT object_key, run_start, files_read, null_rows, anomalies, verdict,
       regexp_replace(object_key, '^raw/', CASE verdict WHEN 'passed' THEN 'archive/'
           WHEN 'failed' THEN 'quarantine/' ELSE 'raw/' END) AS new_key
FROM ({shared.VALIDATED_OBJECTS})
"""

DAILY_GOLD_WITH_PASSING_RUNS = shared.daily_stats(
    f"(FROM silver_legacy UNION ALL BY NAME {PASSING_RUN_ROWS})"
)

CAUGHT_UP_DAILY_GOLD = f"""
SELECT *, EXISTS (
    FROM ({PASSING_RUN_ROWS}) AS added
    WHERE added.year IS NOT DISTINCT FROM gold.year AND added.month IS NOT DISTINCT FROM gold.month
      AND added.day IS NOT DISTINCT FROM gold.day) AS refreshed
FROM ({DAILY_GOLD_WITH_PASSING_RUNS}) AS gold
"""

QUARANTINE_OUTCOMES = f"""
SELECT object_key, run_start,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN {shared.HAS_NULL} THEN 'null_field'
            WHEN {shared.OUT_OF_RANGE} THEN 'out_of_range' ELSE 'recovered' END AS outcome,
       city, temperature, humidity, sky_condition, observation_time
FROM ({shared.VALIDATED_OBJECTS})
WHERE is_read AND verdict = 'failed'
"""
