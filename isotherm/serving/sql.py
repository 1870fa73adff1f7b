"""Dashboard and report queries in DuckDB SQL over the dataset's tables."""

from isotherm.operators import sql as shared

_MIN_MAX_AGGS = "max(max_temp) AS max_temp, min(min_temp) AS min_temp, max(max_humidity) AS max_humidity"
_CITY_RANKS = range(1, 6)

SUMMARY_METRICS = f"""
SELECT count(DISTINCT city) AS total_cities, avg(avg_temp) AS avg_global_temp,
       printf('%.2f °C', avg(avg_temp)) AS avg_global_label,
       sum(measurements_count)::BIGINT AS total_measurements
FROM ({shared.DAILY_GOLD})
HAVING count(*) > 0
"""

TOP_CITIES_TREND = f"""
WITH dated AS (
    SELECT *, {shared.FULL_DATE} AS full_date FROM ({shared.DAILY_GOLD})
    WHERE city IS NOT NULL AND {shared.FULL_DATE} IS NOT NULL
), ranked AS (
    SELECT city, row_number() OVER (ORDER BY sum(measurements_count) DESC, city) AS place
    FROM dated
    GROUP BY city
)
SELECT full_date,
       {", ".join(f"(SELECT city FROM ranked WHERE place = {n}) AS city_{n}" for n in _CITY_RANKS)},
       {", ".join(f"max(avg_temp) FILTER (place = {n}) AS avg_temp_{n}" for n in _CITY_RANKS)}
FROM dated JOIN ranked USING (city)
GROUP BY full_date
"""

# The all-cities trend pivot in long format, with one row per non-null cell.
TREND_CELLS = f"SELECT full_date, city, avg_temp FROM ({shared.VALID_CITY_DAYS})"

LATEST_DAYS_FIRST = f"""
SELECT *, rank() OVER (ORDER BY full_date DESC NULLS LAST) AS position
FROM (SELECT *, {shared.FULL_DATE} AS full_date FROM ({shared.DAILY_GOLD}))
"""

HOURLY_RANKING = f"""
SELECT city, report_hour, avg_temp,
       rank() OVER (ORDER BY report_hour DESC NULLS LAST, avg_temp DESC NULLS LAST) AS position,
       rank() OVER (PARTITION BY report_hour ORDER BY avg_temp DESC NULLS LAST) AS hour_rank
FROM ({shared.HOURLY_GOLD})
"""

DAILY_FROM_HOURLY = f"""
SELECT city, {shared.date_parts("report_date")}, count(*) AS hours,
       sum(total_measurements)::BIGINT AS measurements_count,
       sum(avg_temp * total_measurements)
           / sum(total_measurements) FILTER (avg_temp IS NOT NULL) AS avg_temp,
       {_MIN_MAX_AGGS}
FROM ({shared.HOURLY_GOLD})
GROUP BY city, report_date
"""

LAST_WEEK_BY_CITY = f"""
SELECT city, count(*) AS hours, sum(total_measurements)::BIGINT AS total_measurements,
       avg(avg_temp) AS avg_temp, {_MIN_MAX_AGGS}
FROM ({shared.HOURLY_GOLD})
WHERE report_date BETWEEN {shared.LAST_INGEST_DATE} - 6 AND {shared.LAST_INGEST_DATE}
GROUP BY city
"""

COMBINED_GOLD = f"""
SELECT 'hour' AS grain, report_date AS full_date, * FROM ({shared.HOURLY_GOLD})
UNION ALL BY NAME
SELECT 'day' AS grain, {shared.FULL_DATE} AS full_date, * FROM ({shared.DAILY_GOLD})
"""

CURRENT_CONDITIONS = f"""
SELECT city, actual_weather_time, temperature, humidity, sky_condition AS current_sky,
       {shared.seconds_between("actual_weather_time", "last_ingest")} AS age_seconds
FROM (
    SELECT *, (SELECT max(ingested_at) FROM silver_stream) AS last_ingest
    FROM ({shared.latest_observations("silver_stream")})
)
WHERE city IS NOT NULL AND actual_weather_time <= last_ingest
QUALIFY row_number() OVER (PARTITION BY city ORDER BY actual_weather_time DESC) = 1
"""

HOURLY_GOLD_DASHBOARD = f"""
SELECT city, full_date, avg_temp, max_temp, min_temp, measurements_count,
       rank() OVER (ORDER BY full_date DESC NULLS LAST) AS position,
       count(DISTINCT city) OVER () AS total_cities, avg(avg_temp) OVER () AS avg_global_temp,
       printf('%.2f °C', avg(avg_temp) OVER ()) AS avg_global_label,
       (sum(measurements_count) OVER ())::BIGINT AS total_measurements
FROM (SELECT *, {shared.FULL_DATE} AS full_date FROM ({DAILY_FROM_HOURLY}))
"""
