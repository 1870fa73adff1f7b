"""DuckDB SQL for the rows each model scores, excluding the prediction columns."""

from isotherm.operators import sql as shared

_HOLDOUT_START = "TIMESTAMP '2024-02-26'"

TEMPERATURE_EXAMPLES = f"""
WITH hours AS (
    SELECT city, report_hour, avg(temperature) AS mean FROM ({shared.VALID_READINGS}) GROUP BY ALL
)
SELECT origin.city, target.report_hour AS target_hour, origin.mean AS origin_temp,
       target.mean AS actual_temp
FROM hours AS origin
JOIN hours AS target
  ON target.city = origin.city AND target.report_hour = origin.report_hour + INTERVAL 3 HOUR
WHERE origin.report_hour >= {_HOLDOUT_START}
"""

PRECIPITATION_EXAMPLES = f"""
WITH hours AS (
    SELECT city, date_trunc('hour', actual_weather_time) AS report_hour,
           bool_or(regexp_matches(lower(sky_condition), 'rain|snow')) AS wet
    FROM silver_stream
    WHERE sky_condition IS NOT NULL
    GROUP BY ALL
)
SELECT origin.city, target.report_hour AS target_hour, origin.wet AS was_wet, target.wet
FROM hours AS origin
JOIN hours AS target
  ON target.city = origin.city AND target.report_hour = origin.report_hour + INTERVAL 1 HOUR
WHERE origin.report_hour >= {_HOLDOUT_START}
"""

_PLAUSIBLE_ROWS = """(
    FROM silver_stream
    WHERE city IS NOT NULL AND temperature BETWEEN -70 AND 70 AND actual_weather_time <= ingested_at
)"""

OUTLOOK_ORIGINS = f"""
SELECT city, origin_hour, origin_temp, origin_hour + INTERVAL 3 HOUR AS target_hour
FROM (
    SELECT city, date_trunc('hour', actual_weather_time) AS origin_hour,
           avg(temperature) AS origin_temp
    FROM ({shared.latest_observations(_PLAUSIBLE_ROWS)})
    GROUP BY ALL
)
WHERE target_hour >= (SELECT date_trunc('hour', max(ingested_at)) FROM silver_stream)
QUALIFY origin_hour = max(origin_hour) OVER (PARTITION BY city)
"""

# `baseline` is the naive estimate that the model is evaluated against.
HUMIDITY_EXAMPLES = f"""
SELECT city, actual_weather_time, humidity,
       coalesce(avg(humidity) FILTER (NOT held_out) OVER (PARTITION BY city),
                avg(humidity) FILTER (NOT held_out) OVER ()) AS baseline
FROM (
    SELECT city, actual_weather_time, if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
           actual_weather_time >= {_HOLDOUT_START} AS held_out
    FROM ({shared.VALID_READINGS})
)
QUALIFY held_out OR humidity IS NULL
"""

SCORED_READINGS = f"""
SELECT city, actual_weather_time, temperature, humidity, sky_condition FROM ({shared.VALID_READINGS})
"""

CLIMATE_FEATURES = """
SELECT city, avg(temperature) AS avg_temp, stddev_pop(temperature) AS stddev_temp,
       avg(humidity) AS avg_humidity
FROM silver_legacy
WHERE city IS NOT NULL AND temperature BETWEEN -70 AND 70
GROUP BY city
HAVING count(*) >= 20
"""
