"""DuckDB SQL equivalents of the weather analytics queries, run against the dataset's tables."""

from isotherm.operators import sql as shared
from isotherm.plans.sql import FULL_OBSERVATIONS

_TEMP_AGGREGATES = "avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp"
_SECONDS_UNTIL_NEXT = shared.seconds_between("actual_weather_time", "next_time")

_CITIES_WITH_COORDINATES = (
    "FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

_NEIGHBOURS = f"""
SELECT a.city, b.city AS other
FROM ({_CITIES_WITH_COORDINATES}) AS a
JOIN ({_CITIES_WITH_COORDINATES}) AS b
  ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5 AND a.city <> b.city
WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 50
"""

FILLED_HOURS = f"""
WITH measured AS (
    SELECT city, report_hour, avg(temperature) AS avg_temp, false AS filled, count(*) AS readings
    FROM ({shared.VALID_READINGS})
    GROUP BY city, report_hour
), gaps AS (
    SELECT *, lead(avg_temp) OVER in_time AS next_temp,
           date_diff('hour', report_hour, lead(report_hour) OVER in_time) AS span
    FROM measured
    WINDOW in_time AS (PARTITION BY city ORDER BY report_hour)
    QUALIFY span BETWEEN 2 AND 7
)
FROM measured
UNION ALL
SELECT city, report_hour + to_hours(step), avg_temp + (next_temp - avg_temp) * step / span, true, 0
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
"""

ROLLING_TEMPERATURE = f"""
SELECT city, report_hour + to_hours(later) AS report_hour, count(*) AS readings,
       count(DISTINCT later) AS hours, {_TEMP_AGGREGATES}
FROM (SELECT *, unnest(range(24)) AS later FROM ({shared.VALID_READINGS}))
GROUP BY 1, 2
HAVING min(later) = 0
"""

TYPICAL_DAY = f"""
SELECT city, hour(local_time)::INTEGER AS local_hour, count(*) AS readings,
       count(DISTINCT local_time::DATE) AS days, {_TEMP_AGGREGATES},
       avg(temperature) - any_value(city_mean) AS departure
FROM (
    SELECT city, temperature, actual_weather_time + to_seconds(utc_offset_seconds) AS local_time,
           avg(temperature) OVER (PARTITION BY city) AS city_mean
    FROM ({shared.VALID_READINGS}) JOIN cities USING (city)
    WHERE utc_offset_seconds IS NOT NULL
)
GROUP BY 1, 2
"""

SKY_DURATIONS = f"""
WITH kept AS (
    FROM silver_stream
    WHERE city IS NOT NULL AND actual_weather_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, actual_weather_time
        ORDER BY ingested_at DESC, sky_condition DESC NULLS LAST) = 1
), skies AS (
    SELECT city, coalesce(nullif(lower(trim(sky_condition, ' ')), ''), 'unknown') AS sky,
           count(*) AS observations,
           sum(least(coalesce({_SECONDS_UNTIL_NEXT}, 0), 3600))::BIGINT AS seconds
    FROM (
        SELECT *, lead(actual_weather_time) OVER (PARTITION BY city ORDER BY actual_weather_time)
                  AS next_time
        FROM kept
    )
    GROUP BY 1, 2
)
SELECT *, seconds / nullif(sum(seconds) OVER (PARTITION BY city), 0) AS share FROM skies
"""

DAILY_ANOMALIES = f"""
SELECT today.city, today.full_date, today.avg_temp,
       today.avg_temp - max(past.avg_temp) FILTER (past.full_date = today.full_date - 1)
           AS day_change,
       count(*) FILTER (past.full_date >= today.full_date - 14) AS baseline_days,
       if(baseline_days >= 7,
          avg(past.avg_temp) FILTER (past.full_date >= today.full_date - 14),
          NULL) AS baseline_temp,
       today.avg_temp - baseline_temp AS anomaly,
       coalesce(today.max_temp > max(past.max_temp), false) AS record_high
FROM ({shared.VALID_CITY_DAYS}) AS today
LEFT JOIN ({shared.VALID_CITY_DAYS}) AS past
  ON past.city = today.city AND past.full_date < today.full_date
GROUP BY today.city, today.full_date, today.avg_temp, today.max_temp
"""

MONTHLY_SUMMARY = f"""
SELECT city, year, month, count(*) AS days, sum(measurements_count)::BIGINT AS measurements_count,
       avg(avg_temp) AS avg_temp, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
       first(full_date ORDER BY daily.max_temp DESC, full_date) AS warmest_date,
       first(full_date ORDER BY daily.min_temp, full_date) AS coldest_date,
       count(*) FILTER (daily.min_temp < 0) AS frost_days
FROM ({shared.VALID_CITY_DAYS}) AS daily
GROUP BY city, year, month
"""

TEMPERATURE_TRENDS = f"""
WITH points AS (
    SELECT *, full_date - min(full_date) OVER (PARTITION BY city) AS elapsed
    FROM ({shared.VALID_CITY_DAYS})
), lines AS (
    SELECT city, count(*) AS days, min(full_date) AS first_date,
           regr_slope(avg_temp, elapsed) AS slope, regr_intercept(avg_temp, elapsed) AS intercept
    FROM points
    GROUP BY city
    HAVING days >= 3
)
SELECT lines.*, sqrt(avg(pow(avg_temp - intercept - slope * elapsed, 2))) AS rmse
FROM lines JOIN points USING (city)
GROUP BY ALL
"""

EXTREME_CITIES = f"""
WITH days AS (SELECT report_date, city, {_TEMP_AGGREGATES} FROM ({shared.VALID_READINGS}) GROUP BY ALL)
SELECT report_date, 'warmest' AS kind,
       row_number() OVER (PARTITION BY report_date ORDER BY max_temp DESC, city)::INTEGER AS place,
       city, max_temp AS temperature
FROM days QUALIFY place <= 10
UNION ALL
SELECT report_date, 'coldest',
       (row_number() OVER (PARTITION BY report_date ORDER BY min_temp, city))::INTEGER AS place,
       city, min_temp
FROM days QUALIFY place <= 10
"""

FROST_SPELLS = f"""
SELECT city, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INTEGER AS days,
       min(temperature) AS min_temp
FROM (
    SELECT *, date - (dense_rank() OVER (PARTITION BY city ORDER BY date))::INTEGER AS spell
    FROM (SELECT *, actual_weather_time::DATE AS date FROM ({shared.COMBINED_SILVER}))
    WHERE city IS NOT NULL AND date IS NOT NULL AND temperature >= -70 AND temperature < 0
)
GROUP BY city, spell
HAVING days >= 3
"""

COUNTRY_WEEKS = f"""
SELECT ['country_week', 'country', 'week', 'total'][grouping(country, week_start) + 1] AS grain,
       country, week_start, count(DISTINCT city) AS cities, count(*) AS readings, {_TEMP_AGGREGATES}
FROM (
    SELECT city, temperature, coalesce(country, 'unknown') AS country,
           date_trunc('week', report_date)::DATE AS week_start
    FROM ({shared.VALID_READINGS}) LEFT JOIN cities USING (city)
)
GROUP BY CUBE (country, week_start)
HAVING count(*) > 0
"""

NEIGHBOUR_CHECK = f"""
WITH means AS (
    SELECT city, report_date, avg(temperature) AS avg_temp
    FROM ({shared.VALID_READINGS}) SEMI JOIN ({_CITIES_WITH_COORDINATES}) USING (city)
    GROUP BY ALL
), around AS (
    SELECT pairs.city, report_date, count(*) AS found, median(avg_temp) AS neighbour_median
    FROM ({_NEIGHBOURS}) AS pairs JOIN means ON means.city = other
    GROUP BY ALL
)
SELECT city, report_date, avg_temp, coalesce(found, 0) AS neighbours, neighbour_median,
       avg_temp - neighbour_median AS deviation, neighbours >= 3 AND abs(deviation) > 5 AS suspect
FROM means LEFT JOIN around USING (city, report_date)
"""

LEVEL_SHIFTS = f"""
WITH days AS (FROM ({NEIGHBOUR_CHECK}) WHERE neighbours >= 3)
SELECT *, level_after - level_before AS shift, abs(shift) > 3 AS shifted
FROM (
    SELECT city, shift_date,
           count(*) FILTER (report_date < shift_date) AS days_before,
           count(*) FILTER (report_date >= shift_date) AS days_after,
           avg(deviation) FILTER (report_date < shift_date) AS level_before,
           avg(deviation) FILTER (report_date >= shift_date) AS level_after
    FROM days JOIN (SELECT city, report_date AS shift_date FROM days) USING (city)
    GROUP BY ALL
)
WHERE days_before >= 3 AND days_after >= 3
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY round(shift * shift * days_before * days_after / (days_before + days_after), 6) DESC,
             shift_date) = 1
"""

FROZEN_REGIONS = f"""
WITH RECURSIVE frozen AS (
    SELECT report_date, city, min(temperature) AS min_temp
    FROM ({shared.VALID_READINGS}) SEMI JOIN ({_CITIES_WITH_COORDINATES}) USING (city)
    WHERE temperature < 0
    GROUP BY ALL
), reached AS (
    SELECT report_date, city, city AS member, min_temp FROM frozen
    UNION
    SELECT reached.report_date, reached.city, other, frozen.min_temp
    FROM reached
    JOIN ({_NEIGHBOURS}) AS pairs ON pairs.city = member
    JOIN frozen ON frozen.city = other AND frozen.report_date = reached.report_date
)
SELECT report_date, city, min(member) AS region_name, count(*) AS region_cities,
       min(min_temp) AS region_min_temp
FROM reached
GROUP BY ALL
"""

PRECIPITATION_AND_WIND = f"""
WITH polls AS (
    SELECT city, actual_weather_time::DATE AS report_date, hour(actual_weather_time) AS hour,
           if(rain_1h >= 0 AND isfinite(rain_1h), rain_1h, 0) AS rain,
           if(snow_1h >= 0 AND isfinite(snow_1h), snow_1h, 0) AS snow,
           if(wind_speed >= 0 AND isfinite(wind_speed), wind_speed, NULL) AS speed,
           if(speed > 0 AND wind_deg BETWEEN 0 AND 360, (wind_deg + 22) // 45 % 8, NULL) AS point,
           count(*) OVER (PARTITION BY city, date_trunc('hour', actual_weather_time)) AS in_hour
    FROM ({FULL_OBSERVATIONS})
), winds AS (
    SELECT city, report_date, point FROM polls WHERE point IS NOT NULL
    GROUP BY city, report_date, point
    QUALIFY row_number() OVER (PARTITION BY city, report_date ORDER BY count(*) DESC, point) = 1
)
SELECT city, report_date, count(*) AS observations, count(DISTINCT hour) AS hours,
       sum(rain / in_hour) AS rain_mm, sum(snow / in_hour) AS snow_mm,
       avg(speed) AS avg_wind_speed, max(speed) AS max_wind_speed,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][min(winds.point) + 1] AS prevailing_wind
FROM polls LEFT JOIN winds USING (city, report_date)
GROUP BY city, report_date
"""

TEMPERATURE_GRID = f"""
WITH means AS (
    SELECT city, report_date, avg(temperature) AS avg_temp FROM ({shared.VALID_READINGS}) GROUP BY ALL
), distances AS (
    SELECT city, grid_lat, grid_lon,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(grid_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_lat))
               * pow(sin(radians(grid_lon - longitude) / 2), 2)))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720)) / 4 AS grid_lon
        FROM ({_CITIES_WITH_COORDINATES}) JOIN (SELECT range / 4 AS grid_lat FROM range(-359, 360))
          ON grid_lat BETWEEN latitude - 0.5 AND latitude + 0.5
    )
)
SELECT report_date, grid_lat, grid_lon, count(*) AS cities, min(km) AS nearest_km,
       sum(avg_temp / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature
FROM means JOIN distances USING (city)
WHERE km <= 50
GROUP BY ALL
"""
