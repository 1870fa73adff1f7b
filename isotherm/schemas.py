"""Explicit schemas. Schema inference is never used, so a city named "09" stays a string.

All timestamps are `timestamp_ntz` values in UTC.
"""

# Schema of the weather service's JSON document, and the `cod` value that indicates success.
WEATHER_DOCUMENT = (
    "name string, dt bigint, main struct<temp: double, humidity: int>, "
    "weather array<struct<description: string>>, cod int"
)
SUCCESS_CODE = 200

CITIES = (
    "city string, country string, latitude double, longitude double, "
    "utc_offset_seconds int, poll_seconds int"
)
RESPONSES = (
    "response_id bigint, requested_city string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
RAW_OBJECTS = "object_key string, landed_at timestamp_ntz, body string"

RECORD_POSITION = "partition_id bigint, msg_offset bigint"
TOPIC_RECORDS = (
    f"{RECORD_POSITION}, sent_at timestamp_ntz, value binary, response_id bigint"
)

MEASUREMENT = "city string, temperature double, humidity int, sky_condition string"
DATE_PARTS = "year int, month int, day int"
OBSERVATION = f"{MEASUREMENT}, actual_weather_time timestamp_ntz"

# Stream silver, partitioned by ingest date.
STREAM_SILVER = f"{OBSERVATION}, ingested_at timestamp_ntz, {DATE_PARTS}"
# Batch silver, partitioned by observation date. Humidity is a bigint because the oldest files were
# written with an inferred schema.
BATCH_SILVER = (
    "city string, temperature double, humidity bigint, sky_condition string, "
    f"observation_time timestamp_ntz, {DATE_PARTS}"
)

HOURLY_GOLD = (
    "city string, report_date date, report_hour timestamp_ntz, "
    "avg_temp double, max_temp double, min_temp double, max_humidity int, "
    "total_measurements bigint, current_sky string"
)
DAILY_GOLD = (
    f"city string, {DATE_PARTS}, avg_temp double, max_temp double, min_temp double, "
    "avg_humidity double, measurements_count bigint"
)

# Hourly gold and document schemas, widened for data that includes batch silver's bigint humidity.
WIDE_HOURLY_GOLD = HOURLY_GOLD.replace("max_humidity int", "max_humidity bigint")
WIDE_WEATHER_DOCUMENT = WEATHER_DOCUMENT.replace("humidity: int", "humidity: bigint")

DATE_COLUMNS = ("year", "month", "day")
RECORD_KEY = ("partition_id", "msg_offset")
SEND_ORDER = ("sent_at", *RECORD_KEY)
# The timestamp comes first because Spark's sorter compares a fixed-width prefix of the first key.
OBSERVATION_KEY = ("actual_weather_time", "city")
MEASURED_VALUES = ("temperature", "humidity", "sky_condition")
