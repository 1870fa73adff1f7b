"""Backfills that replay the topic with a wider schema to recover fields that silver drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of
from isotherm.functions.geo import has_valid_coordinates
from isotherm.operators.dedup import deduplicate_by_max
from isotherm.operators.documents import (
    city_name,
    is_accepted,
    observation_time,
    with_parsed_document,
)
from isotherm.operators.frames import drop_null_rows
from isotherm.schemas import OBSERVATION_KEY, SEND_ORDER
from isotherm.sinks.table import Table
from isotherm.sources.topic import Topic

# Schema of the weather document's measurement fields, and the nested path of each output column.
_MEASUREMENT_FIELDS = (
    "dt bigint, main struct<temp: double, pressure: int>, wind struct<speed: double, deg: int>, "
    "rain struct<`1h`: double>, snow struct<`1h`: double>"
)
_MEASUREMENT_PATHS = {
    "temperature": "main.temp",
    "pressure": "main.pressure",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "rain_1h": "rain.1h",
    "snow_1h": "snow.1h",
}
_ALERT_FIELDS = "alerts array<struct<level: int, description: string>>"
_LOCATION_FIELDS = (
    "coord struct<lat: double, lon: double>, sys struct<country: string>, timezone int"
)

_FULL_OBSERVATION_SCHEMA = (
    "city string, actual_weather_time timestamp_ntz, temperature double, pressure int, "
    "wind_speed double, wind_deg int, rain_1h double, snow_1h double, observation_date date"
)


def full_observation_table(spark: SparkSession, path: str) -> Table:
    """Return the table of observations with all measurements, partitioned by observation date."""
    return Table(
        spark, path, _FULL_OBSERVATION_SCHEMA, ("observation_date",), ("city",)
    )


def extract_full_observations(records: DataFrame) -> DataFrame:
    """Return each observation's latest version by send order, with pressure, wind, rain and snow."""
    events = _parse_city_events(records, _MEASUREMENT_FIELDS).withColumns(
        {
            "actual_weather_time": observation_time(),
            **{
                name: F.col(f"document.{path}")
                for name, path in _MEASUREMENT_PATHS.items()
            },
        }
    )
    timestamped_events = drop_null_rows(events, "actual_weather_time")
    latest = deduplicate_by_max(
        timestamped_events, OBSERVATION_KEY, [*SEND_ORDER, *_MEASUREMENT_PATHS]
    )
    return latest.withColumn("observation_date", date_of("actual_weather_time"))


def backfill_full_observations(topic: Topic, table: Table) -> None:
    """Overwrite `table` with the result of `extract_full_observations` on the whole topic."""
    table.replace(extract_full_observations(topic.read()))


def extract_service_alerts(records: DataFrame) -> DataFrame:
    """Return each city's distinct alerts, with first and last send times and a record count."""
    events = _parse_city_events(records, _ALERT_FIELDS)
    alerts = events.select(
        "city", "sent_at", F.inline(F.array_distinct("document.alerts"))
    )
    return (
        drop_null_rows(alerts, "description")
        .groupBy("city", "level", "description")
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("records"),
        )
    )


def enrich_poll_list(cities: DataFrame, records: DataFrame) -> DataFrame:
    """Fill missing poll list fields with the latest non-null values from each city's events.

    Analyses by country, location or local time exclude cities that lack these fields. Existing
    coordinates are replaced only if they are invalid, and always as a pair.
    """
    has_valid_position = has_valid_coordinates(
        "document.coord.lat", "document.coord.lon"
    )
    reported_locations = (
        _parse_city_events(records, _LOCATION_FIELDS)
        .groupBy("city")
        .agg(
            _latest_non_null(F.nullif(F.col("document.sys.country"), F.lit(""))).alias(
                "told_country"
            ),
            _latest_non_null(F.when(has_valid_position, F.col("document.coord"))).alias(
                "told_position"
            ),
            _latest_non_null(F.col("document.timezone")).alias("told_offset"),
        )
    )

    def resolve_coordinate(column: str, field: str) -> Column:
        return F.coalesce(
            F.when(has_valid_coordinates(), F.col(column)),
            f"told_position.{field}",
            column,
        )

    enriched_columns = {
        "country": F.coalesce("country", "told_country"),
        "latitude": resolve_coordinate("latitude", "lat"),
        "longitude": resolve_coordinate("longitude", "lon"),
        "utc_offset_seconds": F.coalesce("utc_offset_seconds", "told_offset"),
    }
    return (
        cities.join(reported_locations, "city", "left")
        .withColumns(enriched_columns)
        .select(*cities.columns)
    )


def _parse_city_events(records: DataFrame, fields: str) -> DataFrame:
    """Parse `fields` into `document` and keep the accepted records with a non-null `city`."""
    parsed = with_parsed_document(records, "value", f"name string, cod int, {fields}")
    return drop_null_rows(
        parsed.filter(is_accepted()).withColumn("city", city_name()), "city"
    )


def _latest_non_null(value: Column) -> Column:
    """Return an aggregate expression for the latest non-null `value` by send order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*SEND_ORDER)))
