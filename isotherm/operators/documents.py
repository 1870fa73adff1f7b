"""Convert between JSON weather documents and typed rows. All operators support batch and streaming."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from isotherm.functions.clock import epoch, from_epoch_seconds, seconds_between
from isotherm.functions.numbers import finite_or_null
from isotherm.schemas import SUCCESS_CODE, WEATHER_DOCUMENT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomize the envelope keys so that input documents cannot spoof them.
_ITEMS, _END = (f"k{secrets.token_hex(6)}" for _ in range(2))


def with_parsed_document(
    df: DataFrame, source_column: str, schema: str = WEATHER_DOCUMENT
) -> DataFrame:
    """Parse the string or binary `source_column` into a `document` struct using `schema`.

    The struct is null unless the input is exactly one complete UTF-8 JSON object. A field with a
    type mismatch becomes null (or its raw JSON if declared as a string) without affecting the other
    fields. Malformed input never raises an error.
    """
    # `from_json` alone ignores trailing text and partially parses some truncated documents. Wrap the
    # input in an envelope whose end marker is the second item only after one complete document.
    text = F.col(source_column).cast("string")
    prefix = f'{{"{_ITEMS}":['
    suffix = f',{{"{_END}":true}}],"complete":true}}'
    envelope = F.from_json(
        F.when(F.is_valid_utf8(text), F.concat(F.lit(prefix), text, F.lit(suffix))),
        f"{_ITEMS} array<struct<{schema}, {_END} boolean>>, complete boolean, flawed string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"},
    )
    # Use a generator to block predicate pushdown. With a plain projection, each pushed-down filter
    # would parse the JSON again.
    unwrapped = F.transform(F.array(envelope), lambda parsed: _unwrap(parsed, schema))
    return df.withColumn("document", F.explode(unwrapped))


def _unwrap(envelope: Column, schema: str) -> Column:
    # Within a declared field, the parser tolerates syntax errors just like type mismatches. To tell
    # them apart, reparse the few corrupt records without declaring any document fields.
    items = envelope[_ITEMS]
    corrupt_record = envelope["flawed"]
    reparsed = F.from_json(corrupt_record, "complete boolean", _STRICT_JSON_OPTIONS)
    is_well_formed = corrupt_record.isNull() | reparsed["complete"]
    is_single_object = (
        (F.size(items) == 2) & F.get(items, 0).isNotNull() & F.get(items, 1)[_END]
    )
    struct_type = StructType.fromDDL(schema)
    fields = {name: F.get(items, 0)[name] for name in struct_type.names}
    for field in (
        field for field in struct_type if isinstance(field.dataType, ArrayType)
    ):
        fields[field.name] = F.coalesce(
            fields[field.name], _parse_array_elements(corrupt_record, field)
        )
    document = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.when(envelope["complete"] & is_single_object & is_well_formed, document)


def _parse_array_elements(corrupt_record: Column, field: StructField) -> Column:
    """Parse each array element separately so a type mismatch nulls it instead of the whole array."""
    raw_schema = f"{_ITEMS} array<struct<{field.name}: array<string>>>"
    raw_elements = F.get(
        F.from_json(corrupt_record, raw_schema, _STRICT_JSON_OPTIONS)[_ITEMS], 0
    )[field.name]
    element_type = field.dataType.elementType
    return F.transform(
        raw_elements,
        lambda text: F.from_json(F.when(text.startswith("{"), text), element_type),
    )


def filter_json_objects(df: DataFrame, source_column: str) -> DataFrame:
    """Keep rows where `source_column` is a valid JSON object, regardless of its fields."""
    return (
        with_parsed_document(df, source_column, "cod int")
        .filter(F.isnotnull("document"))
        .drop("document")
    )


def is_accepted() -> Column:
    """Return whether `document` has the success code. Never null."""
    return F.col("document.cod").eqNullSafe(SUCCESS_CODE)


def poll_succeeded() -> Column:
    """Return whether `http_status` is the success code. Never null."""
    return F.col("http_status").eqNullSafe(SUCCESS_CODE)


def observation_time() -> Column:
    """Return the timestamp from `document`, or null if it is missing or out of range."""
    return from_epoch_seconds(F.col("document.dt"))


def city_name() -> Column:
    """Return the city name from `document`, or null if empty (not a valid silver partition value)."""
    return F.nullif(F.col("document.name"), F.lit(""))


def observation_columns(time_column: str = "actual_weather_time") -> dict[str, Column]:
    """Map silver column names to expressions over `document`, for use with `withColumns`."""
    return {
        "city": city_name(),
        "temperature": F.col("document.main.temp"),
        "humidity": F.col("document.main.humidity"),
        "sky_condition": F.get("document.weather", 0)["description"],
        time_column: observation_time(),
    }


def bronze_events(records: DataFrame) -> DataFrame:
    """Parse topic records and flatten their declared fields, without dropping any records."""
    return with_parsed_document(records, "value").select(
        "partition_id",
        "msg_offset",
        "sent_at",
        "document.name",
        "document.dt",
        "document.main.temp",
        "document.main.humidity",
        F.col("document.weather.description").alias("descriptions"),
        "document.cod",
    )


def accepted_events(records: DataFrame) -> DataFrame:
    """Keep topic records with the success code and replace `value` with the silver columns."""
    return (
        with_parsed_document(records, "value")
        .filter(is_accepted())
        .withColumns(observation_columns())
        .drop("value", "document")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the topic records that `accepted_events` drops, with a rejection `reason`."""
    reason = (
        F.when(F.col("value_bytes") == 0, "empty")
        .when(F.isnull("document"), "not_object")
        .when(F.isnull("document.cod"), "no_code")
        .otherwise("bad_code")
    )
    return (
        with_parsed_document(records, "value")
        .filter(~is_accepted())
        .withColumn("value_bytes", value_length())
        .withColumns({"reason": reason, "cod": F.col("document.cod")})
        .drop("document")
    )


def value_length() -> Column:
    """Return the length of `value` in bytes, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("value")).cast("bigint")


def encode_observation(time_column: str) -> Column:
    """Serialize a silver row as a JSON weather document with the success code."""
    return F.to_json(
        F.struct(
            F.col("city").alias("name"),
            seconds_between(epoch(), time_column).alias("dt"),
            F.struct(finite_or_null("temperature").alias("temp"), "humidity").alias(
                "main"
            ),
            F.array(F.struct(F.col("sky_condition").alias("description"))).alias(
                "weather"
            ),
            F.lit(SUCCESS_CODE).alias("cod"),
        )
    )
