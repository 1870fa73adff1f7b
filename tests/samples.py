"""Builders for small test inputs. Rows are valid unless a test overrides the defaults."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas

START_TIME = datetime(2024, 3, 4)

TABLE_SCHEMAS = {
    "cities": schemas.CITIES,
    "api_responses": schemas.RESPONSES,
    "topic_messages": f"{schemas.RECORD_POSITION}, sent_at timestamp_ntz, value binary",
    "raw_files": schemas.RAW_OBJECTS,
    "silver_stream": schemas.STREAM_SILVER,
    "silver_legacy": schemas.BATCH_SILVER,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(minutes: float = 0, days: int = 0) -> datetime:
    return START_TIME + timedelta(days=days, minutes=minutes)


def epoch_seconds(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_document(
    city: str | None = "Arden",
    time: datetime = START_TIME,
    temp: object = 5.0,
    humidity: object = 50,
    sky: str | None = "clear",
    **overrides: object,
) -> str:
    """Build a weather JSON document; `overrides` add or replace top-level fields."""
    payload = {
        "name": city,
        "dt": epoch_seconds(time),
        "main": {"temp": temp, "humidity": humidity},
        "weather": [{"description": sky}],
        "cod": 200,
    }
    return json.dumps(payload | overrides, indent=4)


def make_record(
    offset: int, sent_at: datetime, value: str | bytes | None, partition: int = 0
) -> dict:
    value = value.encode() if isinstance(value, str) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": sent_at,
        "value": value,
    }


def make_response(
    response_id: int,
    body: str | None,
    status: int | None = 200,
    city: str = "Arden",
    fetched_at: datetime = START_TIME,
) -> dict:
    return {
        "response_id": response_id,
        "requested_city": city,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
    }


def make_raw_object(name: str, landed_at: datetime, body: str) -> dict:
    return {"object_key": f"raw/{name}", "landed_at": landed_at, "body": body}


def silver_row(
    city: str | None = "Arden",
    time: datetime | None = START_TIME,
    temp: float | None = 5.0,
    humidity: int | None = 50,
    sky: str | None = "clear",
    ingested_at: datetime | None = None,
) -> dict:
    """Build a row for either silver schema; `ingested_at` defaults to the observation time."""
    ingestion_time = ingested_at or time
    return {
        "city": city,
        "temperature": temp,
        "humidity": humidity,
        "sky_condition": sky,
        "actual_weather_time": time,
        "observation_time": time,
        "ingested_at": ingestion_time,
        **{part: getattr(ingestion_time, part, None) for part in schemas.DATE_COLUMNS},
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = (column.split() for column in schema.split(","))
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    records = [
        dict(zip(arrow_schema.names, row)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def silver(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.STREAM_SILVER, rows)


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> Path:
    """Write every dataset table as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def deliver(topic_dir: Path, records: Iterable[Mapping]) -> None:
    """Write the records to a new Parquet file in the directory that simulates the topic."""
    topic_dir.mkdir(exist_ok=True)
    name = f"{len(list(topic_dir.iterdir())):04}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["topic_messages"], records),
        topic_dir / f".{name}",
    )
    (topic_dir / f".{name}").rename(topic_dir / name)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for several columns, sorted with nulls first."""
    collected_rows = rows.select(*columns).collect()
    collected_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(row) if len(columns) > 1 else row[0] for row in collected_rows]


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the Parquet files visible to a reader of `folder`."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    return {str(path) for path in relative_paths if not path.parts[0].startswith("_")}


def corrupt_data_files(folder: str | Path) -> None:
    """Simulate corruption by overwriting every data file under `folder` so that reads fail."""
    files = list(Path(folder).rglob("*.parquet"))
    assert files
    for path in files:
        path.write_bytes(b"not Parquet")


@contextmanager
def unreadable_rows(folder: str | Path) -> Iterator[None]:
    """Temporarily zero out the row data under `folder`, keeping the footer statistics readable.

    This simulates corruption for the test; the data files are restored after the `with` block.
    """
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
        path.with_name(f".{path.name}.crc").unlink()
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
