"""Input tables for queries.

Each table is the Parquet file or directory NAME.parquet in the dataset directory, unless the
session setting `spark.isotherm.table.NAME` points to the location used by the running jobs. This
lets an audit read the live data lake, or Kafka, without an export.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.files import Location
from isotherm.operators.frames import conform_to_schema
from isotherm.sinks import lake
from isotherm.sinks.landing import ARCHIVE, QUARANTINE, RAW, LandingZone
from isotherm.sources.folders import read_parquet_stream
from isotherm.sources.topic import FolderTopic, Topic, open_topic

TABLE_SETTINGS_PREFIX = "spark.isotherm.table."


@dataclass(frozen=True)
class Dataset:
    """Readers for the tables in `folder`, each with its declared schema."""

    spark: SparkSession
    folder: str

    def cities(self) -> DataFrame:
        """Read the list of cities to poll, one row per city."""
        return self._read("cities", schemas.CITIES)

    def api_responses(self) -> DataFrame:
        """Read the responses from polling the weather API."""
        return self._read("api_responses", schemas.RESPONSES)

    def raw_files(self) -> DataFrame:
        """Read all objects landed by the batch pipeline, including archived or quarantined ones."""
        if root := self._configured("raw_files"):
            zone = LandingZone(self.spark, Location(self.spark, root).require())
            return conform_to_schema(
                zone.objects(RAW, ARCHIVE, QUARANTINE), schemas.RAW_OBJECTS
            )
        return self._read("raw_files", schemas.RAW_OBJECTS)

    def arriving_files(self) -> DataFrame:
        """Read `raw_files` as a stream. For a landing zone, only the raw area is read."""
        root = self._configured("raw_files")
        path = (
            LandingZone(self.spark, root).area(RAW).path
            if root
            else self._path("raw_files")
        )
        return read_parquet_stream(self.spark, path, schemas.RAW_OBJECTS)

    def silver_stream(self) -> DataFrame:
        """Read the unvalidated silver history appended by the streaming pipeline."""
        if path := self._configured("silver_stream"):
            return conform_to_schema(
                lake.read_stream_silver(self.spark, path), schemas.STREAM_SILVER
            )
        return self._read("silver_stream", schemas.STREAM_SILVER)

    def last_ingest_date(self) -> date | None:
        """Return the latest ingestion date in the streaming silver table."""
        return self.silver_stream().agg(F.max("ingested_at").cast("date")).first()[0]

    def silver_legacy(self) -> DataFrame:
        """Read the silver history appended by the batch pipeline."""
        if path := self._configured("silver_legacy"):
            return conform_to_schema(
                lake.read_batch_silver(self.spark, path), schemas.BATCH_SILVER
            )
        return self._read("silver_legacy", schemas.BATCH_SILVER)

    def topic(self) -> Topic:
        """Open the raw topic."""
        if location := self._configured("topic_messages"):
            return open_topic(self.spark, location)
        return FolderTopic(
            self.spark, Location(self.spark, self._path("topic_messages")).require()
        )

    def _configured(self, name: str) -> str | None:
        return self.spark.conf.get(f"{TABLE_SETTINGS_PREFIX}{name}", None)

    def _path(self, name: str) -> str:
        return self._configured(name) or f"{self.folder.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
