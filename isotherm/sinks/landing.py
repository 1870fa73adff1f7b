"""The batch pipeline's landing zone, with raw, archive and quarantine areas.

One file per observation would produce billions of files, so objects are stored in Parquet, one row
each, partitioned by half-hour run. Runs move between areas by rename, without copying data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import period_start, stamp
from isotherm.operators.frames import union_by_name
from isotherm.schemas import RAW_OBJECTS
from isotherm.sinks.table import Table

RAW = "raw"
ARCHIVE = "archive"
QUARANTINE = "quarantine"
RUN_INTERVAL = "30 minutes"
OBJECT_KEY = ("object_key", "run")

_STORED_OBJECT_SCHEMA = f"{RAW_OBJECTS}, response_id bigint, replaced bigint, run_start timestamp_ntz, run string"
_VERDICT_SCHEMA = (
    "run string, judged_rows bigint, null_rows bigint, anomalies bigint, verdict string"
)


def with_run(objects_df: DataFrame) -> DataFrame:
    """Assign each object to a run, adding its start time (`run_start`) and ID (`run`)."""
    with_start_df = objects_df.withColumn(
        "run_start", period_start("landed_at", RUN_INTERVAL)
    )
    return with_start_df.withColumn("run", stamp("run_start"))


@dataclass(frozen=True)
class LandingZone:
    """The raw, archive, quarantine and validation log tables under `root`."""

    spark: SparkSession
    root: str

    def area(self, name: str) -> Table:
        """Return the `RAW`, `ARCHIVE` or `QUARANTINE` table, partitioned by run."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            _STORED_OBJECT_SCHEMA,
            ("run",),
            ("object_key",),
        )

    @property
    def verdicts(self) -> Table:
        """The audit log of validation results for each run."""
        return Table(self.spark, f"{self.root}/verdicts", _VERDICT_SCHEMA)

    @property
    def originals(self) -> str:
        """The directory that source files are moved to after being ingested into an area."""
        return f"{self.root}/originals"

    def objects(self, *areas: str) -> DataFrame:
        """Read the objects in `areas`, with their original `object_key` and current `new_key`."""
        return union_by_name(
            *(
                self.area(name)
                .read()
                .withColumn(
                    "new_key", F.regexp_replace("object_key", f"^{RAW}/", f"{name}/")
                )
                for name in areas
            )
        )

    def find(self, key: str) -> DataFrame:
        """Look up an object by current `key`, e.g. "archive/weather_Lviv_20240304_120000.json"."""
        area, _, name = key.partition("/")
        return self.objects(area).filter(F.col("object_key") == f"{RAW}/{name}")

    def land(self, objects_df: DataFrame) -> None:
        """Upsert objects into the raw area, skipping any already archived or quarantined."""
        objects_df = new_df = with_run(objects_df)
        for name in (ARCHIVE, QUARANTINE):
            processed_keys_df = (
                self.area(name).read_touched(objects_df).select(*OBJECT_KEY)
            )
            new_df = new_df.join(processed_keys_df, list(OBJECT_KEY), "left_anti")
        self.area(RAW).upsert(new_df, OBJECT_KEY)

    def move_runs(
        self, raw_files: Iterable[str], area_by_run: Mapping[str, str]
    ) -> None:
        """Move `raw_files` to their run's target area, leaving late-arriving files in place."""
        files_by_partition = defaultdict(set)
        for path in raw_files:
            *_, partition, name = path.split("/")
            files_by_partition[partition].add(name)
        for run, area in area_by_run.items():
            partition = f"run={run}"
            source = self.area(RAW).location / partition
            target = self.area(area).location / partition
            if (
                set(source.names()) == files_by_partition[partition]
                and not target.exists()
            ):
                source.move_to(target)
            else:
                for name in files_by_partition[partition]:
                    (source / name).move_to(target / name)
