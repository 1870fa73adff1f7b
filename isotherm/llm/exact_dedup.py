"""Exact deduplication as a stateful stream over a folder of Parquet files.

State is stored in RocksDB and never expires. For each digest it holds the id of the first document
seen (the original), which never changes, and that document's locator: its file path and row index.
Text is not stored in the state. When a digest recurs, the original is fetched by its locator and
the texts are compared byte by byte, so a hash collision cannot merge different texts.

The state belongs to a streaming aggregation, so each task partially aggregates duplicates before
the shuffle. Even a text that makes up a third of the corpus reaches its state store as a few rows.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.files import Location
from isotherm.llm.steps import doc_id, materialize
from isotherm.llm.words import text_bytes, text_or_empty
from isotherm.operators.frames import empty_frame
from isotherm.operators.lookup import lookup_join
from isotherm.session import applying_defaults
from isotherm.sources.folders import read_parquet_stream
from isotherm.streaming.runtime import LARGE_STATE_CONF, Schedule
from isotherm.workspace import new_workspace_path

_DOCUMENT_SCHEMA = "doc_id long, text string"
_OCCURRENCE_SCHEMA = (
    "doc_id long, locator struct<file: string, row: long>, digest string, "
    "first_id long, colliding_text string"
)
# A loaded state store reserves local disk and memory regardless of its size, so keeping it loaded
# is only worthwhile for a long-running stream.
_UNLOAD_ON_COMMIT_CONF = "spark.sql.streaming.stateStore.unloadOnCommit"
# Approximate number of documents compared against each salted replica of an original's text.
_COMPARISONS_PER_DUPLICATE = 64


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@dataclass(frozen=True)
class ExactDuplicateIndex:
    """Incremental index of duplicates under `source`, ignoring ASCII case, stored in `folder`.

    `source` must be append-only: files may be added at any time but not modified or deleted. The
    state references their rows, and the stream fails if an original is missing.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[bytes], str] = sha256_hex

    def start(
        self, trigger_interval: str | None = None, batch_bytes: int = 1 << 40
    ) -> StreamingQuery:
        """Ingest new files every `trigger_interval`. If None, ingest available files and stop."""
        docs_stream = read_parquet_stream(
            self.spark,
            self.source,
            _DOCUMENT_SCHEMA,
            maxBytesPerTrigger=str(batch_bytes),
        )
        # Order by batch timestamp first so that a later document never replaces the original.
        occurrence = F.struct(
            F.current_timestamp().alias("seen_at"), "doc_id", "locator"
        )
        keyed = _select_with_locator(docs_stream).select(
            self._digest().alias("digest"), "locator.file", occurrence.alias("sighting")
        )
        # The per-file grouping set tells the batch handler which files the micro-batch read.
        state_updates = keyed.groupingSets(
            [["digest"], ["file"]], "digest", "file"
        ).agg(F.min("sighting").alias("original"), F.count("*").alias("copies"))
        stream_config = Schedule(f"{self.folder}/state", trigger_interval)
        with applying_defaults(
            self.spark,
            {**LARGE_STATE_CONF, _UNLOAD_ON_COMMIT_CONF: str(trigger_interval is None)},
        ):
            return stream_config.for_each_batch(
                state_updates, self._take_batch, "update", cache=False
            )

    def catch_up(self) -> ExactDuplicateIndex:
        """Ingest the files added since the last run."""
        self.start().awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return a row per ingested document, marking the largest `doc_id` for each text as kept.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `first_id` (the id in
        the state for that digest) and `locator`. Null texts equal empty ones, and long texts are
        compared in full. Null ids sort lowest. Ties between repeated rows or equal ids go to the
        last row in file order, so every group has exactly one kept row. Other columns are never
        read, and empty input returns no rows.
        """
        occurrences = self._sightings()
        group_key = F.struct("digest", "colliding_text")
        groups = occurrences.groupBy(group_key.alias("key")).agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("size"),
        )
        duplicate_groups = materialize(groups.filter(F.col("size") > 1))
        canonical = F.coalesce("group.keeper", F.struct("doc_id", "locator"))
        return lookup_join(
            occurrences,
            group_key,
            duplicate_groups,
            "group",
            spread_by=F.col("locator"),
        ).select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("group.size", F.lit(1)).alias("group_size"),
            (canonical["locator"] == F.col("locator")).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def _take_batch(self, state_updates: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, materializing it first so the state store is accessed once."""
        with Location(self.spark, f"{self.folder}/changes").scratch() as staging_dir:
            self._record(materialize(state_updates, staging_dir.path), batch_id)

    def _record(self, state_updates: DataFrame, batch_id: int) -> None:
        """Write an occurrence row per document. A replayed batch overwrites its own output."""
        by_digest = state_updates.filter(F.isnotnull("digest"))
        unique_docs = by_digest.filter(F.col("copies") == 1).select(
            "original.doc_id",
            "original.locator",
            "digest",
            F.col("original.doc_id").alias("first_id"),
            F.lit(None).cast("string").alias("colliding_text"),
        )
        batch_docs = self._read_files(
            state_updates.filter(F.isnull("digest")).select("file")
        )
        verified_docs = self._check_hits(
            batch_docs, by_digest.filter(F.col("copies") > 1)
        )
        materialize(
            unique_docs.unionByName(verified_docs),
            f"{self.folder}/sightings/{batch_id}",
        )

    def _check_hits(self, batch_docs: DataFrame, hits: DataFrame) -> DataFrame:
        """Detect collisions by comparing documents whose digest is in `hits` with the original."""
        n_salts = F.ceil(F.col("copies") / _COMPARISONS_PER_DUPLICATE)
        n_partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hits = hits.withColumn("salts", F.least(n_salts, F.lit(n_partitions)))

        by_digest = hits.select(F.col("digest").alias("key"), "salts")
        hashed_docs = batch_docs.withColumn("digest", self._digest())
        candidates = (
            lookup_join(
                hashed_docs,
                F.col("digest"),
                by_digest,
                "hit",
                spread_by=F.col("locator"),
            )
            .filter(F.isnotnull("hit"))
            .withColumn("salt", F.pmod(F.xxhash64("locator"), F.col("hit.salts")))
        )
        text = F.col("text")
        original = F.col("original_text")
        colliding_text = (
            F.when(
                original.isNull(),
                F.raise_error("the file of an original has left the source"),
            )
            .when(
                (text != original) & (_ascii_lower(text) != _ascii_lower(original)),
                _ascii_lower(text),
            )
            .alias("colliding_text")
        )
        joined = candidates.join(
            self._originals(hits).hint("merge"), ["digest", "salt"], "left"
        )
        return joined.select("doc_id", "locator", "digest", "first_id", colliding_text)

    def _originals(self, hits: DataFrame) -> DataFrame:
        """Fetch each hit's original text by its locator and replicate it once per salt."""
        by_locator = hits.select(
            F.col("original.locator").alias("key"), "digest", "salts"
        )
        source_docs = self._read_files(hits.select("original.locator.file"))
        originals = lookup_join(
            source_docs, F.col("locator"), by_locator, "hit"
        ).filter(F.isnotnull("hit"))
        return originals.select(
            "hit.digest",
            F.explode(F.sequence(F.lit(0), F.col("hit.salts") - 1)).alias("salt"),
            F.col("doc_id").alias("first_id"),
            F.col("text").alias("original_text"),
        )

    def _read_files(self, files: DataFrame) -> DataFrame:
        """Read the documents from the paths listed in `files`, without opening any other file."""
        paths = [row.file for row in files.distinct().collect()]
        reader = files.sparkSession.read.schema(_DOCUMENT_SCHEMA)
        source_docs = reader.parquet(self.source, recursiveFileLookup=True)
        return _select_with_locator(
            source_docs.filter(F.col("_metadata.file_path").isin(paths))
        )

    def _sightings(self) -> DataFrame:
        path = f"{self.folder}/sightings"
        if not Location(self.spark, path).exists():
            return empty_frame(self.spark, _OCCURRENCE_SCHEMA)
        return self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )

    def _digest(self) -> Column:
        digest = self.digest

        @F.arrow_udf("string")
        def hash_lowercased(texts: pa.Array) -> pa.Array:
            return pa.array(
                [digest(text.as_py().lower()) for text in texts], pa.string()
            )

        return hash_lowercased(text_bytes())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` kept by `ExactDuplicateIndex.verdicts`, with columns unchanged.

    Locators reference rows in files, so the input is first written to the shared workspace.
    """
    spark = docs.sparkSession
    folder = new_workspace_path(spark, "copies")
    # Rename the caller's other columns by position to avoid collisions with internal columns.
    column_names = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    renamed = docs.select(docs["*"], doc_id()).toDF(*column_names, "doc_id")
    staged = materialize(renamed, f"{folder}/documents").select(
        *column_names, _locator()
    )
    dedup_results = (
        ExactDuplicateIndex(spark, f"{folder}/documents", folder).catch_up().verdicts()
    )
    duplicates = materialize(
        dedup_results.filter(~F.col("kept")).select(F.col("locator").alias("key"))
    )
    deduplicated = lookup_join(staged, F.col("locator"), duplicates, "dropped").filter(
        F.isnull("dropped")
    )
    return deduplicated.select(*column_names).toDF(*docs.columns)


def _locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _select_with_locator(source_docs: DataFrame) -> DataFrame:
    return source_docs.select("doc_id", text_or_empty().alias("text"), _locator())


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
