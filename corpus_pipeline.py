"""Corpus pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage processes the full output of the previous one, and all but the last preserve the input
schema. Each output is materialized to shared storage before the next stage reads it, so losing an
executor never recomputes an earlier stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.exact_dedup import drop_exact_duplicates
from isotherm.llm.jaccard import drop_near_duplicates
from isotherm.llm.mixing import compute_document_sizes
from isotherm.llm.packing import pack_by_length
from isotherm.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    standard_mix,
)
from isotherm.llm.steps import materialize
from isotherm.workspace import new_workspace_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's `labels`.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or
    dropped together. If there are no labels, all rows are kept.
    """
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(spark) >= QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the largest id per group.

    Null and empty texts are treated as equal, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per connected component.

    Documents are linked at a Jaccard similarity threshold of 75% on five-word shingles. Texts with
    no words never match and are always kept. Null ids sort last.
    """
    return drop_near_duplicates(docs, n=5, percent=75)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix, emitting zero, one or two rows for each.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return standard_mix(compute_document_sizes(docs)).sample(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into batches by sequence length."""
    return pack_by_length(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` and return the batch plan."""
    workspace_path = new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{workspace_path}/{name}")
    return docs
