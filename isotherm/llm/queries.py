"""Queries that run the corpus operators on a dataset directory with production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import mixing, rules
from isotherm.llm.classifier import QualityModel, train_classifier
from isotherm.llm.exact_dedup import ExactDuplicateIndex
from isotherm.llm.jaccard import link_near_duplicates
from isotherm.llm.packing import pack_by_length
from isotherm.llm.steps import doc_id
from isotherm.llm.substrings import remove_repeated_passages
from isotherm.llm.suffix_tree import train_suffix_tree
from isotherm.llm.surrogates import replace_with_surrogates
from isotherm.operators.lookup import lookup_join
from isotherm.workspace import new_workspace_path

QUALITY_THRESHOLD = 0.3
SECRET_SETTING = "spark.isotherm.llm.surrogate.secret"

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a `labels.quality` classifier on 80% of `docs`, using each document's minimum label."""
    train_labels = labels.filter(F.isnotnull("doc_id") & ~in_fold(0, 5))
    labels_by_id = train_labels.groupBy(doc_id().alias("key")).agg(
        F.min("quality").cast("int").alias("label")
    )
    labelled = lookup_join(
        docs.select(doc_id(), "text"), F.col("doc_id"), labels_by_id, "known"
    )
    return train_classifier(labelled.select("doc_id", "text", "known.label"))


def standard_mix(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights 5, 2 and 1, a 150% word budget and a two-epoch cap."""
    weights = mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    return mixing.plan_mix(sizes, weights, budget=1.5, max_epochs=2)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = read_table(spark, sf_dir)
    score = quality_model(docs, read_table(spark, sf_dir, "labels")).score(spark)
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on six of seven folds."""
    docs = read_table(spark, sf_dir)
    held_out = in_fold(2, 7)
    tree = train_suffix_tree(docs.filter(~held_out))
    return tree.score(docs, docs.metadataColumn("_metadata")["file_path"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    index = ExactDuplicateIndex(
        spark, table_path(sf_dir, "documents"), new_workspace_path(spark, "copies")
    )
    results = index.catch_up().verdicts().withColumnRenamed("digest", "text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates keyed by the secret in `SECRET_SETTING`."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if secret is None:
        log.warning(
            "%s is not set, so these surrogates are fit for a trial only",
            SECRET_SETTING,
        )
    docs = read_table(spark, sf_dir).select("doc_id", "text")
    return replace_with_surrogates(docs, secret or "trial")


def length_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign each one a length bucket and a batch."""
    return pack_by_length(read_table(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and cleaned-text hash."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir), window=20)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and degree at 75% Jaccard similarity of 5-word shingles."""
    return link_near_duplicates(read_table(spark, sf_dir), n=5, percent=75)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes all prose quality rules."""
    docs = read_table(spark, sf_dir)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = rules.apply_cascade(docs, rules.plan_cascade(docs), report=metric_names)
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    sizes = mixing.compute_document_sizes(read_table(spark, sf_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    allocations = standard_mix(sizes).allot(sizes)
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
