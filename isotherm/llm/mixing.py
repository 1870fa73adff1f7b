"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

The budget is allocated to sources in proportion to their weights. A source that would exceed the
maximum number of epochs is capped, and its excess is redistributed. Each source then repeats all
its documents for a whole number of epochs, plus a seeded sample for the fractional epoch. The plan
has one row per source, so it can be applied without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.steps import doc_id, materialize, with_prefix_sum
from isotherm.llm.words import word_count
from isotherm.operators.frames import null_safe_join
from isotherm.operators.lookup import lookup_join, temp_column_name

# Number of leading bits of the sampling hash that determine its sort bucket.
_SLOT_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many copies of each document go into the mix.

    `sources` has the columns `source`, `source_size`, `weight`, `target`, `whole_epochs` and
    `last_draw`. Documents with a sampling hash of at most `last_draw` get one extra copy.
    """

    sources: DataFrame
    seed: int

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add `source_size`, `target` and `copies`, replacing any columns with those names."""
        allocation_col = temp_column_name()
        allocation = F.col(allocation_col)
        new_columns = {
            column: allocation[column] for column in ("source_size", "target")
        }
        joined = self._with_share(docs, allocation_col)
        return joined.withColumns(
            {**new_columns, "copies": self._copies(allocation)}
        ).drop(allocation_col)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, unchanged, repeated as many times as the plan specifies."""
        allocation_col = temp_column_name()
        copy_col = temp_column_name()
        repeats = F.array_repeat(
            F.lit(0), self._copies(F.col(allocation_col)).cast("int")
        )
        return (
            self._with_share(docs, allocation_col)
            .withColumn(copy_col, F.explode(repeats))
            .drop(allocation_col, copy_col)
        )

    def _with_share(self, docs: DataFrame, allocation_col: str) -> DataFrame:
        allocations = self.sources.withColumnRenamed("source", "key")
        return lookup_join(
            docs, _source_column(), allocations, allocation_col, spread_by=doc_id()
        )

    def _copies(self, allocation: Column) -> Column:
        extra_copy = (_sampling_hash(self.seed) <= allocation["last_draw"]).cast("long")
        return F.zeroifnull(allocation["whole_epochs"]) + F.zeroifnull(extra_copy)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words, so words are counted once."""
    return materialize(
        docs.select(
            doc_id(), _source_column().alias("source"), word_count().alias("size")
        )
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a `weight` per `source` by cycling `pattern`, in code point order with null last."""
    order = F.asc_nulls_last("source")
    sources = (
        docs.select(_source_column().alias("source"))
        .distinct()
        .repartitionByRange(order)
    )
    partitioned = materialize(sources.withColumn("range", F.spark_partition_id()))
    ranked = with_prefix_sum(partitioned, F.lit(1), F.lit(0), F.col("range"), [order])
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[F.col("before") % len(pattern)].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total size in `sizes` (see `compute_document_sizes`).

    Documents are never split, so a source misses its target by at most half a document. If the
    budget exceeds the combined caps, every weighted source is set to its cap. The plan is
    deterministic for the same rows and seed.

    Null is treated as a regular source. Sources with no words or no positive weight get no
    allocation, and if a source has several weights the maximum is used. Empty documents add no size
    and are repeated like others from their source. Duplicate rows each count, and rows with the
    same source and id, including a null id, are sampled together as a single document.
    Other columns are ignored, and empty input produces an empty mix.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    source_sizes = sizes.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = null_safe_join(source_sizes, max_weights, ["source"], "left")
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_target_per_weight(sources, cap, budget)
    )
    whole_epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    targets = sources.withColumns({"target": target, "whole_epochs": whole_epochs})
    allocations = null_safe_join(
        targets, _find_sampling_cutoffs(sizes, targets, seed), ["source"], "left"
    )
    return MixPlan(materialize(allocations), seed)


def _solve_target_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the target size per unit of weight, increasing it until no more sources are capped."""
    target_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * target_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return target_per_weight
        target_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _find_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling hash at which each source's cumulative size fills its fractional epoch."""
    sizes_by_hash = sizes.groupBy("source", _sampling_hash(seed).alias("draw")).agg(
        F.sum("size").alias("size")
    )
    bucket = F.shiftright("draw", 64 - _SLOT_BITS)
    cumulative_sizes = with_prefix_sum(
        sizes_by_hash, F.col("size"), F.col("source"), bucket, ["draw"]
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    remainders = targets.select(F.col("source").alias("key"), remainder.alias("size"))
    return (
        lookup_join(
            cumulative_sizes,
            F.col("source"),
            remainders,
            "fraction",
            spread_by=F.col("draw"),
        )
        .filter(F.col("before") + F.col("size") / 2 < F.col("fraction.size"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id())
