"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.words import text_or_empty
from isotherm.operators.sequences import preceding_rows_window
from isotherm.session import applying_defaults
from isotherm.workspace import materialize_to_parquet

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def doc_id() -> Column:
    """Cast `doc_id` from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if `doc_id` is null or not unique."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` or its lambdas reuse it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files.

    If an executor is lost, downstream steps then only need to rerun their own tasks.
    """
    with applying_defaults(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_to_parquet(df, path)


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    group_key: Column,
    slot: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per group, by `slot` and then `order_by`.

    Each task sorts either one slot's rows or one group's slot totals, never an entire group.
    """
    keyed = df.withColumn(
        "cell", F.struct(group_key.alias("group"), slot.alias("slot"))
    )
    preceding_slots = preceding_rows_window(
        Window.partitionBy("cell.group").orderBy("cell.slot")
    )
    offsets = (
        keyed.groupBy("cell")
        .agg(F.sum(value).alias("amount"))
        .select(
            "cell", F.zeroifnull(F.sum("amount").over(preceding_slots)).alias("before")
        )
    )
    slot_prefix_sum = F.sum(value).over(
        preceding_rows_window(Window.partitionBy("cell").orderBy(*order_by))
    )
    joined = keyed.join(offsets.hint("merge"), "cell")
    return joined.withColumn(
        "before", F.col("before") + F.zeroifnull(slot_prefix_sum)
    ).drop("cell")
