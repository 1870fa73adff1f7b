"""Ordered per-key window operations that stay parallel under data skew.

A window partitioned only by key sorts all of that key's rows in one task. These operators split the
sort range into blocks, process each block independently, and share only summaries between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from isotherm.functions.numbers import floor_div


def preceding_rows_window(window: WindowSpec) -> WindowSpec:
    """Restrict the frame of `window` to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name`: the maximum `value` over the key's preceding rows, or null if there are none.

    `block` must be non-decreasing in `order`. If `value` is a struct that starts with the `order`
    columns, the result is the previous row.
    """
    scanned = _prefix_scan(df, keys, block, order, value, F.max)
    return scanned.select(*df.columns, F.greatest("_carried", "_inside").alias(name))


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    block: Column,
    value: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `below`, the exclusive running sum of `count` per key in `value` order, and the key's `total`.

    `block` must be non-decreasing in `value`. The `ties` columns break ties between equal values.
    """
    scanned = _prefix_scan(
        histogram, keys, block, [value, *ties], F.col("count"), F.sum
    )
    preceding_count = F.zeroifnull("_carried") + F.zeroifnull("_inside")
    return scanned.select(
        *histogram.columns,
        preceding_count.alias("below"),
        F.col("_whole").alias("total"),
    )


def nth_smallest(value: str, position: Column) -> Column:
    """Aggregate the output of `with_cumulative_counts` to the value at the 1-based `position`."""
    return F.min(F.when(F.col("below") + F.col("count") >= position, F.col(value)))


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate `value` over the block's preceding rows, the preceding blocks, and the whole key."""
    # A single struct key makes the join null-safe and lets the join and the window share a shuffle.
    rows = df.withColumns(
        {"_block": F.struct(*keys, block.alias("_number")), "_value": value}
    )
    key_window = Window.partitionBy(*(F.col("_block")[key] for key in keys))
    block_aggs = (
        rows.groupBy("_block")
        .agg(agg_func("_value").alias("_value"))
        .select(
            "_block",
            agg_func("_value")
            .over(preceding_rows_window(key_window.orderBy("_block._number")))
            .alias("_carried"),
            agg_func("_value").over(key_window).alias("_whole"),
        )
    )
    block_window = preceding_rows_window(Window.partitionBy("_block").orderBy(*order))
    return rows.join(block_aggs, "_block").withColumn(
        "_inside", agg_func("_value").over(block_window)
    )


def with_neighbours(
    df: DataFrame,
    key: str,
    time_column: str,
    max_gap_seconds: int,
    columns: Sequence[str] = (),
    block_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Apply `with_adjacent` ordered by `time_column`. Output distances are in microseconds."""
    max_gap = max_gap_seconds * MICROS_PER_SECOND
    block_length = block_seconds * MICROS_PER_SECOND
    return with_adjacent(
        df, key, epoch_micros(time_column), max_gap, block_length, columns
    )


def with_adjacent(
    df: DataFrame,
    key: str,
    position: Column,
    max_gap: int,
    block_length: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `next`: the key's adjacent rows by `position`, if within `max_gap`.

    Each is a struct of `columns` and `distance`, or null. Positions must be integers that are unique
    per key. Rows near a block boundary are replicated to adjacent blocks, so one shuffle is enough.
    """
    row_position = F.col("_at")
    blocks = F.sequence(
        floor_div(row_position - max_gap, block_length),
        floor_div(row_position + max_gap, block_length),
    )
    block_window = Window.partitionBy(key, "_block").orderBy(row_position)
    row = F.struct(row_position, *columns)

    def get_adjacent_row(direction: str) -> Column:
        distance = F.abs(F.col(direction)["_at"] - row_position)
        fields = (F.col(direction)[name].alias(name) for name in columns)
        return F.when(
            distance <= max_gap, F.struct(*fields, distance.alias("distance"))
        ).alias(direction)

    return (
        df.withColumn("_at", position)
        .withColumn("_block", F.explode(blocks))
        .withColumns(
            {
                "previous": F.lag(row).over(block_window),
                "next": F.lead(row).over(block_window),
            }
        )
        .filter(F.col("_block") == floor_div(row_position, block_length))
        .select(*df.columns, get_adjacent_row("previous"), get_adjacent_row("next"))
    )
