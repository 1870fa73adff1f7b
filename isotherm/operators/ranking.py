"""Global ranking without sorting the whole table in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.frames import null_safe_join
from isotherm.operators.sequences import preceding_rows_window


def with_position(df: DataFrame, period_column: str) -> DataFrame:
    """Add `position`, the global rank by `period_column` descending, with nulls last.

    The period is a date or an hour, so only a small set of per-period counts goes to one partition.
    """
    return null_safe_join(
        df,
        _period_positions(df.groupBy(period_column).count(), period_column),
        [period_column],
    )


def with_positions(
    df: DataFrame, period_column: str, value_column: str, rank_column: str
) -> DataFrame:
    """Add the global `position` by period and value, and `rank_column` by value within each period.

    Both are descending with nulls last, and ties share a rank. Only the per-value counts are sorted,
    so a period can have any number of rows as long as `value_column` is rounded.
    """
    counts = df.groupBy(period_column, value_column).count()
    higher_values_window = preceding_rows_window(
        Window.partitionBy(period_column).orderBy(F.desc(value_column))
    )
    rank = F.zeroifnull(F.sum("count").over(higher_values_window)) + 1
    ranks = counts.select(period_column, value_column, rank.alias(rank_column))
    positions = null_safe_join(
        ranks, _period_positions(counts, period_column), [period_column]
    )
    positions = positions.withColumn(
        "position", F.col("position") + F.col(rank_column) - 1
    )
    return null_safe_join(df, positions, [period_column, value_column]).select(
        *df.columns, "position", rank_column
    )


def _period_positions(counts: DataFrame, period_column: str) -> DataFrame:
    later_periods_window = preceding_rows_window(Window.orderBy(F.desc(period_column)))
    totals = counts.groupBy(period_column).agg(F.sum("count").alias("count"))
    return totals.select(
        period_column,
        (F.zeroifnull(F.sum("count").over(later_periods_window)) + 1).alias("position"),
    )
