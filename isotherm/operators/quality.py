"""Data quality rules and all-or-nothing batch validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.frames import any_of

EMPTY = "empty"
PASSED = "passed"
FAILED = "failed"


@dataclass(frozen=True)
class QualityRules:
    """Required non-null columns and the valid temperature range (inclusive, in degrees Celsius)."""

    required: tuple[str, ...] = ("city", "temperature", "humidity", "sky_condition")
    lowest: float = -70.0
    highest: float = 70.0

    def has_null(self) -> Column:
        """Return whether any required column is null."""
        return any_of(F.isnull(name) for name in self.required)

    def null_columns(self) -> Column:
        """Return the comma-separated names of the required columns that are null."""
        return F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in self.required)
        )

    def in_range(self) -> Column:
        """Return whether the temperature is in the valid range, or null if it is null."""
        return F.col("temperature").between(self.lowest, self.highest)

    def out_of_range(self) -> Column:
        """Flag out-of-range or NaN temperatures. Nulls return false, as `has_null` covers them."""
        return F.coalesce(~self.in_range(), F.lit(False))

    def broken(self) -> Column:
        """Return whether a row fails the null check or the range check. Never null."""
        return self.has_null() | self.out_of_range()

    def violation_counts(self, row_filter: Column | bool = True) -> list[Column]:
        """Return the `null_rows` and `anomalies` count aggregates for rows matching `row_filter`."""
        return [
            F.count_if(self.has_null() & row_filter).alias("null_rows"),
            F.count_if(self.out_of_range() & row_filter).alias("anomalies"),
        ]


DEFAULT_RULES = QualityRules()


def validate_batches(
    df: DataFrame,
    batch_column: str,
    rules: QualityRules = DEFAULT_RULES,
    row_filter: Column | bool = True,
) -> DataFrame:
    """Return one row per `batch_column` value, with its validation counts and `verdict`.

    Only rows matching `row_filter` are validated, and a batch with no such rows is marked empty.
    A single invalid row fails its whole batch. All batches are validated in one pass.
    """
    verdict = (
        F.when(F.col("judged_rows") == 0, EMPTY)
        .when(F.col("null_rows") + F.col("anomalies") > 0, FAILED)
        .otherwise(PASSED)
    )
    return (
        df.groupBy(batch_column)
        .agg(
            F.count_if(F.lit(row_filter)).alias("judged_rows"),
            *rules.violation_counts(row_filter),
        )
        .withColumn("verdict", verdict)
    )
