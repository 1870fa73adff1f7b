"""An additive model of group effects, such as a city mean plus an hour-of-day offset.

The per-city parameters are too numerous for one machine, so they are fitted with aggregations,
stored as tables and applied with joins. Spark broadcasts a table only if its files are small.
Fitting pre-aggregates to cells, the distinct combinations of all grouping columns. This avoids
skew: a city with a third of all rows has no more cells than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.workspace import materialize_to_parquet


@dataclass(frozen=True)
class EffectsModel:
    """Additive group effects, with each level fitted to the residuals of the previous levels.

    Each of `levels` is a tuple of non-null grouping columns; the empty tuple is the global mean.
    Effects are shrunk towards zero as if each group had `prior_rows` extra rows, so rare groups
    fall back on the coarser levels.
    """

    spark: SparkSession
    path: str
    levels: tuple[tuple[str, ...], ...]
    prior_rows: float = 1.0

    def fit(self, examples: DataFrame, target: Column) -> None:
        """Fit on the examples with a non-null `target`, scanning them only once."""
        cells = (
            examples.filter(target.isNotNull())
            .groupBy(*sorted({key for level in self.levels for key in level}))
            .agg(F.count("*").alias("rows"), F.sum(target).alias("total"))
        )
        if len(self.levels) > 1:
            cells = materialize_to_parquet(cells)
        residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("explained"))
        for depth, level in enumerate(self.levels):
            effect = residual_sum / (F.sum("rows") + (self.prior_rows if level else 0))
            partial_fit = self._sum_effects(cells, "explained", self.levels[:depth])
            materialize_to_parquet(
                partial_fit.groupBy(*level).agg(effect.alias("effect")),
                self._level_path(depth),
            )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sum of each row's effects as `output_col`. Unseen groups contribute zero."""
        return self._sum_effects(df, output_col, self.levels)

    def _sum_effects(
        self, df: DataFrame, output_col: str, levels: Sequence[tuple[str, ...]]
    ) -> DataFrame:
        df = df.withColumn(output_col, F.lit(0.0))
        for depth, level in enumerate(levels):
            schema = df.select(*level, F.lit(0.0).alias("effect")).schema
            effects = self.spark.read.schema(schema).parquet(self._level_path(depth))
            if level:
                df = df.join(effects, list(level), "left")
            else:
                df = df.withColumn("effect", effects.scalar())
            df = df.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("effect")
            ).drop("effect")
        return df

    def _level_path(self, depth: int) -> str:
        return f"{self.path}/level_{depth}"
