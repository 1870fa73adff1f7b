"""Plausible temperature limits per city, computed by iterative sigma clipping.

The values retained by an iteration always form an interval, so its bounds are enough to track a
city's inliers. Each iteration runs on the counts per distinct temperature instead of the raw rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import is_finite
from isotherm.operators.frames import drop_null_rows
from isotherm.workspace import materialize

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SigmaClipping:
    """Removes values over `sigmas` standard deviations from the mean, at most `max_rounds` times.

    Sensor resolution is limited, so nearly every city's histogram fits in one row, where all
    iterations run without another shuffle. A city with more than `values_per_row` distinct
    temperatures stays distributed and needs one aggregation per iteration.
    """

    sigmas: float = 3.0
    max_rounds: int = 10
    values_per_row: int = 50_000

    def limits(self, silver: DataFrame) -> DataFrame:
        """Return each city's inlier and outlier counts, clipped mean and stddev, and limits."""
        valid_rows = drop_null_rows(silver, "city").filter(is_finite("temperature"))
        histogram = materialize(valid_rows.groupBy("city", "temperature").count())
        cardinalities = histogram.groupBy("city").agg(F.count("*").alias("values"))
        oversized_cities = materialize(
            cardinalities.filter(F.col("values") > self.values_per_row).select("city")
        )
        if oversized_cities.isEmpty():
            clipped = self._clip_in_rows(histogram)
        else:
            clipped = self._clip_in_rows(
                histogram.join(oversized_cities, "city", "left_anti")
            ).union(
                self._clip_by_joins(
                    histogram.join(oversized_cities, "city", "left_semi")
                )
            )
        mean = F.col("state.mean")
        stddev = F.col("state.deviation")
        return clipped.select(
            "city",
            "state.kept",
            "state.removed",
            "state.rounds",
            mean.alias("mean_temp"),
            stddev.alias("stddev_temp"),
            (mean - self.sigmas * stddev).alias("low_limit"),
            (mean + self.sigmas * stddev).alias("high_limit"),
        )

    def _clip_in_rows(self, histogram: DataFrame) -> DataFrame:
        def run_iteration(state: Column, _: Column) -> Column:
            def add_moments(acc: Column, item: Column) -> Column:
                terms = _moment_terms(state, item["temperature"], item["count"])
                updated = F.array(*(acc[i] + term for i, term in enumerate(terms)))
                return F.when(
                    _is_within_bounds(state, item["temperature"]), updated
                ).otherwise(acc)

            zeros = F.lit([0.0] * 3)
            next_state = F.aggregate(
                "items", zeros, add_moments, lambda sums: self._advance(state, sums)
            )
            return F.when(state["settled"], state).otherwise(next_state)

        city_states = histogram.groupBy("city").agg(
            F.collect_list(F.struct("temperature", "count")).alias("items"),
            _initial_state(),
        )
        iterations = F.sequence(F.lit(0), F.lit(self.max_rounds))
        return city_states.select(
            "city", F.aggregate(iterations, "state", run_iteration).alias("state")
        )

    def _clip_by_joins(self, histogram: DataFrame) -> DataFrame:
        state = F.col("state")
        temperature = F.col("temperature")
        sums = F.array(
            *(F.sum(term) for term in _moment_terms(state, temperature, F.col("count")))
        )
        city_states = histogram.groupBy("city").agg(_initial_state())
        for _ in range(self.max_rounds + 1):
            inliers = histogram.join(city_states, "city").filter(
                _is_within_bounds(state, temperature)
            )
            city_moments = inliers.groupBy("city", "state").agg(sums.alias("sums"))
            next_state = self._advance(state, F.col("sums")).alias("state")
            city_states = materialize(city_moments.select("city", next_state))
            if city_states.filter(~state["settled"]).isEmpty():
                break
        return city_states

    def _advance(self, state: Column, sums: Column) -> Column:
        """Compute the next state from `sums`, the totals of `_moment_terms` over the inliers."""
        inlier_count = sums[0].cast("bigint")
        mean_shift = sums[1] / sums[0]
        mean = state["mean"] + mean_shift
        stddev = F.sqrt(
            F.greatest(sums[2] / sums[0] - mean_shift * mean_shift, F.lit(0.0))
        )
        half_width = self.sigmas * stddev + _TOLERANCE
        outlier_count = state["kept"] - inlier_count
        return F.struct(
            inlier_count.alias("kept"),
            (state["removed"] + outlier_count).alias("removed"),
            (state["rounds"] + (outlier_count > 0).cast("int")).alias("rounds"),
            mean.alias("mean"),
            stddev.alias("deviation"),
            F.greatest(state["low"], F.nanvl(mean - half_width, state["low"])).alias(
                "low"
            ),
            F.least(state["high"], mean + half_width).alias("high"),
            ((outlier_count == 0) & state["deviation"].isNotNull()).alias("settled"),
        )


def _initial_state() -> Column:
    """Return an aggregate expression for the initial state, in which every value is an inlier."""
    return F.struct(
        F.sum("count").alias("kept"),
        F.lit(0).cast("bigint").alias("removed"),
        F.lit(0).alias("rounds"),
        (F.sum(F.col("temperature") * F.col("count")) / F.sum("count")).alias("mean"),
        F.lit(None).cast("double").alias("deviation"),
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
        F.lit(False).alias("settled"),
    ).alias("state")


def _is_within_bounds(state: Column, temperature: Column) -> Column:
    return temperature.between(state["low"], state["high"])


def _moment_terms(state: Column, temperature: Column, count: Column) -> list[Column]:
    """Return a value's count, sum and sum-of-squares terms, centred on the previous mean."""
    delta = temperature - state["mean"]
    return [count.cast("double"), count * delta, count * delta * delta]
