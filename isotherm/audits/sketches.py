"""Approximate profiles of silver from mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.audits.silver import ingest_date
from isotherm.functions.numbers import is_finite
from isotherm.operators.frames import drop_null_rows, union_by_name
from isotherm.schemas import OBSERVATION_KEY
from isotherm.sinks.table import Table

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_HLL_BITS = 14
_SUMMARY_SCHEMA = (
    "ingest_date date, day_rows bigint, cities binary, observations binary"
)
_SKETCH_COLUMNS = ("cities", "observations")


def estimate_temperature_percentiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per city and overall (null city), within `rank_error` of the true rank."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx("temperature", fractions, math.ceil(1 / rank_error))
    aggregations = (
        F.count("*").alias("readings"),
        *(estimates[i].alias(f"p{pct:02}") for i, pct in enumerate(percentiles)),
    )
    valid_rows = drop_null_rows(silver, "city").filter(is_finite("temperature"))
    # A rollup would sort every row twice, whereas a separate global aggregation needs no sort.
    overall = valid_rows.agg(*aggregations).filter(F.col("readings") > 0)
    return union_by_name(valid_rows.groupBy("city").agg(*aggregations), overall)


def find_heavy_hitter_cities(
    silver: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the cities whose share of an ingest date's rows is at least `min_share`.

    Each task shuffles one frequent-items sketch per date instead of a count per city. Shares are
    accurate to within `max_error`, so cities less than that below `min_share` may also appear.
    """
    # With m items tracked, a count is off by at most 3.5 / m of the rows: under half of `max_error`.
    max_items_tracked = math.ceil(8 / max_error)
    threshold = min_share - max_error / 2
    k = math.ceil(1 / (min_share - max_error))
    top_k = F.call_function(
        "approx_top_k", F.col("city"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        drop_null_rows(silver, "city")
        .groupBy(ingest_date())
        .agg(top_k.alias("top"), F.count("*").alias("day_rows"))
        .select(
            "ingest_date", F.inline("top").alias("city", "estimated_rows"), "day_rows"
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("day_rows"))
    )


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the summary table, which holds one row of sketches per ingest date."""
    return Table(spark, path, _SUMMARY_SCHEMA, ("ingest_date",))


def store_daily_summaries(silver: DataFrame, summaries: Table) -> None:
    """Write HyperLogLog sketches, overwriting only the ingest date partitions found in `silver`."""
    # Hash first, because a sketch takes a single column and ignores empty strings.
    summaries.replace_partitions(
        drop_null_rows(silver, *OBSERVATION_KEY)
        .groupBy(ingest_date())
        .agg(
            F.count("*").alias("day_rows"),
            F.hll_sketch_agg(F.xxhash64("city"), _HLL_BITS).alias("cities"),
            F.hll_sketch_agg(F.xxhash64(*OBSERVATION_KEY), _HLL_BITS).alias(
                "observations"
            ),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct cities and observations per date and trailing week from the sketches."""
    is_last_day = F.col("ingest_date") == F.col("week_end")
    week_end_dates = F.sequence("ingest_date", F.date_add("ingest_date", 6))
    counts = (
        summaries.withColumn("week_end", F.explode(week_end_dates))
        .groupBy("week_end")
        .agg(
            F.max(F.when(is_last_day, F.col("day_rows"))).alias("day_rows"),
            *(
                F.hll_sketch_estimate(F.max(F.when(is_last_day, F.col(name)))).alias(
                    f"day_{name}"
                )
                for name in _SKETCH_COLUMNS
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
                for name in _SKETCH_COLUMNS
            ),
        )
    )
    return drop_null_rows(counts, "day_rows").withColumnRenamed(
        "week_end", "ingest_date"
    )
