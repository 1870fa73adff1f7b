"""Compute the exact median within a radius of each site, without materializing site pairs.

Sites in the same grid cell and group share a *pool* of candidate values, which is ranked once.
*Core* values are within the radius of every site in the cell and are stored as a histogram. *Rim*
values need a distance check per site and are bucketed by rank into *bands* of bounded size, one row
per band. Each site counts its matches per band, then searches only the bands that contain its median
ranks. A cluster whose sites are all within the radius of each other has no rim values and needs no
pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.functions.numbers import floor_div
from isotherm.operators.lookup import lookup_join
from isotherm.operators.proximity import (
    SITES_PER_TASK,
    explode_salts,
    site_salt,
    fine_grid_cell,
    join_nearby_cells,
)
from isotherm.operators.sequences import preceding_rows_window, with_cumulative_counts
from isotherm.workspace import materialize

# Pack core counts into the low 32 bits and rim counts above them, so one running sum ranks both.
_RIM_UNIT = 1 << 32
# Values in a dense cluster span a narrow range, so use small blocks to keep the sort parallel.
_BLOCKS_PER_UNIT = 64
_BAND_KEY = ["pool", "band", "part"]


def with_nearby_median(
    points: DataFrame,
    group_column: str,
    value_column: str,
    km: float,
    band_size: int = SITES_PER_TASK,
) -> DataFrame:
    """Add `neighbours`, the count of other rows in the group within `km`, and `neighbour_median`.

    Every row must have a `site` and a finite value. The median is null if there are no neighbours.
    """
    pool = F.struct(
        F.col(group_column).alias("group"), fine_grid_cell(km).alias("cell")
    )
    pooled_points = materialize(points.withColumn("pool", pool))
    site_values = pooled_points.select(
        "pool", "site", F.col(value_column).alias("value")
    )
    ranked = materialize(rank_pool_values(site_values, km))

    sites = pooled_points.select("pool", "site").distinct()
    salt_counts = sites.groupBy("pool").agg(
        F.ceil(F.count("*") / band_size).alias("parts")
    )
    n_bands = F.ceil(F.col("rim_total") / band_size).alias("bands")
    pool_sizes = materialize(
        salt_counts.join(
            ranked.select("pool", "core_total", n_bands).distinct(), "pool"
        )
    )
    bands = _build_bands(ranked, band_size).join(pool_sizes, "pool")
    bands = bands.select("pool", "band", explode_salts(), "hosts").hint("merge")

    pool_lookup = pool_sizes.withColumnRenamed("pool", "key")
    sites_with_sizes = lookup_join(
        sites, F.col("pool"), pool_lookup, "sizes", spread_by=F.col("site")
    )
    median_ranks = _compute_median_ranks(
        sites_with_sizes.select("pool", "site", "sizes.*"), bands, km
    )
    resolved = _resolve_core_ranks(
        materialize(_resolve_rim_ranks(median_ranks, bands, km)), ranked, band_size
    )
    values_by_rank = F.map_from_entries(
        F.collect_list(F.struct("rank", "value"))
    ).alias("by_rank")
    median_candidates = resolved.groupBy("pool", "site", "total").agg(values_by_rank)

    def value_at_rank_excluding_self(rank: Column) -> Column:
        at_rank, at_next_rank = (
            F.try_element_at("by_rank", position) for position in (rank, rank + 1)
        )
        return F.when(at_rank < F.col(value_column), at_rank).otherwise(at_next_rank)

    total = F.col("total")
    median = (
        value_at_rank_excluding_self(floor_div(total, 2))
        + value_at_rank_excluding_self(floor_div(total + 1, 2))
    ) / 2
    return pooled_points.join(median_candidates, ["pool", "site"]).select(
        *points.columns,
        (total - 1).alias("neighbours"),
        F.when(total > 1, median).alias("neighbour_median"),
    )


def rank_pool_values(points: DataFrame, km: float) -> DataFrame:
    """Rank each pool's values, adding preceding and total counts for both core and rim values.

    A rim row holds a single value and its `site`. A core row holds a value's `count` and a null site.
    """
    boxes = points.groupBy(F.col("pool.cell").alias("cell")).agg(
        geo.bounding_box("site")
    )
    nearby_cells = boxes.withColumn("key", F.explode(geo.neighbouring_cells("cell", 2)))
    nearby_cells = nearby_cells.join(
        boxes.select(F.col("cell").alias("key")), "key", "left_semi"
    )
    candidates = join_nearby_cells(points, F.col("pool.cell"), nearby_cells, km)
    candidates = candidates.withColumn("pool", F.struct("pool.group", "cell"))
    in_core = geo.covers_box("site", km)
    core = candidates.filter(in_core).groupBy("pool", "value").count()
    rim = candidates.filter(~in_core).select(
        "pool", "value", "site", F.lit(_RIM_UNIT).alias("count")
    )
    entries = materialize(rim.unionByName(core, allowMissingColumns=True))
    block = F.floor(F.col("value") * _BLOCKS_PER_UNIT)
    ranked = with_cumulative_counts(entries, ["pool"], block, "value", ties=["site"])
    return ranked.select(
        *entries.columns,
        *(
            (F.col(name) % _RIM_UNIT).alias(f"core_{name}")
            for name in ("below", "total")
        ),
        *(
            floor_div(F.col(name), _RIM_UNIT).alias(f"rim_{name}")
            for name in ("below", "total")
        ),
    )


def _build_bands(ranked: DataFrame, band_size: int) -> DataFrame:
    candidates = F.sort_array(
        F.collect_list(F.struct("rim_below", "core_below", "value", "site"))
    )
    band = floor_div(F.col("rim_below"), band_size).alias("band")
    return (
        ranked.filter(F.isnotnull("site"))
        .groupBy("pool", band)
        .agg(candidates.alias("hosts"))
    )


def _hosts_within_radius(km: float) -> Column:
    candidates = F.coalesce("hosts", F.array())
    return F.filter(
        candidates, lambda candidate: geo.within_km("site", candidate["site"], km)
    )


def _compute_median_ranks(sites: DataFrame, bands: DataFrame, km: float) -> DataFrame:
    """Find the three middle ranks of the `total` values within `km` of each site, and their bands.

    Each band also covers the core values up to the next band. The empty sentinel band -1 covers the
    core values before the first band.
    """
    band_index = F.explode(F.sequence(F.lit(-1), F.col("bands") - 1)).alias("band")
    band_counts = (
        sites.select("pool", "site", "core_total", band_index, site_salt())
        .join(bands, _BAND_KEY, "left")
        .withColumn("inside", F.size(_hosts_within_radius(km)))
        .withColumn("core_below", F.col("hosts")[0]["core_below"])
        .drop("hosts")
    )
    site_window = Window.partitionBy("pool", "site")
    band_window = site_window.orderBy("band")
    middle_rank = floor_div(F.col("total"), 2)
    return (
        band_counts.withColumn(
            "rim_before",
            F.zeroifnull(F.sum("inside").over(preceding_rows_window(band_window))),
        )
        .withColumn("total", F.col("core_total") + F.sum("inside").over(site_window))
        .withColumn("before", F.zeroifnull("core_below") + F.col("rim_before"))
        .withColumn("last", F.coalesce(F.lead("before").over(band_window), "total"))
        .withColumn("rank", F.explode(F.sequence(middle_rank, middle_rank + 2)))
        .filter(F.col("rank").between(F.col("before") + 1, F.col("last")))
        .select(*_BAND_KEY, "site", "total", "rank", "rim_before")
    )


def _resolve_rim_ranks(
    median_ranks: DataFrame, bands: DataFrame, km: float
) -> DataFrame:
    """Resolve each rank to a `rim_value`, or else to a `core_rank` to look up in the histogram."""
    rank = F.col("rank")

    def with_rank(candidate: Column, index: Column) -> Column:
        return candidate.withField(
            "rank", candidate["core_below"] + F.col("rim_before") + index + 1
        )

    up_to_rank = F.filter(
        F.transform(_hosts_within_radius(km), with_rank),
        lambda candidate: candidate["rank"] <= rank,
    )
    last_candidate = F.try_element_at("up_to_rank", F.lit(-1))
    joined = median_ranks.join(bands, _BAND_KEY, "left").withColumn(
        "up_to_rank", up_to_rank
    )
    return joined.select(
        "pool",
        "part",
        "site",
        "total",
        "rank",
        F.when(last_candidate["rank"] == rank, last_candidate["value"]).alias(
            "rim_value"
        ),
        (rank - F.col("rim_before") - F.size("up_to_rank")).alias("core_rank"),
    )


def _resolve_core_ranks(
    median_ranks: DataFrame, ranked: DataFrame, bin_size: int
) -> DataFrame:
    """Add each rank's `value`, range-joining to the core histogram in bins of `bin_size` ranks."""
    first_rank = F.col("core_below") + 1
    last_rank = F.col("core_below") + F.col("count")
    bins = F.sequence(floor_div(first_rank, bin_size), floor_div(last_rank, bin_size))
    core = ranked.filter(F.isnull("site")).select(
        F.col("pool").alias("core_pool"),
        F.explode(bins).alias("stretch"),
        "core_below",
        "count",
        "value",
    )
    contains_rank = (
        (F.col("pool") == F.col("core_pool"))
        & (floor_div(F.col("core_rank"), bin_size) == F.col("stretch"))
        & F.col("core_rank").between(first_rank, last_rank)
    )
    # Sites in a dense cluster all need the same ranks, so deduplicate the lookups per salt.
    lookup_keys = ["pool", "part", "core_rank"]
    core_values = (
        median_ranks.select(*lookup_keys)
        .distinct()
        .join(core, contains_rank)
        .select(*lookup_keys, "value")
    )
    resolved = median_ranks.join(core_values, lookup_keys, "left")
    return resolved.withColumn("value", F.coalesce("rim_value", "value"))
