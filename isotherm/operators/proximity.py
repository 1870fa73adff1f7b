"""Spatial distance joins that avoid all-pairs comparisons in dense areas.

Sites are unit vectors indexed by a 3D grid. Each site is first tested against the bounding box of
the sites in each nearby cell. Dense cells are salted into buckets of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.operators.lookup import lookup_join
from isotherm.workspace import materialize

SITES_PER_TASK = 1024


def fine_grid_cell(km: float) -> Column:
    """Return the grid cell of `site`, sized so that any two sites in a cell are within `km`."""
    return geo.grid_cell("site", geo.chord_length(km) / math.sqrt(3))


def site_salt() -> Column:
    """Return the salt column `part`: the hash of `site` modulo its cell's salt count, `parts`."""
    return F.pmod(F.xxhash64("site"), "parts").alias("part")


def explode_salts() -> Column:
    """Generate one row per salt value `part`, from 0 to `parts` - 1."""
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")


def join_nearby_cells(
    sites: DataFrame, join_key: Column, cells: DataFrame, km: float
) -> DataFrame:
    """Join each site to the few `cells` whose `key` is `join_key`, if their `box` is within `km`."""
    cell_struct = F.struct(*(name for name in cells.columns if name != "key"))
    cells_by_key = materialize(
        cells.groupBy("key").agg(F.collect_list(cell_struct).alias("cubes"))
    )
    joined = lookup_join(
        sites, join_key, cells_by_key, "around", spread_by=F.col("site")
    )
    return joined.select(*sites.columns, F.inline("around.cubes")).filter(
        geo.intersects_box("site", km)
    )


def find_linked_cells(
    sites: DataFrame, group_column: str, km: float, part_size: int = SITES_PER_TASK
) -> DataFrame:
    """Find pairs of cells linked by two sites in the same group within `km` of each other.

    `sites` must have a `cell` column from `fine_grid_cell`. The output columns `a` and `b` are
    (group, cell) structs. Most pairs are confirmed using one representative site from `b`; only the
    remaining pairs need a salted site-to-site join.
    """
    distinct_sites = materialize(
        sites.select(F.struct(group_column, "cell").alias("a"), "site").distinct()
    )
    cells = materialize(
        distinct_sites.groupBy(F.col("a").alias("b")).agg(
            geo.bounding_box("site"),
            F.min("site").alias("one_site"),
            F.ceil(F.count("*") / part_size).alias("parts"),
        )
    )
    candidate_pairs = (
        cells.withColumn("cell", F.explode(geo.neighbouring_cells("b.cell", 2)))
        .filter(F.col("cell") < F.col("b.cell"))
        .select(
            F.struct(F.col("b")[group_column].alias(group_column), "cell").alias("key"),
            *cells.columns,
        )
        .join(cells.select(F.col("b").alias("key")), "key", "left_semi")
    )
    fast_path_matches = join_nearby_cells(
        distinct_sites, F.col("a"), candidate_pairs, km
    ).filter(geo.within_km("site", "one_site", km))
    confirmed_pairs = materialize(fast_path_matches.select("a", "b").distinct())
    remaining_pairs = candidate_pairs.join(
        confirmed_pairs.withColumnRenamed("a", "key"), ["key", "b"], "left_anti"
    )

    salt_counts = cells.select(F.col("b").alias("key"), "parts")
    salted_sites = lookup_join(
        distinct_sites, F.col("a"), salt_counts, "cube", spread_by=F.col("site")
    )
    salted_sites = salted_sites.withColumn("parts", F.col("cube.parts")).select(
        "a", site_salt(), "site"
    )
    join_condition = (
        (F.col("b") == F.col("host_cell"))
        & (F.col("part") == F.col("host_part"))
        & geo.within_km("site", "host", km)
    )
    # A semi join stops at a site's first match in the other cell and does not emit site pairs.
    pairwise_matches = (
        join_nearby_cells(distinct_sites, F.col("a"), remaining_pairs, km)
        .select("a", "b", "site", explode_salts())
        .join(
            salted_sites.toDF("host_cell", "host_part", "host"),
            join_condition,
            "left_semi",
        )
    )
    return confirmed_pairs.union(pairwise_matches.select("a", "b").distinct())
