"""Skew-aware matching of rows to the poll list, where one city may have a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.text import normalize_name
from isotherm.operators.frames import drop_null_rows
from isotherm.workspace import materialize

UNKNOWN_COUNTRY = "unknown"
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024


def country_or_unknown() -> Column:
    """Replace a null `country` with a placeholder so those rows still appear in rollups."""
    return F.coalesce("country", F.lit(UNKNOWN_COUNTRY))


def with_city_details(
    df: DataFrame,
    details: DataFrame,
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    num_salts: int = 64,
) -> DataFrame:
    """Inner or left join a batch or streaming `df` to the static `details` table on city.

    Broadcasts `details` if its measured size is within `broadcast_bytes`. Otherwise salts the join
    key with a hash of the `spread_by` column, since stateful streams get no AQE skew handling.
    """
    (size,) = details.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    if size <= broadcast_bytes:
        return df.join(F.broadcast(details), "city", how)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated = details.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, ["city", "_salt"], how).drop("_salt")


def find_unlisted_spellings(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Find city names not on the poll list and match them to listed cities by normalized name."""
    spellings = (
        drop_null_rows(silver, "city")
        .groupBy("city")
        .agg(
            F.count("*").alias("silver_rows"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .join(cities, "city", "left_anti")
    )
    city_lookup = (
        cities.withColumn("folded", normalize_name("city"))
        .groupBy("folded")
        .agg(F.count("*").alias("matches"), F.min("city").alias("listed_city"))
    )
    return (
        spellings.withColumn("folded", normalize_name("city"))
        .join(city_lookup, "folded", "left")
        .select(
            F.col("city").alias("spelling"),
            "silver_rows",
            "last_ingested",
            F.zeroifnull("matches").alias("matches"),
            "listed_city",
        )
    )


def with_canonical_city_names(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace each unlisted spelling with the listed city name, if exactly one matches."""
    unambiguous = find_unlisted_spellings(silver, cities).filter(F.col("matches") == 1)
    corrections = materialize(
        unambiguous.select(F.col("spelling").alias("city"), "listed_city")
    )
    joined = with_city_details(silver, corrections, spread_by="ingested_at", how="left")
    return joined.withColumn("city", F.coalesce("listed_city", "city")).drop(
        "listed_city"
    )
