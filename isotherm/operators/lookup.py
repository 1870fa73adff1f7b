"""Many-to-one lookup joins that handle large lookup tables and skewed keys."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_SETTING = "spark.isotherm.broadcastBytes"

_DEFAULT_BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024
_MAX_HOT_KEYS = 1000
_FILTER_WORDS, _BITS_PER_KEY = 1 << 19, 3


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_column: str,
    spread_by: Column | None = None,
) -> DataFrame:
    """Add the `lookup_df` row whose `key` matches `join_key` as the struct `output_column`, or null.

    `lookup_df` is evaluated twice, so it should be cheap to compute. It is broadcast if its measured
    size is within `BROADCAST_THRESHOLD_SETTING`. Otherwise both sides are shuffled. To salt skewed
    keys, set `spread_by` to an expression that varies between rows with the same key.
    """
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(_DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    (size_bytes,) = lookup_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    lookup_structs = lookup_df.select(F.struct("*").alias(output_column))
    lookup_key = F.col(output_column)["key"]
    if size_bytes <= threshold:
        return df.join(
            F.broadcast(lookup_structs), join_key.eqNullSafe(lookup_key), "left"
        )
    if spread_by is None:
        return df.join(lookup_structs, join_key.eqNullSafe(lookup_key), "left")

    salt_counts = _hot_key_salt_counts(df, join_key)
    salt_column = temp_column_name()
    n_left_salts, n_right_salts = (
        F.coalesce(salt_counts[F.xxhash64(key)], F.lit(1))
        for key in (join_key, lookup_key)
    )
    salted_lookup = lookup_structs.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), n_right_salts - 1))
    )
    join_condition = join_key.eqNullSafe(lookup_key) & (
        F.pmod(F.xxhash64(spread_by), n_left_salts) == F.col(salt_column)
    )
    return df.join(salted_lookup, join_condition, "left").drop(salt_column)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` to the keys in `keys_df`, allowing false positives, to reduce a join's shuffle.

    The keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows beyond
    a few million keys. Key types must match on both sides. Null keys match each other.
    """
    index_column = temp_column_name()
    bits_column = temp_column_name()
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_FILTER_WORDS))
    shifts = (
        F.pmod(F.shiftright(key_hash, 6 * n), F.lit(64)) for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
        for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(mask).alias(bits_column)
    )
    might_contain = (word_index == F.col(index_column)) & (
        F.col(bits_column).bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _hot_key_salt_counts(df: DataFrame, join_key: Column) -> Column:
    """Map each hot key's hash to its salt count: the number of average-sized partitions it fills."""
    counts = df.select(F.xxhash64(join_key).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS))
    rows_per_task = top_counts.pop(None, 0) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = {
        key_hash: math.ceil(n / rows_per_task)
        for key_hash, n in top_counts.items()
        if n > max(rows_per_task, 1)
    }
    hashes = F.lit(list(hot_keys))
    salt_counts = F.lit(list(hot_keys.values()))
    return F.map_from_arrays(hashes.cast("array<long>"), salt_counts.cast("array<int>"))
