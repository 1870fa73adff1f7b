"""Helpers for reshaping, combining and comparing DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_one_of(name: str, values: Sequence[object]) -> Column:
    """Build a null-safe `isin`: `values` may contain None, and the result is never null."""
    in_values = F.col(name).isin([value for value in values if value is not None])
    return (
        F.isnull(name) | in_values if None in values else F.isnotnull(name) & in_values
    )


def drop_null_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to Parquet."""
    return frame.filter(all_of(F.col(name).isNotNull() for name in columns))


def conform_to_schema(frame: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    existing_columns = set(frame.columns)
    return frame.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(schema)
        )
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so that joins with it are optimized away."""
    return conform_to_schema(spark.range(1), schema).filter(F.lit(False))


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def with_columns_first(frame: DataFrame, *names: str) -> DataFrame:
    """Reorder columns so that `names` come first."""
    return frame.select(*names, *(name for name in frame.columns if name not in names))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38)"))


def fingerprint(frame: DataFrame) -> tuple[int, int]:
    """Return the row count and the `checksum` of all columns."""
    row_count, hash_sum = frame.agg(F.count("*"), checksum(*frame.columns)).first()
    return row_count, int(hash_sum or 0)


def fingerprints(frame: DataFrame, group_column: str) -> dict[object, tuple[int, int]]:
    """Collect a `fingerprint` per value of a low-cardinality `group_column`, such as a date."""
    totals = frame.groupBy(group_column).agg(F.count("*"), checksum(*frame.columns))
    return {
        value: (row_count, int(hash_sum))
        for value, row_count, hash_sum in totals.collect()
    }
