"""Helpers for comparing Spark results with DuckDB reference queries over the same dataset."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.samples import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


@dataclass(frozen=True)
class ReferenceDataset:
    """A dataset directory and an in-memory DuckDB database loaded with its tables."""

    folder: str
    connection: duckdb.DuckDBPyConnection

    @classmethod
    def open(cls, data_dir: str | Path) -> ReferenceDataset:
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(files)]
            )
        return cls(str(data_dir), connection)

    def rows(self, sql: str) -> list[tuple]:
        return self.connection.sql(sql).fetchall()

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        """Assert that `df` matches `sql` in column names, types and rows, ignoring row order."""
        expected = self.connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (tuple(actual_row), expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{round(value, 6) + 0.0}" for value in row if isinstance(value, float)
    ]
