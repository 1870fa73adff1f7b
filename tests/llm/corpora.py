"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import ReferenceDataset

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *"block shard key hash count label score size copies target locator digest kept".split(),
    *"bucket length before cell mention kind value rendered offset _metadata a.b".split(),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words of varying length with a skewed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(f"w{rank}" + "é" * (rank % 11) for rank in ranks)


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, unusual whitespace and case, a huge text, and duplicate rows and IDs."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ONE"),
        (6, "École no break\x1cnull\x00byte\x85😀 #|<"),
        (7, "école NO break\x1cnull\x00byte\x85😀 #|<"),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, generate_text(2, 70)),
        (9, generate_text(3, 70)),
        (None, generate_text(2, 70)),
        (None, None),
        (-(2**62), "a\n\na\r\na\n \n \nb b b b b"),
        (2**62, generate_text(4, 150_000)),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(documents))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def write_documents(path: Path, documents: Iterable[Document]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(documents), path)


def open_corpus(data_dir: Path) -> ReferenceDataset:
    connection = duckdb.connect()
    for name in ("documents", "labels", "conversations"):
        path = str(data_dir / f"{name}.parquet")
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [path])
    return ReferenceDataset(str(data_dir), connection)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def _to_arrow_table(documents: Iterable[Document]) -> pa.Table:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    return pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
