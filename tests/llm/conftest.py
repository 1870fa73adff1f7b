from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotherm.llm import blocks
from isotherm.operators.lookup import BROADCAST_THRESHOLD_SETTING
from isotherm.session import applying
from tests.comparison import ReferenceDataset
from tests.llm.corpora import open_corpus


@pytest.fixture(scope="session")
def corpus(sample: ReferenceDataset) -> ReferenceDataset:
    """Load the documents, labels and conversations of the realistic sample dataset."""
    return open_corpus(Path(sample.folder))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-scale query plans on a small corpus: many blocks and shards, no broadcasts."""
    monkeypatch.setattr(blocks, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 60_000)
    with applying(
        spark,
        {
            BROADCAST_THRESHOLD_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
