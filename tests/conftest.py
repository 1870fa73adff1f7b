from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotherm.session import build_session
from isotherm.workspace import CHECKPOINT_DIR_KEY
from tests.comparison import ReferenceDataset
from tests.odd_dataset import write_edge_case_dataset
from tests.samples import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    with build_session("tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample() -> ReferenceDataset:
    """Load a realistic dataset that is large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return ReferenceDataset.open(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> ReferenceDataset:
    return ReferenceDataset.open(
        write_edge_case_dataset(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> ReferenceDataset:
    return ReferenceDataset.open(write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request: pytest.FixtureRequest) -> ReferenceDataset:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
