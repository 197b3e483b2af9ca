import os
import secrets
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from candlelake import Lake
from candlelake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session that retries failed tasks once and uses a DST time zone to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    suffix = secrets.token_hex(4)
    return Lake(str(tmp_path / "lake"), f"bronze_{suffix}", f"silver_{suffix}")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables"
    )


@pytest.fixture(scope="session")
def sample_export(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample_export", "awkward_export"])
def export(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
