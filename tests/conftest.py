import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.tables import make_dictionaries, write_tables
from threadpulse.session import build_session
from threadpulse.sources.dictionaries import Dictionaries


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "threadpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On data this small, the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Tables with a realistic mix of clean and dirty rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small handwritten tables that consist mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty versions of all tables, simulating the state before the first crawl."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def dictionaries(spark: SparkSession) -> Dictionaries:
    return make_dictionaries(spark)
