import os
from pathlib import Path

import pytest

from stintwise.session import build_session
from stintwise.sources.store import Store
from tests.compare import ExpectedResults
from tests.leagues import FeedRows, generate_malformed_league


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Expected results for about 120 games with data quality issues typical of real feeds."""
    return ExpectedResults(str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Expected results for a few small games in which every data quality issue is frequent."""
    return ExpectedResults(
        generate_malformed_league().write(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Expected results for empty feeds."""
    return ExpectedResults(FeedRows().write(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
