"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from itertools import count

import pytest

from pitwall.runtime.session import build_session
from tests.support import open_duckdb, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # The tests run thousands of tiny stages, so favour fast JIT compilation over optimisation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables for ten series."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return open_duckdb(sample_dir)


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes lists of rows, keyed by table name, to a new directory."""
    dir_ids = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(dir_ids)}", **tables)
