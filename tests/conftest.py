"""Shared fixtures: a Spark session, the sample tables, and DuckDB views over those tables."""

import os
from pathlib import Path

import duckdb
import pytest

from groundstop.session import build_session


def samples_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data path. Set TEST_TABLES to use another subfolder of TEST_DATA_DIR."""
    return f"{samples_folder()}/{os.environ.get('TEST_TABLES', 'sf0.01')}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset, for tests that run a job several times."""
    return f"{samples_folder()}/sf0.001"


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide a function that runs DuckDB SQL on the sample tables and returns an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return lambda query: connection.sql(query).to_arrow_table()
