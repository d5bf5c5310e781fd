from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from evenhand.plans.bounded import SMALL_ROWS_SETTING
from evenhand.plans.workspace import SHARED_FOLDER_SETTING
from evenhand.session import build_session
from evenhand.sources.tables import SCHEMAS
from tests.helpers import setting
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        4, {SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the sf0.001 tables with edge-case rows added. Set ``TEST_TABLES=sf0.1`` to use that folder unmodified."""
    if "TEST_TABLES" in os.environ:
        return str(data_root / os.environ["TEST_TABLES"])
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def db(folder: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """DuckDB connection with a view for each table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Lower the small-table threshold so that operators use their large-table code paths on tiny inputs."""
    with setting(spark, SMALL_ROWS_SETTING, "2"):
        yield


@pytest.fixture(params=["small", "large"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
