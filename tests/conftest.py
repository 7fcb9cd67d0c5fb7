from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assayer import Lake, Table, build_session
from assayer.operators.frames import create_local_dataframe
from tests.odd_data import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest dataset with all edge cases added and its tables split across multiple files."""
    return write_edge_case_tables(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a fully configured lake whose data tables are empty."""
    return write_empty_tables(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.sandbox(spark)


@pytest.fixture
def make_table(spark: SparkSession) -> Callable[..., Table]:
    """Return a factory that builds a table from a schema and rows. Single-column rows may be passed as scalars."""

    def build_table(schema: str, rows, name: str = "things") -> Table:
        return Table(
            name,
            create_local_dataframe(
                spark,
                [row if isinstance(row, tuple) else (row,) for row in rows],
                schema,
            ),
        )

    return build_table


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting and partition coalescing so that small inputs exercise the large-data code paths."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.assayer.lookup.broadcastBytes": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
