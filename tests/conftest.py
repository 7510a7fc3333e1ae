import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cryoledger.session import get_or_create_session
from cryoledger.workspace import session_settings
from tests.support.jobs import run_job
from tests.support.odd_bank import generate_edge_case_tables
from tests.support.tables import write_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_or_create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(tmp_dir))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    return write_bank(
        tmp_path_factory.mktemp("odd_bank"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty_bank"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on a new biobank with only the given rows."""

    def run_with_tables(name: str, **tables: list[dict]) -> DataFrame:
        return run_job(
            name, spark, write_bank(tmp_path_factory.mktemp("bank"), **tables)
        )

    return run_with_tables


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables: disable auto-broadcast and partition coalescing, and salt hot keys."""
    monkeypatch.setattr("cryoledger.operators.joins.LEAST_ROWS_PER_PIECE", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs
