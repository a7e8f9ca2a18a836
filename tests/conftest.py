"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridloom.schema import INPUT_TABLES
from gridloom.session import SESSION_SETTINGS, STATE_STORE_PROVIDER_CONF, build_session
from gridloom.sources.outputs import OutputFolder
from tests.odd_rows import to_input_table, make_edge_case_tables, write_tables


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Starts faster than the library's default (RocksDB), which one streaming test covers.
            STATE_STORE_PROVIDER_CONF: SESSION_SETTINGS[
                STATE_STORE_PROVIDER_CONF
            ].replace("RocksDB", "HDFSBacked"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def out(spark, tmp_path):
    """An empty output folder."""
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture(scope="session")
def small_dir():
    """Directory of sample tables with four series."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with forty series."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory containing only the handwritten edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir):
    """Directory of sample tables combined with the edge cases."""
    data_dir = tmp_path_factory.mktemp("mixed")
    edge_case_tables = make_edge_case_tables()
    for name in INPUT_TABLES:
        edge_cases = to_input_table(name, edge_case_tables[name])
        sample = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=edge_cases.column_names
        )
        combined = pa.concat_tables([sample.cast(edge_cases.schema), edge_cases])
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)
