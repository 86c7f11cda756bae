"""Shared SparkSession and dataset fixtures."""

import pytest

from tests import awkward_bank
from tests.helpers import get_sample_dir, write_bank_tables
from uptake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Path to the sample dataset of about 1,200 accounts and 50,000 transactions."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Path to a small bank dataset covering edge cases and invalid data."""
    return write_bank_tables(tmp_path_factory.mktemp("awkward"), awkward_bank.TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Path to a dataset in which every input table is empty."""
    return write_bank_tables(tmp_path_factory.mktemp("empty"), {})
