from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.plans.model import FinanceModel
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.session import build_session
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import SnapshotStore
from tests import builders, clean_books, messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("messy"), **messy.tables(seed=1)
    )


@pytest.fixture(scope="session")
def clean_folder(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("clean"), **clean_books.tables()
    )


@pytest.fixture(scope="session")
def clean_warehouse(spark, clean_folder, tmp_path_factory) -> str:
    """Build a warehouse in strict mode and return its path. Tests must not modify it."""
    warehouse_path = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, clean_folder, warehouse_path)
    return warehouse_path


@pytest.fixture
def folder_of(tmp_path):
    """Return a factory that writes the given tables to a new input directory."""
    counter = count()
    return lambda **tables: builders.write_tables(
        tmp_path / f"input-{next(counter)}", **tables
    )


@pytest.fixture
def extracts_of(spark, folder_of):
    return lambda **tables: Extracts(spark, folder_of(**tables))


@pytest.fixture
def model_of(extracts_of):
    return lambda settings=DEFAULTS, **tables: FinanceModel(
        extracts_of(**tables), settings
    )


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))
