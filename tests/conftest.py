import os

import pytest

from aeromart.sources.readers import FileSource
from aeromart.star.warehouse import Warehouse
from tests import datasets
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_dataset()
    )


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a ``FileSource`` from a mapping of table names to rows."""
    return lambda tables: FileSource(
        spark, write_tables(tmp_path_factory.mktemp("source"), tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
