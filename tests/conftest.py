import os
from pathlib import Path

import pytest

from termwise.session import get_session
from tests.awkward_tables import make_edge_case_tables, saved_models, saved_trees
from tests.support import LARGE_DATA_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset of about 3,000 term records."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to about 30,000 term records, enough for a model to beat its baseline."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset of about 300,000 term records."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a few hundred rows with malformed values, nulls and duplicates.

    The data is skewed: a third of the rows share one student ID.
    """
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset that is empty except for the saved models needed for scoring."""
    tables = dict.fromkeys(make_edge_case_tables(), [])
    tables |= {"saved_models": saved_models(), "saved_trees": saved_trees()}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def as_if_large(spark):
    """Force the code paths used for large datasets."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield
