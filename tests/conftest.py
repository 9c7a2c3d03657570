import os
from pathlib import Path

import pytest

from dimflow import Warehouse
from dimflow.session import get_session
from tests import samples
from tests.support import session_settings, make_store, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(spark):
    return make_store(spark, samples.SMALL_STORE)


@pytest.fixture
def warehouse(spark, store, tmp_path):
    """A temporary warehouse populated with the small sample store."""
    sample_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sample_warehouse.reset(store.tables())
    return sample_warehouse
