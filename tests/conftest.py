import os
import shutil
from pathlib import Path

import pytest

from fornada.defaults import LOAD_TIME
from fornada.mart.build import load_mart
from fornada.session import settings, start_session
from fornada.sources.catalog import Sources
from fornada.storage.warehouse import Warehouse
from tests.awkward_shops import generate_edge_case_tables
from tests.support import write_tables
from tests.tidy_shops import CLEAN_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "fornada-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Pago_Pago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing so small tables use large-table plans."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tidy"), CLEAN_TABLES)


@pytest.fixture(scope="session")
def tidy(spark, tidy_dir):
    return Sources.in_folder(spark, tidy_dir)


@pytest.fixture(scope="session")
def tidy_mart(tidy, tmp_path_factory):
    """Publish a shared mart from the clean tables. Tests that modify it must use `own_mart`."""
    return load_mart(tidy, str(tmp_path_factory.mktemp("mart")), LOAD_TIME)


@pytest.fixture
def own_mart(spark, tidy_mart, tmp_path):
    mart_dir = shutil.copytree(str(tidy_mart.warehouse.root), tmp_path / "mart")
    return Warehouse(spark, str(mart_dir)).current()
