import os
from pathlib import Path

import pytest

from obsmill.session import session_builder
from obsmill.sources.folders import Folder
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import DataSet

EDGE_CASE_DATASET = "awkward"
TASK_ATTEMPTS = 2
# On data this small, the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default=f"{EDGE_CASE_DATASET},sf0.01",
        help=f"comma-separated folders in TEST_DATA_DIR, or '{EDGE_CASE_DATASET}' for the rows built here",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption(
            "--data-sets", f"{EDGE_CASE_DATASET},sf0.01"
        ).split(",")
        metafunc.parametrize("data", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("obsmill tests")
        .master(f"local[*,{TASK_ATTEMPTS}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and the other data folders"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return DataSet(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, sample):
    path = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(path, descriptors_from=sample)
    return DataSet(path)


@pytest.fixture(scope="session")
def data(request, data_root):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue(EDGE_CASE_DATASET)
    return DataSet(data_root / request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
