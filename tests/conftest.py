import os

import pytest

from ranklake.plans import CUTOFF
from ranklake.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    build_session,
    overridden,
)
from tests import awkward_tables
from tests.helpers import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="the tables for whole jobs: awkward (default), empty, or a folder in TEST_DATA_DIR; may be repeated",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=1,
        help="the seed from which the awkward tables are made",
    )
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the models are scored on",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("tables", None) or ["awkward"]
        metafunc.parametrize("tables", table_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with daylight saving time to expose unintended conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Use four cores and retry each failed task once.
    session = build_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture
def nothing_fits(spark):
    """Lower the size limits so small tables take the large-table code paths: split, shuffled and never broadcast."""
    settings = {
        MAX_BROADCAST_BYTES.key: "0",
        MAX_GROUP_ROWS.key: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample(request):
    """Return a sample of the shop's tables that is large enough to train the models."""
    return InputTables(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("sample", "sf0.01")
        ),
        CUTOFF,
    )


@pytest.fixture(scope="session")
def awkward(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(
        folder, awkward_tables.generate_tables(request.config.getoption("seed", 1))
    )
    return InputTables(str(folder), awkward_tables.CUTOFF)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    awkward_tables.write(folder, {})
    return InputTables(str(folder), CUTOFF)


@pytest.fixture(scope="session")
def tables(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], request.param), CUTOFF)
