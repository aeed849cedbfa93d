"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from shelfprice.scaling import joins
from shelfprice.session import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.settings import SMALL_JOB_SETTINGS

pytest.register_assert_rewrite("tests.support.frames")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", SMALL_JOB_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def setting(spark):
    """Yield a function that sets session options, and unset them after the test."""
    names = []

    def set_option(name, value):
        names.append(name)
        spark.conf.set(name, value)

    yield set_option
    for name in names:
        spark.conf.unset(name)


@pytest.fixture
def without_broadcasts(setting):
    """Disable automatic broadcast joins to simulate cluster-scale lookup tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def all_keys_hot(without_broadcasts, monkeypatch):
    """Force lookup joins to salt every key that has more than two rows."""
    original_hot_keys = joins._hot_keys
    monkeypatch.setattr(joins, "_worth_sampling", lambda facts, rows_per_slice: True)
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda facts, keys, _: original_hot_keys(facts, keys, rows_per_slice=2),
    )
