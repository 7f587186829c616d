"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import hypothesis
import pytest

from tests import records
from tests.support import start_session

# Each example is a whole table and runs a Spark job, so limit examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=12,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
    derandomize=True,
    deadline=None,
    database=None,
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir():
    """Return the dataset with extra nulls and duplicates, or skip the test if it is missing."""
    data_dir = Path(os.environ["TEST_DATA_DIR"], "odd")
    if not data_dir.exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write edge-case tables with nulls, NaNs, ties, and unusual strings and timestamps."""
    return records.write_data_folder(
        tmp_path_factory.mktemp("awkward"), *records.make_edge_case_data()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return records.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force every size-checked join to use the non-broadcast path for large tables."""
    monkeypatch.setattr("milepost.operators.joins.BROADCAST_LIMIT_BYTES", -1)
