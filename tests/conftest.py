import os
from pathlib import Path

import pytest

from tests.snapshots import (
    write_empty_snapshot,
    write_edge_case_snapshot,
    write_patterned_snapshot,
)
from viewtally.session import build_session
from viewtally.sources.snapshot import Snapshot
from viewtally.storage.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a sample dataset with ten days of realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def patterned_folder(tmp_path_factory) -> str:
    return write_patterned_snapshot(tmp_path_factory.mktemp("patterned"))


@pytest.fixture(params=["sample_folder", "patterned_folder"])
def sample(spark, request) -> Snapshot:
    """Return a traffic snapshot with learnable patterns."""
    return Snapshot(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, tmp_path / "a store")
    store.ensure_tables()
    return store


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing-20200101-05 new"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
