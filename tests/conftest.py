import os
from pathlib import Path

import pytest

from tests import awkward, builders
from voxarch.operators import joins
from voxarch.session import build_session
from voxarch.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    conf = {
        # Allow two attempts per task so tests can fail one to simulate executor loss.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose timestamp arithmetic that is not done in UTC.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("voxarch tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return builders.write_archive(
        tmp_path_factory.mktemp("awkward"), **awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    tables = {name: [] for name in SCHEMAS} | {"model_weights": awkward.model_weights()}
    return builders.write_archive(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(set_conf, monkeypatch):
    """Disable broadcast joins so every join uses the strategy for tables too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
