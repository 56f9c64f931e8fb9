import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from forecourt.session import get_session, session_settings
from forecourt.sources.files import Folder
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    SimulatedStop,
    get_physical_plan,
    write_data_dir,
)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "forecourt-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition during the crawl, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_scales(request):
    """Run a test against both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def scalable_plans_only():
    """Fail if a checkpointed or collected plan has an all-pairs join or a row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(df):
            plan = get_physical_plan(df)
            for operator in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            ):
                assert operator not in plan
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        yield


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the job fail once, just before its n-th table write commits."""
    create_file = Folder.create_file

    def inject_failure(nth: int) -> None:
        markers = []

        def create_file_or_fail(folder, name, text=""):
            if not text:
                markers.append(name)
                if len(markers) == nth:
                    raise SimulatedStop
            create_file(folder, name, text)

        monkeypatch.setattr(Folder, "create_file", create_file_or_fail)

    return inject_failure
