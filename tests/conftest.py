"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from termtally import build_session
from termtally.session import temporary_settings
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.small_corpus import RULE_FILES, TEXTS
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    wrap_with_plan_recording,
    write_files,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m"
            " -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def plan_recorder() -> Iterator[None]:
    actions = {
        DataFrameWriter: ["parquet", "save"],
        DataFrame: ["checkpoint", "collect", "toArrow"],
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_with_plan_recording(getattr(cls, name)))
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def texts(tmp_path: Path) -> str:
    return write_files(tmp_path / "texts", TEXTS)


@pytest.fixture
def rule_files(tmp_path: Path) -> dict[str, list[str]]:
    root = write_files(tmp_path / "rules", RULE_FILES)
    return {"pattern_files": [f"{root}/marks"], "stop_word_files": [f"{root}/stop"]}


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test over many partitions, once with broadcast joins and once with salted joins."""
    settings = NO_COALESCE_CONF | (
        NO_BROADCAST_CONF if request.param == "salted" else {}
    )
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def crash_before_marker(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that makes the next batch fail after its data is written."""

    def fail_once(*_: object) -> None:
        monkeypatch.undo()
        raise OSError("made-up crash")

    return lambda: monkeypatch.setattr(
        "termtally.sources.batches.write_small_file", fail_once
    )
