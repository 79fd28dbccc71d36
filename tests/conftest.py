"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starledger.session import build_session
from starledger.sources.commits import CommitLog
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables(tmp_path_factory, small_dir) -> Callable[..., str]:
    """Return a factory that writes the given rows to a directory of input tables.

    Unspecified tables are empty, except for settings tables, which are copied from the sample data.
    """
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), small_dir, rows_by_table
    )


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings) -> None:
    """Disable partition coalescing so that small inputs span all shuffle partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stopped_at(monkeypatch) -> Callable:
    """Return a context manager that injects and expects a failure just before a commit.

    Only commits to a table whose root path ends with the given suffix fail.
    """

    @contextmanager
    def fail_before_commit(root_suffix: str) -> Iterator[None]:
        original_commit = CommitLog.commit

        def commit_or_fail(log, *args, **kwargs):
            if log.root.path.endswith(root_suffix):
                raise RuntimeError("stopped by the test")
            return original_commit(log, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommitLog, "commit", commit_or_fail)
            yield

    return fail_before_commit
