"""Shared fixtures: the Spark session and the test data directories."""

import os
import sys
from pathlib import Path

import pytest

from meterlake.session import build_session
from meterlake.sources.table import Table
from tests import awkward
from tests.builders import track_row_reads, write_tables

# The tests run thousands of tiny query plans, so the JVM's optimising JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Without Hadoop's native library every file write spawns a subprocess, and vfork is the fastest launch mechanism.
FAST_STARTUP_JVM_OPTIONS += (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with DST so that results that depend on the session time zone fail the tests.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that creates an accumulator counting subsequent row reads from the table at a given path."""

    def track_table(table_dir: Path):
        counter = spark.sparkContext.accumulator(0)
        original_read_paths = Table.read_paths

        def read_paths_with_counter(table, paths):
            df = original_read_paths(table, paths)
            return track_row_reads(df, counter) if table.path == str(table_dir) else df

        monkeypatch.setattr(Table, "read_paths", read_paths_with_counter)
        return counter

    return track_table


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset of about ten meters."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the path to a dataset of about a hundred meters, enough to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.TABLES, [])
    )
