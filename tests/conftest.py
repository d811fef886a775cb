"""Shared pytest fixtures for the Spark session and test data directories."""

import shutil

import pytest
from shiftbook.session import build_session
from tests import awkward, golden
from tests.support import get_sample_data_dir, write_data_folder, write_delivery

# Tests run many tiny jobs, so fast JIT compilation and cheap forks matter more than peak speed.
JVM_OPTIONS = (
    "-Xms4g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the generated, edge-case and empty datasets, keyed by name."""
    return {
        "generated": get_sample_data_dir("sf0.001"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def inboxes(tmp_path_factory):
    """Write the manually verified golden dataset as employee and shift CSV files."""
    inbox_dir = tmp_path_factory.mktemp("inbox")
    return (
        write_delivery(inbox_dir / "staff.csv", golden.STAGED_EMPLOYEES),
        write_delivery(inbox_dir / "shifts.csv", golden.STAGED_WORKTIMES),
    )
