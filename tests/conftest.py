"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from emberlog import Workspace, build_session
from tests.support.rough_data import generate_edge_case_tables
from tests.support.sessions import skew_handling_session
from tests.support.tables import write_tables

# Thousands of tiny jobs do not benefit from the optimising JIT compiler, and each file write spawns a process.
SHORT_JOB_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} {SHORT_JOB_OPTIONS}",
            "spark.ui.showConsoleProgress": "false",
            # The tests write thousands of tiny files; checksum files would double their number.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a half-hour UTC offset with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def splitting(spark):
    """A session that treats even tiny groups as skewed and no table as small."""
    return skew_handling_session(spark)


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "output"), str(tmp_path / "state"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty data tables with the usual schemas."""
    tables = {
        name: rows if name.startswith("schema_") else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
