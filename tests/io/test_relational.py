"""Tests that file-backed and JDBC tables behave the same, using Derby embedded in Spark's JVM."""

import math
from dataclasses import replace

import pytest

from emberlog import jobs
from emberlog.relational.definition import TableColumn, TableDefinition
from emberlog.relational.jdbc import DIALECTS
from emberlog.sources.tables import read_table
from tests.support.expected import assert_expected_result, expected_rows
from tests.support.tables import assert_same_rows, collect_dicts

EVENTS = TableDefinition(
    (
        TableColumn("id", "bigint", required=True),
        TableColumn("Tag", "string", max_length=3),
    )
)


@pytest.fixture
def jdbc_url(tmp_path):
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.mark.parametrize(
    "job",
    [
        jobs.users_to_table,
        jobs.users_to_table_v2,
        jobs.sales_to_table,
        jobs.sales_end_to_end,
    ],
)
def test_jdbc_load_matches_file_backed_load(spark, small_dir, workspace, jdbc_url, job):
    loaded_df = job(spark, small_dir, replace(workspace, jdbc_url=jdbc_url))
    assert_same_rows(collect_dicts(loaded_df), expected_rows(job.__name__, small_dir))


def test_mysql_statements():
    users = TableDefinition(
        (
            TableColumn("registertime", "timestamp", True),
            TableColumn("userid", "string", True),
        )
    )
    assert DIALECTS["mysql"].create_table("users_v2", users) == (
        "CREATE TABLE `users_v2` (`registertime` DATETIME(3) NOT NULL, `userid` TEXT NOT NULL)"
    )
