"""Spark session fixtures tuned for small test tables."""

import pytest

from tests.support.sessions import skew_handling_session


def _with_few_tasks(session):
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    return session


@pytest.fixture(scope="package")
def session(spark):
    return _with_few_tasks(spark.newSession())


@pytest.fixture(scope="package")
def spread(spark):
    """Return a session that salts even small groups and disables lookup broadcasts and partition coalescing."""
    skew_session = _with_few_tasks(skew_handling_session(spark))
    skew_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return skew_session
