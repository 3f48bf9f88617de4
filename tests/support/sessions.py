"""Helpers for configuring Spark sessions and running small jobs concurrently."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from emberlog.operators.joins import BROADCAST_BYTES_SETTING
from emberlog.plans.skew import SLICE_ROWS_SETTING


def skew_handling_session(spark):
    """Create a session that forces small tables through the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    return session


@contextmanager
def run_selected_cases(request, run):
    """Submit `run(**params)` for each selected test in the module and yield futures keyed by test name.

    Query planning dominates the runtime on small tables, so several jobs can run concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            test.name: pool.submit(run, **test.callspec.params)
            for test in tests
            if request.fixturename in test.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
