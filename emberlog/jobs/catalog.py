"""Look up jobs and their SQL definitions by name."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from emberlog import jobs


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {name: getattr(jobs, name) for name in jobs.__all__}


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference query for each job that has a SQL file alongside its code.

    These queries are not written for scale. They define the expected results for the job tests.
    """
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
