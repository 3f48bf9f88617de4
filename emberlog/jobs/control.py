"""Run the four telemetry streaming jobs concurrently, as independent consumers of one topic."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from emberlog.jobs.alerts.critical import start_critical_alerts
from emberlog.jobs.maxima.stream import start_max_temperature
from emberlog.jobs.readings.filters import start_high_temperature, start_low_temperature
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.counts import read_job_counts
from emberlog.streaming.order import without_rate_limit
from emberlog.streaming.runner import finish
from emberlog.workspace import Workspace

# Maps each job's short name to the name used for its checkpoint and counts.
TELEMETRY_JOBS = {
    "high": "high_temperature",
    "low": "low_temperature",
    "max": "max_temperature",
    "critical": "critical_alerts",
}


def start_job(
    spark: SparkSession, name: str, data_dir: str, workspace: Workspace
) -> StreamingQuery:
    """Start one of `TELEMETRY_JOBS`, resuming from its checkpoint in this workspace."""
    if name not in TELEMETRY_JOBS:
        raise ValueError(f"unknown job {name!r}; choose from {list(TELEMETRY_JOBS)}")
    source_workspace = without_rate_limit(workspace) if name == "max" else workspace
    telemetry = stream_table(spark, data_dir, "telemetry_log", source_workspace)
    match name:
        case "high":
            return start_high_temperature(telemetry, workspace)
        case "low":
            return start_low_temperature(telemetry, workspace)
        case "max":
            return start_max_temperature(telemetry, workspace)
        case _:
            device_log = read_table(spark, data_dir, "device_log", workspace)
            return start_critical_alerts(telemetry, device_log, workspace)


def job_report(
    spark: SparkSession,
    workspace: Workspace,
    names: Sequence[str] = tuple(TELEMETRY_JOBS),
) -> DataFrame:
    """Return each job's counts of records read and matched across all runs."""
    job_counts = [
        read_job_counts(spark, workspace, TELEMETRY_JOBS[name]).select(
            lit(name).alias("job_name"), "*"
        )
        for name in names
    ]
    return reduce(DataFrame.union, job_counts)


def run_telemetry_jobs(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    names: Sequence[str] = tuple(TELEMETRY_JOBS),
) -> DataFrame:
    """Start or resume the telemetry streaming jobs concurrently and return their record counts."""
    workspace = workspace or Workspace.scratch(spark)
    with ExitStack() as stack:
        queries = []
        for name in names:
            queries.append(start_job(spark, name, data_dir, workspace))
            stack.callback(queries[-1].stop)
        finish(queries, workspace)
    return job_report(spark, workspace, names)
