"""Streaming jobs that split the telemetry topic into high- and low-temperature readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from emberlog.jobs.telemetry import HIGH_TEMPERATURE, RECORD_COLUMNS, RECORD_SCHEMA
from emberlog.sinks.folders import BatchFolder
from emberlog.sources.logs import TELEMETRY_TOPIC
from emberlog.sources.tables import stream_table
from emberlog.streaming.counts import (
    BatchCounts,
    with_count_tracking,
    write_matching_records,
)
from emberlog.streaming.runner import finish, start_foreach_batch
from emberlog.workspace import Workspace

HIGH_TOPIC = f"{TELEMETRY_TOPIC}-high-temperature"
LOW_TOPIC = f"{TELEMETRY_TOPIC}-low-temperature"


def is_high(limit: int = HIGH_TEMPERATURE) -> Column:
    """Match records at or above `limit` degrees. These are independent events, so no key is required."""
    return col("temperature") >= limit


def is_low_update(limit: int = HIGH_TEMPERATURE) -> Column:
    """Match records below `limit` degrees. These upsert a device's row, so a key is required."""
    return col("record_key").isNotNull() & (col("temperature") < limit)


def filter_high_records(
    telemetry: DataFrame, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Return the records that match `is_high`."""
    return telemetry.filter(is_high(limit))


def filter_low_updates(
    telemetry: DataFrame, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Return the records that match `is_low_update`."""
    return telemetry.filter(is_low_update(limit))


def start_high_temperature(
    telemetry: DataFrame, workspace: Workspace, limit: int = HIGH_TEMPERATURE
) -> StreamingQuery:
    """Start a query that forwards records matching `is_high` to `HIGH_TOPIC`."""
    return _start_forwarding(
        telemetry, workspace, "high_temperature", HIGH_TOPIC, is_high(limit)
    )


def start_low_temperature(
    telemetry: DataFrame, workspace: Workspace, limit: int = HIGH_TEMPERATURE
) -> StreamingQuery:
    """Start a query that forwards records matching `is_low_update` to `LOW_TOPIC`."""
    return _start_forwarding(
        telemetry, workspace, "low_temperature", LOW_TOPIC, is_low_update(limit)
    )


def _start_forwarding(
    telemetry: DataFrame,
    workspace: Workspace,
    job: str,
    topic_name: str,
    predicate: Column,
) -> StreamingQuery:
    topic = filtered_topic(telemetry.sparkSession, workspace, topic_name)

    def forward_batch(batch: DataFrame, batch_id: int) -> BatchCounts:
        return write_matching_records(
            batch, predicate, lambda records: topic.append(records, batch_id)
        )

    return start_foreach_batch(
        telemetry.select(*RECORD_COLUMNS),
        workspace,
        job,
        with_count_tracking(workspace, job, forward_batch),
    )


def high_temperature(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    limit: int = HIGH_TEMPERATURE,
) -> DataFrame:
    """Forward readings at or above `limit` degrees to `HIGH_TOPIC`."""
    workspace = workspace or Workspace.scratch(spark)
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    finish([start_high_temperature(telemetry, workspace, limit)], workspace)
    return filtered_topic(spark, workspace, HIGH_TOPIC).read()


def low_temperature(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    limit: int = HIGH_TEMPERATURE,
) -> DataFrame:
    """Forward device updates below `limit` degrees to `LOW_TOPIC`, excluding tombstones."""
    workspace = workspace or Workspace.scratch(spark)
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    finish([start_low_temperature(telemetry, workspace, limit)], workspace)
    return filtered_topic(spark, workspace, LOW_TOPIC).read()


def filtered_topic(spark: SparkSession, workspace: Workspace, name: str) -> BatchFolder:
    """Return the output folder for `HIGH_TOPIC` or `LOW_TOPIC`."""
    return BatchFolder(spark, workspace.output(name), RECORD_SCHEMA)
