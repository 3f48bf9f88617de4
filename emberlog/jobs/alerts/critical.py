"""Raise an alert with a severity level for each reading above its device's threshold.

Readings and devices are joined on the record key, never on the id in the payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from emberlog.functions.time import to_utc_ntz
from emberlog.jobs.devices.versions import (
    VERSION_KEYS,
    VERSION_SCHEMA,
    find_alert_candidates,
    process_pending_device_changes,
)
from emberlog.jobs.telemetry import (
    RECORD_COLUMNS,
    alert_level,
    get_current_devices,
    degrees_over_threshold,
    filter_readings,
)
from emberlog.operators.joins import LookupTable, asof_join
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sources.logs import TELEMETRY_TOPIC
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.counts import (
    BatchCounts,
    with_count_tracking,
    write_matching_records,
)
from emberlog.streaming.runner import finish, run_batches, start_foreach_batch
from emberlog.workspace import Workspace

CRITICAL_TOPIC = f"{TELEMETRY_TOPIC}-critical-temperature"

ALERT_SCHEMA = (
    "log_partition int, log_offset bigint, record_key string, device_id bigint, temperature int, "
    "temperature_threshold int, excess bigint, alert_level string, alert_timestamp timestamp_ntz"
)


def build_alerts(joined: DataFrame, clock: Column | None = None) -> DataFrame:
    """Return readings above their `temperature_threshold`, with excess, alert level and timestamp.

    `clock` supplies `alert_timestamp`. It defaults to the reading's event time in UTC, so replays
    are deterministic; pass `F.localtimestamp()` to use processing time instead.
    """
    return joined.filter(degrees_over_threshold() > 0).withColumns(
        {
            "excess": degrees_over_threshold(),
            "alert_level": alert_level(degrees_over_threshold()),
            "alert_timestamp": to_utc_ntz("record_time") if clock is None else clock,
        }
    )


def start_critical_alerts(
    telemetry: DataFrame,
    device_log: DataFrame,
    workspace: Workspace,
    clock: Column | None = None,
) -> StreamingQuery:
    """Start the alert query against a snapshot of current devices; a restart picks up later changes."""
    devices = LookupTable(get_current_devices(device_log), ["record_key"])
    topic = alert_topic(telemetry.sparkSession, workspace)

    def publish_alerts(batch: DataFrame, batch_id: int) -> BatchCounts:
        joined = devices.join(batch, "left")
        return write_matching_records(
            joined,
            degrees_over_threshold() > 0,
            lambda matched: topic.append(build_alerts(matched, clock), batch_id),
        )

    job = "critical_alerts"
    return start_foreach_batch(
        telemetry.select(*RECORD_COLUMNS),
        workspace,
        job,
        with_count_tracking(workspace, job, publish_alerts),
    )


def critical_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Join readings to the current devices and publish an alert for each reading above its threshold."""
    workspace = workspace or Workspace.scratch(spark)
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    device_log = read_table(spark, data_dir, "device_log", workspace)
    finish([start_critical_alerts(telemetry, device_log, workspace, clock)], workspace)
    return alert_topic(spark, workspace).read()


def critical_alerts_asof(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Publish alerts using the device threshold as of each reading's event time.

    All pending device changes are processed before each batch of readings. A change delivered
    after a reading has been evaluated does not revise the result.
    """
    job, workspace = "critical_alerts_asof", workspace or Workspace.scratch(spark)
    devices = KeyedTable(
        spark, workspace.state(job, "devices"), VERSION_SCHEMA, VERSION_KEYS
    )
    alerts = BatchFolder(
        spark, workspace.output(job), f"{ALERT_SCHEMA}, device_offset bigint"
    )

    def publish_alerts(batch: DataFrame, batch_id: int) -> None:
        process_pending_device_changes(
            spark, data_dir, workspace, f"{job}-devices", devices.merge
        )
        joined = asof_join(
            *find_alert_candidates(batch, devices.read()), "device"
        ).select(
            "*",
            "device.temperature_threshold",
            col("device.log_offset").alias("device_offset"),
        )
        alerts.append(build_alerts(joined, clock), batch_id)

    readings = filter_readings(
        stream_table(spark, data_dir, "telemetry_log", workspace)
    )
    run_batches(readings.select(*RECORD_COLUMNS), workspace, job, publish_alerts)
    return alerts.read()


def alert_topic(spark: SparkSession, workspace: Workspace) -> BatchFolder:
    """Return the output folder for `CRITICAL_TOPIC`."""
    return BatchFolder(spark, workspace.output(CRITICAL_TOPIC), ALERT_SCHEMA)
