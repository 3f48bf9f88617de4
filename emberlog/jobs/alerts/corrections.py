"""Alerts as first evaluated, and their corrections after late-arriving device changes.

A device change's arrival time is the device log's stream time: the maximum event time up to its offset.
A reading's first evaluation uses the changes that had arrived by its event time; the final one uses all.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from emberlog.jobs.alerts.critical import ALERT_SCHEMA, build_alerts
from emberlog.jobs.devices.versions import (
    VERSION_KEYS,
    VERSION_SCHEMA,
    find_alert_candidates,
    process_pending_device_changes,
)
from emberlog.jobs.telemetry import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    alert_level,
    filter_readings,
)
from emberlog.operators.hours import Hours
from emberlog.operators.joins import LookupTable, asof_join, null_safe_semi_join
from emberlog.operators.ordering import highest, sampled_order, with_running_aggregates
from emberlog.operators.records import POSITION_COLUMNS, drop_null_keys
from emberlog.operators.windows import with_stream_time
from emberlog.plans.lineage import materialize
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex
from emberlog.sources.tables import stream_table
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import BatchHandler, with_cached_batch, run_batches
from emberlog.streaming.state import (
    BatchMetadataStore,
    prepend_carried_rows,
    drop_carried_rows,
)
from emberlog.workspace import Workspace

_JOB = "stream_alert_corrections"
_DEVICE_JOB = f"{_JOB}-devices"
_KEYS = [*POSITION_COLUMNS, "record_time"]
_ARRIVAL_SCHEMA = f"{VERSION_SCHEMA}, arrived_at timestamp"
_STREAM_TIME_SCHEMA = "log_offset bigint, record_time timestamp"
_RESULT_SCHEMA = (
    "log_partition int, log_offset bigint, record_key string, record_time timestamp, temperature int, "
    "first_threshold int, first_level string, final_threshold int, final_level string"
)


def stream_alert_corrections(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish alerts and maintain a table of missed or incorrect alerts revealed by late device changes.

    Before each batch, all pending device changes are processed. The batch's readings are then evaluated,
    and each changed device's stored readings are re-evaluated from the change's event time onward.
    Alerts from the first evaluation are written to the `first_alerts` output.
    """
    workspace = workspace or Workspace.scratch(spark)
    devices = KeyedTable(
        spark, workspace.state(_JOB, "devices"), _ARRIVAL_SCHEMA, VERSION_KEYS
    )
    device_handler = OffsetOrderedHandler(
        workspace,
        _DEVICE_JOB,
        with_cached_batch(_make_arrival_handler(workspace, devices)),
    )
    readings_store = BatchFolder(
        spark, workspace.state(_JOB, "readings"), RECORD_SCHEMA
    )
    readings_index = HourlyIndex(
        readings_store, "record_time", workspace.state(_JOB, "readings_by_hour")
    )
    alerts = BatchFolder(spark, workspace.output("first_alerts"), ALERT_SCHEMA)
    corrections = KeyedTable(
        spark,
        workspace.output("alert_corrections"),
        _RESULT_SCHEMA,
        _KEYS,
        time="record_time",
    )
    device_progress = BatchMetadataStore(spark, workspace.state(_JOB, "device_steps"))

    def evaluate_batch(batch: DataFrame, batch_id: int) -> None:
        process_pending_device_changes(
            spark, data_dir, without_rate_limit(workspace), _DEVICE_JOB, device_handler
        )
        device_batch_end = device_progress.save(
            max(devices.changes.batch_ids(), default=-1) + 1, batch_id
        )
        readings = readings_index.append(filter_readings(batch), batch_id).withColumn(
            "is_new", lit(True)
        )
        affected_hours = Hours([])
        if batch_id:
            device_batch_start = device_progress.before(batch_id, 0)
            new_batch_ids = [
                i
                for i in devices.changes.batch_ids(device_batch_end)
                if i >= device_batch_start
            ]
            changes = drop_null_keys(devices.changes.read_batches(new_batch_ids))
            changed_devices = LookupTable(
                changes.groupBy("record_key").agg(F.min("record_time").alias("since")),
                ["record_key"],
            )
            affected_hours = Hours.from_first_of(changed_devices.table, "since")
            affected_readings = changed_devices.join(
                readings_index.within(affected_hours, before=batch_id)
            ).filter("record_time >= since")
            readings = readings.unionByName(
                affected_readings.drop("since"), allowMissingColumns=True
            )

        evaluated = materialize(
            with_first_and_final_levels(readings, devices.read(before=device_batch_end))
        )
        first_evaluated = evaluated.filter("is_new").withColumn(
            "temperature_threshold", col("first_threshold")
        )
        alerts.append(build_alerts(first_evaluated), batch_id)
        stale_corrections = null_safe_semi_join(
            corrections.read(batch_id, affected_hours), evaluated, _KEYS
        )
        corrections.swap(
            stale_corrections, evaluated.filter("first_level != final_level"), batch_id
        )

    # Also stream the device log, so that a change triggers a batch even when there are no new readings.
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace).select(
        *RECORD_COLUMNS
    )
    device_triggers = stream_table(spark, data_dir, "device_log").select("log_offset")
    run_batches(
        telemetry.unionByName(device_triggers, allowMissingColumns=True),
        workspace,
        _JOB,
        evaluate_batch,
    )
    return corrections.read()


def with_first_and_final_levels(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the alert candidates with their first and final thresholds and alert levels."""
    candidates, candidate_versions = find_alert_candidates(readings, versions)
    candidate_versions = materialize(candidate_versions)
    version = struct("record_time", "log_offset", "temperature_threshold")
    offset_ordering = sampled_order(candidate_versions, ["record_key"], ["log_offset"])
    thresholds_at_arrival = with_running_aggregates(
        candidate_versions, offset_ordering, newest=highest(version)
    ).select(
        "record_key",
        col("arrived_at").alias("record_time"),
        "log_offset",
        greatest("newest", version)["temperature_threshold"].alias(
            "temperature_threshold"
        ),
    )
    first_evaluated = materialize(
        asof_join(candidates, materialize(thresholds_at_arrival), "first")
    )
    evaluated = asof_join(first_evaluated, candidate_versions, "final")
    for name in ("first", "final"):
        threshold = col(f"{name}.temperature_threshold")
        evaluated = evaluated.withColumns(
            {
                f"{name}_threshold": threshold,
                f"{name}_level": _level_for_threshold(threshold),
            }
        ).drop(name)
    return evaluated


def _level_for_threshold(threshold: Column) -> Column:
    excess = col("temperature").cast("bigint") - threshold
    return when(excess > 0, alert_level(excess)).otherwise("NONE")


def _make_arrival_handler(workspace: Workspace, devices: KeyedTable) -> BatchHandler:
    """Create a batch handler that upserts device changes with their arrival time."""
    stream_time_store = BatchFolder(
        devices.changes.spark, workspace.state(_JOB, "clock"), _STREAM_TIME_SCHEMA
    )

    def upsert_changes(changes: DataFrame, batch_id: int) -> None:
        rows = prepend_carried_rows(
            stream_time_store.read_newest(before=batch_id), changes
        ).withColumn("log_partition", lit(0))
        timestamped = drop_carried_rows(
            with_stream_time(rows), col("stream_time").isNotNull()
        )
        devices.merge(
            timestamped.withColumn(
                "arrived_at", greatest("stream_time", "record_time")
            ),
            batch_id,
        )
        stream_time_store.append(
            rows.agg(F.max("log_offset"), F.max("record_time"))
            .toDF(*stream_time_store.columns)
            .dropna(),
            batch_id,
        )

    return upsert_changes
