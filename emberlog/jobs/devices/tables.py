"""Build current-state and history tables from the device changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from emberlog.operators.changelog import latest_by_key
from emberlog.operators.ordering import (
    nearest,
    sampled_order,
    total,
    with_running_aggregates,
)
from emberlog.operators.records import drop_null_keys
from emberlog.sinks.folders import publish
from emberlog.sinks.keyed_table import IS_DELETED
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.runner import run_to_table
from emberlog.workspace import Workspace

_VERSIONED_COLUMNS = (
    "serial",
    "firmware",
    "model",
    "temperature_threshold",
    "latitude",
    "longitude",
)


def device_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain the table of current devices from the device changelog.

    Spark's state store retains each key's highest offset, including tombstones, so a change that
    arrives after a newer one has no effect.
    """
    workspace = workspace or Workspace.scratch(spark)
    changes = drop_null_keys(stream_table(spark, data_dir, "device_log", workspace))
    changes = changes.select(
        "record_key", "log_offset", "record_time", "device_id", *_VERSIONED_COLUMNS
    )
    latest = latest_by_key(changes, ["record_key"], ["log_offset"])
    updates = latest.withColumn(IS_DELETED, col("temperature_threshold").isNull())
    return run_to_table(updates, workspace, "device_table", "devices", ["record_key"])


def build_device_versions(device_log: DataFrame) -> DataFrame:
    """Return one version per device state change, valid until the next state change or delete."""
    changes = drop_null_keys(device_log)
    ordering = sampled_order(changes, ["record_key"], ["record_time", "log_offset"])
    values = struct(*_VERSIONED_COLUMNS)
    is_delete = col("temperature_threshold").isNull()
    with_previous = with_running_aggregates(changes, ordering, previous=nearest(values))
    state_changes = with_previous.filter(
        is_delete | ~values.eqNullSafe(col("previous"))
    )
    versions = with_running_aggregates(
        state_changes,
        ordering,
        versions_before=total((~is_delete).cast("int")),
        valid_to=nearest("record_time", ahead=True),
    )
    return versions.filter(~is_delete).select(
        "record_key",
        (col("versions_before") + 1).cast("int").alias("version_no"),
        col("record_time").alias("valid_from"),
        "valid_to",
        *_VERSIONED_COLUMNS,
    )


def device_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish device history as an SCD Type 2 table with validity periods, for as-of joins."""
    workspace = workspace or Workspace.scratch(spark)
    versions = build_device_versions(read_table(spark, data_dir, "device_log"))
    return publish(versions, workspace.output("device_history"))
