"""Table views of the telemetry topic, with one row per device.

There are two ways to query devices below 30 degrees. `cool_devices_now` takes the latest record and then
filters, so a device that heats up is removed. `last_cool_reading` filters first, so that device remains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from emberlog.jobs.readings.filters import filter_low_updates
from emberlog.jobs.telemetry import HIGH_TEMPERATURE, RECORD_COLUMNS
from emberlog.operators.changelog import latest_records, latest_per_partition
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.ordering import nearest, sampled_order, with_running_aggregates
from emberlog.operators.records import POSITION_COLUMNS, drop_tombstones, drop_null_keys
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import with_cached_batch, run_batches
from emberlog.streaming.state import prepend_carried_rows, drop_carried_rows
from emberlog.workspace import Workspace

_CHANGE_SCHEMA = (
    "log_partition int, log_offset bigint, record_key string, change_kind string, "
    "old_temperature int, new_temperature int"
)


def latest_reading_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each non-deleted key, with the number of partitions containing the key."""
    records = read_table(spark, data_dir, "telemetry_log").select(
        *RECORD_COLUMNS, "humidity"
    )
    return _move_key_first(drop_tombstones(latest_records(records), "temperature"))


def cool_devices_now(
    spark: SparkSession, data_dir: str, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Return the devices whose latest reading is below `limit` degrees."""
    records = read_table(spark, data_dir, "telemetry_log").select(*RECORD_COLUMNS)
    return _move_key_first(
        filter_low_updates(latest_records(records), limit).drop("partition_count")
    )


def last_cool_reading(
    spark: SparkSession, data_dir: str, limit: int = HIGH_TEMPERATURE
) -> DataFrame:
    """Return each device's last reading below `limit` degrees, regardless of any later records."""
    records = read_table(spark, data_dir, "telemetry_log").select(*RECORD_COLUMNS)
    return _move_key_first(
        latest_records(filter_low_updates(records, limit)).drop("partition_count")
    )


def cool_table_changes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    limit: int = HIGH_TEMPERATURE,
) -> DataFrame:
    """Publish a changelog of the devices below `limit` degrees, so replicas can delete those that heat up.

    Each keyed record becomes an upsert or a delete and includes the key's previous value in its log partition.
    """
    job = "cool_table_changes"
    workspace = workspace or Workspace.scratch(spark)
    cool_temperature = when(col("temperature") < limit, col("temperature"))
    updates = drop_null_keys(
        stream_table(spark, data_dir, "telemetry_log", without_rate_limit(workspace))
    ).select(*POSITION_COLUMNS, "record_key", cool_temperature.alias("new_temperature"))
    key_columns = ["record_key", "log_partition"]
    last_updates = KeyedTable(
        spark, workspace.state(job, "last"), schema_ddl(updates), key_columns
    )
    changelog = BatchFolder(spark, workspace.output(job), _CHANGE_SCHEMA)

    def publish_changes(batch: DataFrame, batch_id: int) -> None:
        batch_keys = batch.select(*key_columns).distinct()
        rows = prepend_carried_rows(
            null_safe_semi_join(
                last_updates.read(before=batch_id), batch_keys, key_columns
            ),
            batch,
        )
        ordering = sampled_order(batch, key_columns, ["log_offset"])
        # Wrap the value in a struct, which is never null, so a delete also counts as the previous record.
        rows = with_running_aggregates(
            rows, ordering, previous=nearest(struct("new_temperature"))
        )
        change_kind = when(col("new_temperature").isNull(), "delete").otherwise(
            "upsert"
        )
        changes = drop_carried_rows(rows, col("previous").isNotNull()).withColumns(
            {
                "change_kind": change_kind,
                "old_temperature": col("previous.new_temperature"),
            }
        )
        changelog.append(changes, batch_id)
        last_updates.merge(latest_per_partition(batch), batch_id)

    run_batches(
        updates,
        workspace,
        job,
        OffsetOrderedHandler(workspace, job, with_cached_batch(publish_changes)),
    )
    return changelog.read()


def _move_key_first(df: DataFrame) -> DataFrame:
    return df.select("record_key", *df.drop("record_key").columns)
