"""Track devices currently above their threshold using a streaming table-table join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberlog.jobs.alerts.critical import build_alerts
from emberlog.operators.changelog import latest_across_partitions, latest_by_key
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.records import POSITION_COLUMNS, drop_null_keys
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import schema_ddl
from emberlog.sinks.keyed_table import IS_DELETED, KeyedTable
from emberlog.sources.tables import stream_table
from emberlog.streaming.runner import with_cached_batch, run_batches
from emberlog.workspace import Workspace

_ALARM_SCHEMA = (
    "record_key string, record_time timestamp, temperature int, serial string, model string, "
    "temperature_threshold int, excess bigint, alert_level string"
)


def stream_active_alarms(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a table of devices whose latest reading exceeds their current threshold.

    Each micro-batch from either log recomputes the join only for the affected keys. The changelog of
    `active_alarms` has an upsert for each new or updated alarm and a tombstone for each cleared one.
    Deletes are retained in state with their offsets, so records may arrive out of order.
    """
    job_name = "stream_active_alarms"
    workspace = workspace or Workspace.scratch(spark)
    telemetry_df = drop_null_keys(
        stream_table(spark, data_dir, "telemetry_log", workspace)
    ).select(*POSITION_COLUMNS, "record_key", "record_time", "temperature")
    device_log_df = drop_null_keys(
        stream_table(spark, data_dir, "device_log", workspace)
    ).select("log_offset", "record_key", "serial", "model", "temperature_threshold")
    readings = KeyedTable(
        spark,
        workspace.state(job_name, "readings"),
        schema_ddl(telemetry_df),
        ["log_partition", "record_key"],
    )
    devices = KeyedTable(
        spark,
        workspace.state(job_name, "devices"),
        schema_ddl(device_log_df),
        ["record_key"],
    )
    alarms = KeyedTable(
        spark, workspace.output("active_alarms"), _ALARM_SCHEMA, ["record_key"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return null_safe_semi_join(
                table.read(before=batch_id),
                batch_df.select("record_key").distinct(),
                ["record_key"],
            )

        def upsert_latest(table: KeyedTable, updates_df: DataFrame) -> DataFrame:
            existing_df = read_affected_rows(table)
            latest_df = latest_by_key(
                existing_df.union(updates_df.select(*existing_df.columns)),
                table.keys,
                ["log_offset"],
            )
            return table.merge(latest_df, batch_id).drop(IS_DELETED, "log_offset")

        is_telemetry = col("log_partition").isNotNull()
        current_df = latest_across_partitions(
            upsert_latest(readings, batch_df.filter(is_telemetry))
        )
        with cached(
            build_alerts(
                current_df.join(
                    upsert_latest(devices, batch_df.filter(~is_telemetry)), "record_key"
                )
            )
        ) as active_df:
            alarms.swap(read_affected_rows(alarms), active_df, batch_id)

    run_batches(
        telemetry_df.unionByName(device_log_df, allowMissingColumns=True),
        workspace,
        job_name,
        with_cached_batch(process_batch),
    )
    return alarms.read()
