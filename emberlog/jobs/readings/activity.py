"""Stateful streaming jobs that deduplicate and aggregate device readings. Late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberlog.functions import alias_columns
from emberlog.jobs.telemetry import filter_readings
from emberlog.operators.hours import Hours
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.records import drop_tombstones
from emberlog.operators.sessions import Sessions
from emberlog.operators.windows import aggregate_windows
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex
from emberlog.sources.tables import stream_table
from emberlog.streaming.runner import run_batches
from emberlog.streaming.state import deduplicate_batch, merge_sessions
from emberlog.workspace import Workspace

_AVERAGE_SCHEMA = (
    "record_key string, window_start timestamp, readings bigint, mean_temperature double, "
    "min_temperature int, max_temperature int, temperature_sum bigint"
)
# Aggregate function per window column, used both to aggregate readings and to merge partial aggregates.
_WINDOW_TOTALS = {
    "readings": F.sum,
    "temperature_sum": F.sum,
    "min_temperature": F.min,
    "max_temperature": F.max,
}
_SESSION_SCHEMA = "record_key string, first_time timestamp, last_time timestamp, readings bigint, max_temperature int"


def stream_drop_resends(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate readings repeated by producer retries, no matter how late the duplicates arrive."""
    job = "stream_drop_resends"
    workspace = workspace or Workspace.scratch(spark)
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    readings = drop_tombstones(telemetry, "temperature").select(
        "record_key", "record_time", "device_id", "temperature", "humidity", "read_at"
    )
    output = BatchFolder(
        spark, workspace.output("distinct_readings"), schema_ddl(readings)
    )
    seen_index = HourlyIndex(
        output, "record_time", workspace.state(job, "seen_by_hour")
    )

    def append_new_readings(batch: DataFrame, batch_id: int) -> None:
        seen_index.append(deduplicate_batch(batch, seen_index, batch_id), batch_id)

    run_batches(readings, workspace, job, append_new_readings)
    return output.read()


def stream_hopping_average(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    window_minutes: int = 5,
    advance_minutes: int = 1,
) -> DataFrame:
    """Maintain each device's average temperature over five-minute hopping windows that advance every minute.

    Windows never close, so a state store would retain a second copy of the entire output indefinitely.
    Instead, each batch's partial aggregates are merged into the output table.
    """
    job = "stream_hopping_average"
    workspace = workspace or Workspace.scratch(spark)
    window_size = timedelta(minutes=window_minutes)
    advance = timedelta(minutes=advance_minutes)
    keys = ["record_key", "window_start"]
    table = KeyedTable(
        spark,
        workspace.output("moving_averages"),
        _AVERAGE_SCHEMA,
        keys,
        time="window_start",
    )
    agg_exprs = {name: agg_func(name) for name, agg_func in _WINDOW_TOTALS.items()}
    mean = col("temperature_sum") / col("readings")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        windows = aggregate_windows(
            batch, "record_key", "record_time", window_size, advance, **agg_exprs
        )
        if not table.is_new(before=batch_id):
            existing = null_safe_semi_join(
                table.read(batch_id, Hours.of(batch, "record_time", window_size)),
                windows,
                keys,
            )
            combined = windows.unionByName(existing, allowMissingColumns=True)
            windows = combined.groupBy(*keys).agg(*alias_columns(agg_exprs))
        table.merge(windows.withColumn("mean_temperature", mean), batch_id)

    readings = filter_readings(
        stream_table(spark, data_dir, "telemetry_log", workspace)
    )
    agg_inputs = dict.fromkeys(_WINDOW_TOTALS, col("temperature")) | {
        "readings": lit(1)
    }
    run_batches(
        readings.select("record_key", "record_time", *alias_columns(agg_inputs)),
        workspace,
        job,
        merge_batch,
    )
    return table.read().drop("temperature_sum")


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pause_minutes: int = 5,
) -> DataFrame:
    """Sessionize each device's readings, splitting on inactivity gaps longer than `pause_minutes`."""
    workspace = workspace or Workspace.scratch(spark)
    events = filter_readings(
        stream_table(spark, data_dir, "telemetry_log", workspace)
    ).select(
        "record_key",
        "record_time",
        lit(1).alias("readings"),
        col("temperature").alias("max_temperature"),
    )
    agg_funcs = {"readings": F.sum, "max_temperature": F.max}
    sessions = Sessions("record_key", timedelta(minutes=pause_minutes), agg_funcs)
    keys = ["record_key", "last_time"]
    table = KeyedTable(
        spark,
        workspace.output("device_sessions"),
        _SESSION_SCHEMA,
        keys,
        time="last_time",
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_sessions(table, sessions, batch, "record_time", batch_id)

    run_batches(events, workspace, "stream_device_sessions", merge_batch)
    return table.read()
