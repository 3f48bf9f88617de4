"""Throttled notifications for high-temperature readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from emberlog.functions import zero_if_null
from emberlog.jobs.readings.filters import filter_high_records
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.records import POSITION_COLUMNS, drop_null_keys
from emberlog.operators.throttle import throttle
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sources.tables import stream_table
from emberlog.streaming.order import (
    OffsetOrderedHandler,
    require_rising_offsets,
    without_rate_limit,
)
from emberlog.streaming.runner import with_cached_batch, run_batches
from emberlog.streaming.state import IS_CARRIED, prepend_carried_rows
from emberlog.workspace import Workspace

_SENDER_KEYS = ["record_key", "log_partition"]


def stream_alert_throttle(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    wait_minutes: int = 10,
) -> DataFrame:
    """Notify on readings of 30 degrees or more, at most once per device every `wait_minutes`.

    Each notification counts the readings suppressed since the previous one. The state holds the latest
    notification per key and partition, with the number of readings suppressed after it.
    """
    job, workspace = "stream_alert_throttle", workspace or Workspace.scratch(spark)
    telemetry = stream_table(
        spark, data_dir, "telemetry_log", without_rate_limit(workspace)
    )
    candidates = filter_high_records(drop_null_keys(telemetry)).select(
        *POSITION_COLUMNS, "record_key", "record_time", "temperature"
    )
    schema = schema_ddl(candidates)
    output = BatchFolder(
        spark, workspace.output("notifications"), f"{schema}, suppressed_before bigint"
    )
    state = KeyedTable(
        spark,
        workspace.state(job, "last"),
        f"{schema}, suppressed_after bigint",
        _SENDER_KEYS,
    )

    def publish_notifications(batch: DataFrame, batch_id: int) -> None:
        require_rising_offsets(batch, workspace, job, batch_id)
        batch_keys = batch.select(*_SENDER_KEYS).distinct()
        rows = prepend_carried_rows(
            null_safe_semi_join(state.read(before=batch_id), batch_keys, _SENDER_KEYS),
            batch,
        )
        weight = 1 + zero_if_null("suppressed_after")
        with cached(
            throttle(rows, _SENDER_KEYS, timedelta(minutes=wait_minutes), weight)
        ) as notifications:
            # A key has at most one notification per throttle interval, so window partitions stay small.
            previous_rank = lag("rank", default=-1).over(
                Window.partitionBy(*_SENDER_KEYS).orderBy("rank")
            )
            with_counts = notifications.withColumn(
                "suppressed_before", col("rank") - previous_rank - 1
            )
            output.append(with_counts.filter(~col(IS_CARRIED)), batch_id)

            totals = rows.groupBy(*_SENDER_KEYS).agg(F.sum(weight).alias("candidates"))
            latest = latest_by_key(notifications, _SENDER_KEYS, ["rank"]).join(
                totals, _SENDER_KEYS
            )
            suppressed_after = col("candidates") - col("rank") - 1
            state.merge(
                latest.withColumn("suppressed_after", suppressed_after), batch_id
            )

    run_batches(
        candidates,
        workspace,
        job,
        OffsetOrderedHandler(workspace, job, with_cached_batch(publish_notifications)),
    )
    return output.read()
