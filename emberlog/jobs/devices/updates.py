"""Summarise the readings, if any, that follow each device update."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from emberlog.functions.time import period_index
from emberlog.jobs.telemetry import degrees_over_threshold, filter_readings
from emberlog.operators.hours import Hours
from emberlog.operators.joins import count_following_events, null_safe_semi_join
from emberlog.operators.records import drop_tombstones, drop_null_keys
from emberlog.plans.lineage import materialize
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex
from emberlog.sources.tables import stream_table
from emberlog.streaming.runner import with_cached_batch, run_batches
from emberlog.workspace import Workspace

_RESULT_SCHEMA = (
    "device_offset bigint, record_key string, update_time timestamp, firmware string, "
    "readings bigint, alerts bigint, max_temperature int"
)


def summarise_readings_after_updates(
    updates: DataFrame, readings: DataFrame, span: timedelta
) -> DataFrame:
    """Enrich each device update with aggregates of its key's readings in the following `span`."""
    window_starts = updates.select(
        "record_key", "record_time", "device_offset", "temperature_threshold"
    )
    summaries = (
        count_following_events(window_starts, readings, "temperature", span)
        .groupBy("device_offset")
        .agg(
            F.sum("events").alias("readings"),
            F.sum(when(degrees_over_threshold() > 0, col("events"))).alias("alerts"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    enriched_updates = updates.join(summaries, "device_offset", "left").fillna(
        0, ["readings", "alerts"]
    )
    return enriched_updates.withColumnRenamed("record_time", "update_time")


def stream_readings_after_update(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    span_minutes: int = 60,
) -> DataFrame:
    """Join the device and telemetry streams to summarise the `span_minutes` after each device update.

    Both sides are stored, and each batch computes its new updates and recomputes those its readings
    may affect, so the result does not depend on which stream is ahead.
    """
    job, workspace = "stream_readings_after_update", workspace or Workspace.scratch(
        spark
    )
    span = timedelta(minutes=span_minutes)
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    readings = filter_readings(telemetry).select(
        "record_key", "record_time", "temperature"
    )
    device_log = drop_null_keys(stream_table(spark, data_dir, "device_log", workspace))
    updates = drop_tombstones(device_log, "temperature_threshold").select(
        col("log_offset").alias("device_offset"),
        "record_key",
        "record_time",
        "firmware",
        "temperature_threshold",
    )
    readings_index, updates_index = (
        HourlyIndex(
            BatchFolder(spark, workspace.state(job, name), schema_ddl(df)),
            "record_time",
            workspace.state(job, f"{name}_by_hour"),
        )
        for name, df in (("readings", readings), ("updates", updates))
    )
    keys = ["device_offset", "update_time"]
    results = KeyedTable(
        spark,
        workspace.output("readings_after_update"),
        _RESULT_SCHEMA,
        keys,
        time="update_time",
    )

    def upsert_summaries(batch: DataFrame, batch_id: int) -> None:
        new_readings = readings_index.append(
            batch.filter(col("device_offset").isNull()), batch_id
        )
        affected_updates = updates_index.append(
            batch.filter(col("device_offset").isNotNull()), batch_id
        )
        if not results.is_new(before=batch_id):
            prior_updates = updates_index.within(
                Hours.of(new_readings, "record_time", span), before=batch_id
            )
            affected_updates = materialize(
                affected_updates.unionByName(
                    _filter_candidate_updates(prior_updates, new_readings, span)
                )
            )
        candidate_readings = readings_index.within(
            Hours.of(affected_updates, "record_time", span), before=batch_id + 1
        )
        results.merge(
            summarise_readings_after_updates(
                affected_updates, candidate_readings, span
            ),
            batch_id,
        )

    run_batches(
        readings.unionByName(updates, allowMissingColumns=True),
        workspace,
        job,
        with_cached_batch(upsert_summaries),
    )
    return results.read()


def _filter_candidate_updates(
    updates: DataFrame, readings: DataFrame, span: timedelta
) -> DataFrame:
    """Return updates whose key has a reading in the same or the next time bucket of length `span`."""
    period = period_index("record_time", span)
    candidate_periods = readings.select(
        "record_key", explode(array(period, period - 1)).alias("_period")
    ).distinct()
    return null_safe_semi_join(
        updates.withColumn("_period", period),
        candidate_periods,
        candidate_periods.columns,
    ).drop("_period")
