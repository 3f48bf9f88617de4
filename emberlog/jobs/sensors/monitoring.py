"""Streaming jobs that monitor field sensors for out-of-range values and outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from emberlog.functions import is_finite
from emberlog.functions.time import SECOND, shift_time, whole_units_between
from emberlog.operators.hours import Hours
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.sessions import Sessions
from emberlog.plans.lineage import cached
from emberlog.sinks.documents import upsert_documents
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex
from emberlog.sources.tables import stream_table
from emberlog.streaming.runner import with_cached_batch, run_batches
from emberlog.streaming.state import deduplicate_batch
from emberlog.workspace import Workspace

# (metric, lower bound, upper bound) of the normal range. Both bounds are inclusive.
RangeRule = tuple[str, float, float]
DEFAULT_RULES = (("temperature", 0, 35), ("humidity", 20, 90))

_DOCUMENT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_EXTENT_SCHEMA = "sensor_id string, first_time timestamp, last_time timestamp"
_OUTAGE_SCHEMA = (
    "sensor_id string, last_seen timestamp, back_at timestamp, silent_seconds bigint"
)


def broken_rules(readings: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Return one row per reading and violated rule. Non-finite values are ignored."""

    def build_violation(metric: str, low: float, high: float) -> Column:
        value = col(metric)
        alert = struct(
            lit(metric).alias("metric"),
            value.alias("measured"),
            when(value < low, "LOW").otherwise("HIGH").alias("side"),
            when(value < low, float(low)).otherwise(float(high)).alias("limit_value"),
        )
        return when(is_finite(value) & ~value.between(low, high), alert)

    violations = array(*[build_violation(*rule) for rule in rules])
    return readings.select("sensor_id", "read_time", inline(violations)).dropna(
        subset="metric"
    )


def sensor_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rules: Sequence[RangeRule] = DEFAULT_RULES,
    mongodb_uri: str | None = None,
) -> DataFrame:
    """Check sensor readings against range rules and write a JSON document per violation.

    A document's `_id` is its sensor ID plus a content hash, so duplicate readings add no documents. Documents
    are written to files and, if `mongodb_uri` is set, upserted into that database's `sensor_alerts` collection.
    """
    job = "sensor_alerts"
    workspace = workspace or Workspace.scratch(spark)
    alerts = broken_rules(
        stream_table(spark, data_dir, "sensor_readings", workspace), rules
    )
    alert_history = BatchFolder(
        spark, workspace.state(job, "raised"), schema_ddl(alerts)
    )
    dedup_index = HourlyIndex(
        alert_history, "read_time", workspace.state(job, "raised_by_hour")
    )
    documents = BatchFolder(
        spark,
        workspace.output(job),
        f"_id string, {alert_history.schema}",
        file_format="json",
        options=_DOCUMENT_OPTIONS,
    )
    digest = sha2(to_json(struct(*alerts.columns), _DOCUMENT_OPTIONS), 256)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        new_alerts = dedup_index.append(
            deduplicate_batch(batch, dedup_index, batch_id), batch_id
        )
        new_documents = new_alerts.withColumn(
            "_id", concat_ws(":", "sensor_id", digest)
        )
        documents.append(new_documents, batch_id)
        if mongodb_uri is not None:
            upsert_documents(new_documents, mongodb_uri, job)

    run_batches(alerts, workspace, job, write_alerts)
    return documents.read().select(*alerts.columns, col("_id").alias("document_id"))


def stream_sensor_outages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    gap_hours: float = 3,
) -> DataFrame:
    """Maintain a table of sensor outages (reporting gaps longer than `gap_hours`) and their recovery times.

    The state holds each sensor's first and last reading times, plus the closed outages. Each batch
    recomputes only the closed outages that may overlap its readings. Open outages get longer with
    every batch, so they are kept in a separate small table that is rewritten in full.
    """
    job = "stream_sensor_outages"
    workspace = workspace or Workspace.scratch(spark)
    sessionizer = Sessions("sensor_id", timedelta(hours=gap_hours))
    extents = KeyedTable(
        spark, workspace.state(job, "extents"), _EXTENT_SCHEMA, ["sensor_id"]
    )
    keys = ["sensor_id", "back_at"]
    closed_outages = KeyedTable(
        spark,
        workspace.output("sensor_outages/closed"),
        _OUTAGE_SCHEMA,
        keys,
        time="back_at",
    )
    open_outages = BatchFolder(
        spark, workspace.output("sensor_outages/open"), _OUTAGE_SCHEMA
    )

    def update_outages(batch: DataFrame, batch_id: int) -> None:
        sensors = batch.select("sensor_id").distinct()
        overlapping = closed_outages.read_overlapping(
            batch_id, Hours.of(batch, "read_time"), "last_seen"
        )
        affected = null_safe_semi_join(overlapping, sensors, ["sensor_id"])
        prior_sessions = _split_extents_by_outages(
            affected,
            null_safe_semi_join(extents.read(before=batch_id), sensors, ["sensor_id"]),
        )
        with cached(
            sessionizer.merge(
                sessionizer.fragments(batch, "read_time").unionByName(prior_sessions)
            )
        ) as sessions:
            closed_outages.swap(affected, _find_closed_outages(sessions), batch_id)
            time_bounds = F.min("first_time").alias("first_time"), F.max(
                "last_time"
            ).alias("last_time")
            extents.merge(sessions.groupBy("sensor_id").agg(*time_bounds), batch_id)
        open_outages.append(
            _find_open_outages(extents.read(), sessionizer.gap), batch_id
        )

    readings = stream_table(spark, data_dir, "sensor_readings", workspace)
    run_batches(
        readings.select("sensor_id", "read_time"),
        workspace,
        job,
        with_cached_batch(update_outages),
    )
    return closed_outages.read().unionByName(open_outages.read_newest())


def _split_extents_by_outages(outages: DataFrame, extents: DataFrame) -> DataFrame:
    """Split each sensor's time range into sessions at the given outages, ignoring any other outages."""
    gaps = outages.select("sensor_id", "last_seen", "back_at").unionByName(
        extents.withColumnRenamed("last_time", "last_seen"), allowMissingColumns=True
    )
    window = Window.partitionBy("sensor_id")
    start = coalesce(
        lag("back_at").over(window.orderBy("last_seen")),
        F.min("first_time").over(window),
    )
    return gaps.select(
        "sensor_id", start.alias("first_time"), col("last_seen").alias("last_time")
    )


def _find_closed_outages(sessions: DataFrame) -> DataFrame:
    # Sessions are separated by more than the gap threshold, so even the busiest sensor has few of them.
    next_start = lead("first_time").over(
        Window.partitionBy("sensor_id").orderBy("first_time")
    )
    gaps = sessions.withColumn("back_at", next_start).dropna(subset="back_at")
    return _as_outages(gaps, col("back_at"))


def _find_open_outages(extents: DataFrame, gap_threshold: timedelta) -> DataFrame:
    max_event_time = extents.agg(F.max("last_time")).scalar()
    candidates = extents.withColumns(
        {"now": max_event_time, "back_at": lit(None).cast("timestamp")}
    )
    return _as_outages(
        candidates.filter(col("now") > shift_time("last_time", gap_threshold)),
        col("now"),
    )


def _as_outages(gaps: DataFrame, end_time: Column) -> DataFrame:
    outage_seconds = whole_units_between("last_time", end_time, SECOND).alias(
        "silent_seconds"
    )
    return gaps.select(
        "sensor_id", col("last_time").alias("last_seen"), "back_at", outage_seconds
    )
