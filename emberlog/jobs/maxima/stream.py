"""Streaming job that tracks each device's maximum temperature per minute."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from emberlog.functions.time import MINUTE
from emberlog.jobs.telemetry import filter_readings
from emberlog.operators.hours import Hours
from emberlog.operators.records import POSITION_COLUMNS
from emberlog.operators.windows import (
    aggregate_windows,
    max_with_floor,
    is_late,
    with_stream_time,
)
from emberlog.plans.sizing import collect_metadata
from emberlog.sinks.folders import empty_dataframe
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sources.logs import TELEMETRY_TOPIC
from emberlog.sources.tables import stream_table
from emberlog.streaming.counts import BatchCounts, with_count_tracking
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import with_cached_batch, finish, start_foreach_batch
from emberlog.streaming.state import (
    BatchMetadataStore,
    prepend_carried_rows,
    drop_carried_rows,
)
from emberlog.workspace import Workspace

MAX_TOPIC = f"{TELEMETRY_TOPIC}-max"
# A one-minute window stays open for 24 hours from its start.
GRACE_MINUTES = 1439
# Initial value of the maximum, so a window with only sub-zero readings reports 0.
MAXIMUM_FLOOR = 0

_JOB = "max_temperature"
_READING_COLUMNS = (*POSITION_COLUMNS, "record_key", "record_time", "temperature")
_WINDOW_KEYS = ["record_key", "window_start"]
_STREAM_TIME_SCHEMA = "log_partition int, log_offset bigint, record_time timestamp"


def window_maxima(readings: DataFrame, floor: int | None = MAXIMUM_FLOOR) -> DataFrame:
    """Compute the reading count and maximum temperature, with and without the floor, per key and minute."""
    return aggregate_windows(
        readings,
        "record_key",
        "record_time",
        MINUTE,
        readings=count("*"),
        max_temperature=max_with_floor(F.max("temperature"), floor),
        true_max=F.max("temperature"),
    )


def make_maxima_publisher(
    topic: KeyedTable,
    workspace: Workspace,
    job: str,
    grace_minutes: int = GRACE_MINUTES,
    floor: int | None = MAXIMUM_FLOOR,
) -> Callable[[DataFrame, int], BatchCounts]:
    """Return a handler that publishes new or increased maxima from a cached batch and counts its readings.

    State consists of the stream time of each log partition and the published maxima.
    """
    spark = topic.changes.spark
    stream_time_store = BatchMetadataStore(
        spark, workspace.state(job, "partition_clocks")
    )
    is_reading = col("record_key").isNotNull() & col("temperature").isNotNull()
    max_exprs = [
        F.max(when(is_reading, value))
        for value in (col("log_offset"), unix_micros("record_time"))
    ]

    def publish_maxima(batch: DataFrame, batch_id: int) -> BatchCounts:
        readings = filter_readings(batch).select(*_READING_COLUMNS)
        previous_state = stream_time_store.before(batch_id, [])
        timed_readings = with_stream_time(
            prepend_carried_rows(_stream_times_to_df(spark, previous_state), readings)
        )
        timed_readings = drop_carried_rows(
            timed_readings, col("stream_time").isNotNull()
        )
        maxima = window_maxima(
            timed_readings.filter(~is_late(MINUTE, timedelta(minutes=grace_minutes))),
            floor,
        )
        if not topic.is_new(before=batch_id):
            maxima = _filter_increased_maxima(
                maxima, topic.read(batch_id, Hours.of(readings, "record_time"))
            )
        topic.merge(
            maxima.withColumn("max_text", col("max_temperature").cast("string")),
            batch_id,
        )

        totals = batch.groupBy("log_partition").agg(
            *max_exprs, count("*"), count_if(is_reading)
        )
        partition_stats = collect_metadata(totals, "log partitions")
        new_state = {entry[0]: entry for entry in previous_state}
        for *entry, _, n_readings in partition_stats:
            if n_readings:
                new_state[entry[0]] = list(
                    map(max, entry, new_state.get(entry[0], entry))
                )
        stream_time_store.save(list(new_state.values()), batch_id)
        return BatchCounts(
            sum(row[-2] for row in partition_stats),
            sum(row[-1] for row in partition_stats),
        )

    return publish_maxima


def _stream_times_to_df(
    spark: SparkSession, stream_times: list[list[int]]
) -> DataFrame:
    """Convert [partition, last offset, max event time in epoch microseconds] entries to a DataFrame."""
    if not stream_times:
        return empty_dataframe(spark, _STREAM_TIME_SCHEMA)
    entry = col("clock")
    return spark.sql(
        "SELECT explode(from_json(?, 'array<array<bigint>>')) AS clock",
        [json.dumps(stream_times)],
    ).select(
        entry[0].cast("int").alias("log_partition"),
        entry[1].alias("log_offset"),
        timestamp_micros(entry[2]).alias("record_time"),
    )


def start_max_temperature(
    telemetry: DataFrame,
    workspace: Workspace,
    grace_minutes: int = GRACE_MINUTES,
    floor: int | None = MAXIMUM_FLOOR,
) -> StreamingQuery:
    """Start the query that publishes maxima. The stream must be opened using `without_rate_limit`."""
    topic = maxima_topic(telemetry.sparkSession, workspace)
    publish_maxima = make_maxima_publisher(topic, workspace, _JOB, grace_minutes, floor)
    handler = OffsetOrderedHandler(
        workspace,
        _JOB,
        with_cached_batch(with_count_tracking(workspace, _JOB, publish_maxima)),
    )
    return start_foreach_batch(
        telemetry.select(*_READING_COLUMNS), workspace, _JOB, handler
    )


def max_temperature(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    grace_minutes: int = GRACE_MINUTES,
    floor: int | None = MAXIMUM_FLOOR,
) -> DataFrame:
    """Publish each device's maximum per minute as a string, ignoring late readings for closed windows."""
    workspace = workspace or Workspace.scratch(spark)
    telemetry = stream_table(
        spark, data_dir, "telemetry_log", without_rate_limit(workspace)
    )
    finish(
        [start_max_temperature(telemetry, workspace, grace_minutes, floor)], workspace
    )
    return maxima_topic(spark, workspace).read()


def _filter_increased_maxima(maxima: DataFrame, published: DataFrame) -> DataFrame:
    previous_max = col("max_text").cast("int")
    joined = maxima.join(published, _WINDOW_KEYS, "left")
    return joined.filter(
        previous_max.isNull() | (col("max_temperature") > previous_max)
    )


def maxima_topic(
    spark: SparkSession, workspace: Workspace, name: str = MAX_TOPIC
) -> KeyedTable:
    """Return the table of published maxima, whose changelog holds the records of `MAX_TOPIC`."""
    schema = "record_key string, window_start timestamp, max_text string"
    return KeyedTable(
        spark, workspace.output(name), schema, _WINDOW_KEYS, time="window_start"
    )
