"""Backfill per-minute maxima from the stored log and measure the impact of dropping late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from emberlog.functions import zero_if_null
from emberlog.functions.time import MINUTE, floor_time
from emberlog.jobs.maxima.stream import GRACE_MINUTES, MAXIMUM_FLOOR, window_maxima
from emberlog.jobs.telemetry import read_readings
from emberlog.operators.records import POSITION_COLUMNS
from emberlog.operators.windows import (
    max_with_floor,
    is_late,
    with_running_window_max,
    with_stream_time,
)
from emberlog.sinks.folders import publish
from emberlog.workspace import Workspace


def window_max_backfill(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Recompute the per-minute maxima over all history, including late readings."""
    workspace = workspace or Workspace.scratch(spark)
    return publish(
        window_maxima(read_readings(spark, data_dir)), workspace.output("window_maxima")
    )


def window_max_updates(
    spark: SparkSession, data_dir: str, floor: int | None = MAXIMUM_FLOOR
) -> DataFrame:
    """Return the running maximum of each reading's one-minute window, up to and including that reading."""
    updates_df = with_running_window_max(
        read_readings(spark, data_dir), "temperature", MINUTE
    )
    running_max = max_with_floor("running_max", floor).alias("running_max")
    return updates_df.select(
        *POSITION_COLUMNS, "record_key", "window_start", running_max
    )


def late_records(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    grace_minutes: int = GRACE_MINUTES,
) -> DataFrame:
    """Find the late readings that the maximum job drops because their window has already closed."""
    workspace = workspace or Workspace.scratch(spark)
    late_df = (
        with_stream_time(read_readings(spark, data_dir))
        .filter(is_late(MINUTE, timedelta(minutes=grace_minutes)))
        .withColumn("window_start", floor_time("record_time", MINUTE))
        .select(
            *POSITION_COLUMNS,
            "record_key",
            "record_time",
            "temperature",
            "window_start",
            "stream_time",
        )
    )
    return publish(late_df, workspace.output("late_records"))


def grace_what_if(
    spark: SparkSession,
    data_dir: str,
    grace_minutes: Sequence[int] = (0, 1, 10, 60, 360, GRACE_MINUTES),
) -> DataFrame:
    """Count the maximum job's dropped readings and affected windows for each candidate grace period.

    A window is lost if all of its readings are dropped, and wrong if its maximum is below the true
    maximum. All grace periods are evaluated in a single pass, using separate columns for each.
    """
    window_aggs = [F.max("temperature").alias("true_max")]
    grace_metrics = []
    for grace in dict.fromkeys(grace_minutes):
        is_late_reading = is_late(MINUTE, timedelta(minutes=grace))
        dropped_col = f"dropped_{grace}"
        on_time_max_col = f"kept_max_{grace}"
        window_aggs.append(count_if(is_late_reading).alias(dropped_col))
        window_aggs.append(
            F.max(when(~is_late_reading, col("temperature"))).alias(on_time_max_col)
        )
        is_lost = col(on_time_max_col).isNull()
        is_wrong = ~is_lost & (
            max_with_floor(on_time_max_col, MAXIMUM_FLOOR) < col("true_max")
        )
        grace_metrics.append(
            struct(
                lit(grace).alias("grace_minutes"),
                zero_if_null(F.sum(dropped_col)).alias("dropped_readings"),
                count_if(is_lost).alias("lost_windows"),
                count_if(is_wrong).alias("wrong_windows"),
            )
        )
    return (
        with_stream_time(read_readings(spark, data_dir))
        .groupBy("record_key", floor_time("record_time", MINUTE))
        .agg(*window_aggs)
        .agg(array(*grace_metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )
