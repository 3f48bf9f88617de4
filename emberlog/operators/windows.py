"""Event-time windows and late-record detection over a partitioned log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from emberlog.functions import ColumnOrName, as_column, alias_columns
from emberlog.functions.time import floor_time, shift_time
from emberlog.operators.ordering import (
    highest,
    offset_order,
    sampled_order,
    with_running_aggregates,
)


def with_stream_time(records: DataFrame) -> DataFrame:
    """Add `stream_time`: the maximum record time over all lower offsets in the record's partition.

    Unlike a Spark watermark, stream time is tracked per partition and updated on every record, so
    lateness does not depend on micro-batch boundaries.
    """
    return with_running_aggregates(
        records, offset_order("log_partition"), stream_time=highest("record_time")
    )


def is_late(window_size: timedelta, grace: timedelta) -> Column:
    """Return whether a record's `stream_time` has reached its window end plus the `grace` period."""
    closes_at = shift_time(floor_time("record_time", window_size), window_size + grace)
    return coalesce(closes_at <= col("stream_time"), lit(False))


def max_with_floor(value: ColumnOrName, floor: int | None) -> Column:
    """Clamp `value` to at least `floor`, or return it unchanged if `floor` is None."""
    return as_column(value) if floor is None else greatest(lit(floor), value)


def aggregate_windows(
    records: DataFrame,
    key: str,
    time: str,
    window_size: timedelta,
    slide: timedelta | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate a table or stream per key and epoch-aligned window [window_start, window_end).

    Windows are tumbling by default, or sliding if `slide` is less than `window_size`.
    """
    window = F.window(
        time, _format_interval(window_size), _format_interval(slide or window_size)
    )
    return (
        records.groupBy(key, window)
        .agg(*alias_columns(aggregates))
        .select(
            key,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *aggregates,
        )
    )


def with_watermark(stream: DataFrame, time: str, grace: timedelta) -> DataFrame:
    """Set a watermark so Spark closes windows and evicts their state `grace` after they end."""
    return stream.withWatermark(time, _format_interval(grace))


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def with_running_window_max(
    records: DataFrame, value_col: str, window_size: timedelta
) -> DataFrame:
    """Add `window_start` and `running_max`, the maximum per key and window through the current record.

    The maximum is computed separately for each log partition, in offset order.
    """
    windowed_df = records.withColumn(
        "window_start", floor_time("record_time", window_size)
    )
    keys = ["record_key", "window_start", "log_partition"]
    ordering = sampled_order(windowed_df, keys, ["log_offset"])
    preceding_max_df = with_running_aggregates(
        windowed_df, ordering, running_max=highest(value_col)
    )
    return preceding_max_df.withColumn(
        "running_max", greatest("running_max", value_col)
    )
