"""Row-level transforms for keyed records. All support both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    instr,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    substr,
    unix_millis,
    when,
    xxhash64,
)

from emberlog.functions import ColumnOrName, alias_columns
from emberlog.functions.headers import with_header
from emberlog.functions.time import format_epoch, millis_to_timestamp

# The columns that identify a record within one topic, and within an archive of topics.
POSITION_COLUMNS = ("log_partition", "log_offset")
ARCHIVE_POSITION_COLUMNS = ("topic", *POSITION_COLUMNS)


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key. Keys are compared byte for byte, and an empty key is valid."""
    return records.filter(col("record_key").isNotNull())


def key_by_field(records: DataFrame, field: str) -> DataFrame:
    """Set `record_key` to a payload field cast to string."""
    return records.withColumn("record_key", col(field).cast("string"))


def add_header(records: DataFrame, name: str, text: str) -> DataFrame:
    """Append a header, preserving any existing headers."""
    headers_col = "headers" if "headers" in records.columns else None
    return records.withColumn("headers", with_header(name, text, headers_col))


def drop_tombstones(records: DataFrame, field: str = "record_value") -> DataFrame:
    """Drop tombstones (delete markers), identified by a null `field`."""
    return records.filter(col(field).isNotNull())


def convert_time(records: DataFrame, field: str, to: str = "timestamp") -> DataFrame:
    """Convert an epoch-millisecond or timestamp field to "timestamp", "millis" or "text"."""
    is_timestamp = dict(records.dtypes)[field] == "timestamp"
    millis = unix_millis(field) if is_timestamp else col(field)
    conversions = {
        "timestamp": millis_to_timestamp(millis),
        "millis": millis,
        "text": format_epoch(millis),
    }
    if to not in conversions:
        raise ValueError(
            f"cannot convert a time to {to!r}; choose from {sorted(conversions)}"
        )
    return records.withColumn(field, conversions[to])


def stamp_time(records: DataFrame, field: str) -> DataFrame:
    """Set a field to the current processing time."""
    return records.withColumn(field, current_timestamp())


def rename_field(records: DataFrame, field: str, to: str) -> DataFrame:
    """Rename a field."""
    return records.withColumnRenamed(field, to)


TRANSFORMS: Mapping[str, Callable[..., DataFrame]] = {
    "add_header": add_header,
    "convert_time": convert_time,
    "drop_tombstones": drop_tombstones,
    "key_by_field": key_by_field,
    "rename_field": rename_field,
    "stamp_time": stamp_time,
}


def transform_fields(
    records: DataFrame, steps: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Apply configured transforms in order.

    Each step specifies one of `TRANSFORMS` and its arguments, for example
    `{"transform": "convert_time", "field": "registertime", "to": "timestamp"}`.
    """
    for step in steps:
        kwargs = dict(step)
        name = kwargs.pop("transform")
        if name not in TRANSFORMS:
            raise ValueError(
                f"unknown transform {name!r}; choose from {sorted(TRANSFORMS)}"
            )
        records = records.transform(TRANSFORMS[name], **kwargs)
    return records


def split_keyed_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Split `line_text` at its first separator into `record_key` and `record_value`.

    Whitespace is preserved. Both columns are null if the separator is missing.
    """
    line = col("line_text")
    separator_pos = instr("line_text", separator)
    return lines.withColumns(
        {
            "record_key": when(separator_pos > 0, left(line, separator_pos - 1)),
            "record_value": when(
                separator_pos > 0, substr(line, separator_pos + len(separator))
            ),
        }
    )


def partition_by_key(key: ColumnOrName, num_partitions: int) -> Column:
    """Assign a target partition by key hash, so equal keys share a partition."""
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def partition_round_robin(num_partitions: int) -> Column:
    """Assign target partitions round-robin within each task, so key skew has no effect.

    Write the rows without another shuffle: a retried task may assign them differently.
    """
    return pmod(monotonically_increasing_id(), lit(num_partitions)).cast("int")


def observe_metrics(
    records: DataFrame, observation: Observation | str, **metrics: Column
) -> DataFrame:
    """Observe the record count and any additional metrics without changing the records.

    For a stream, `observation` is the name under which the metrics appear in query progress reports.
    """
    return records.observe(
        observation, count("*").alias("records"), *alias_columns(metrics)
    )
