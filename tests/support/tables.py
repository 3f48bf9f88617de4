"""Helpers for writing input tables from dicts and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlog.sources.schemas import SCHEMAS

MIDNIGHT = datetime(2025, 6, 2, tzinfo=UTC)


def timestamp_at(seconds):
    """Return the timestamp that is `seconds` after `MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table. Columns missing from a row are written as null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        part_path = table_dir / f"part-{part_number}.parquet"
        temp_path = table_dir / "_being_written"
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            ),
            temp_path,
        )
        # Streaming queries read files in modification-time order and may already be running.
        os.utime(temp_path, (timestamp_at(part_number).timestamp(),) * 2)
        temp_path.rename(part_path)
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_telemetry_log(*records):
    """Build a single-partition telemetry log from (key, seconds, temperature) tuples in arrival order."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "record_key": key,
            "record_time": timestamp_at(seconds),
        }
        | {"temperature": temperature}
        for offset, (key, seconds, temperature) in enumerate(records)
    ]


def make_device_log(*changes):
    """Build a device log from (key, seconds, threshold) tuples in arrival order."""
    return [
        {"log_offset": offset, "record_key": key, "record_time": timestamp_at(seconds)}
        | {"temperature_threshold": threshold}
        for offset, (key, seconds, threshold) in enumerate(changes)
    ]


def collect_dicts(df):
    """Collect a DataFrame as dicts, with TIMESTAMP values as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_row_sort_key)


def assert_same_rows(actual, expected, other_columns=()):
    """Assert that two lists of dicts match within floating-point tolerance, ignoring row order.

    `actual` must have exactly the expected columns plus `other_columns`, whose values are not compared.
    """
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    columns = list(expected[0]) if expected else []
    assert not actual or set(actual[0]) == {
        *columns,
        *other_columns,
    }, f"{list(actual[0])} are not {columns}"

    def to_sorted_tuples(rows):
        return sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )

    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}: got {actual_row}, but expected {expected_row}"


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
