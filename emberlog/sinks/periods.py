"""Time-partitioned state, so micro-batch cost scales with the batch rather than the full history."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberlog import storage
from emberlog.functions.time import HOUR, period_index
from emberlog.operators.hours import Hours
from emberlog.sinks.folders import BatchFolder, empty_dataframe

_PERIOD_COLUMN = "period_no"


class TimePartitionedFolder:
    """A `batch=N/period_no=P` layout that splits `time` into periods of `width`, or one period if `time` is None."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str | None,
        width: timedelta,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time
        self.width = width
        self.period = lit(0) if time is None else period_index(time, width)
        self._listed: dict[int, list[int]] = {}

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the written batch IDs in ascending order, optionally only those below `before`."""
        return BatchFolder(self.spark, self.path, self.schema).batch_ids(before)

    def write(self, df: DataFrame, batch_id: int, sort_columns: Iterable[str]) -> bool:
        """Write a batch sorted by period and `sort_columns` unless it exists. Return whether it was written."""
        target = f"{self.path}/batch={batch_id}"
        if storage.exists(self.spark, target):
            return False
        sorted_df = df.withColumn(_PERIOD_COLUMN, self.period).sort(
            _PERIOD_COLUMN, *sort_columns
        )
        storage.write_rows(
            sorted_df, target, partition_by=[_PERIOD_COLUMN], presorted=True
        )
        return True

    def periods(self, batch_id: int, hours: Hours | None = None) -> list[int]:
        """List a batch's period partitions, optionally only those overlapping `hours`."""
        if batch_id not in self._listed:
            self._listed[batch_id] = storage.list_partition_numbers(
                self.spark, f"{self.path}/batch={batch_id}", _PERIOD_COLUMN
            )
        include_all = hours is None or self.time is None
        return [
            period
            for period in self._listed[batch_id]
            if include_all or hours.touch(period, self.width)
        ]

    def read(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given `(period, batch_id)` partitions."""
        paths = [
            f"{self.path}/batch={batch_id}/{_PERIOD_COLUMN}={period}"
            for period, batch_id in partitions
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


class HourlyIndex:
    """An index for looking up rows of an append-only folder by hour.

    Every `fold_every` batches, the new rows are projected to `schema` and compacted into hourly
    partitions under `path`. A lookup scans only the requested hours and the uncompacted batches.
    """

    def __init__(
        self,
        folder: BatchFolder,
        time: str,
        path: str,
        schema: str | None = None,
        fold_every: int = 10,
    ):
        self.folder = folder
        self.time = time
        self.fold_every = fold_every
        self._hourly = TimePartitionedFolder(
            folder.spark, path, schema or folder.schema, time, HOUR
        )
        self.columns = BatchFolder(folder.spark, path, self._hourly.schema).columns

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to the folder and read it back, compacting into the index when due."""
        written_df = self.folder.append(df, batch_id)
        pending_ids = self._unfolded(before=batch_id + 1)
        if len(pending_ids) >= self.fold_every:
            self._hourly.write(
                self.folder.read_batches(pending_ids).select(*self.columns),
                batch_id,
                self.columns,
            )
        return written_df

    def within(self, hours: Hours, before: int | None = None) -> DataFrame:
        """Read the rows within `hours`, optionally only from batches preceding `before`."""
        compaction_ids = self._hourly.batch_ids(before)
        compacted_df = self._hourly.read(
            (hour, batch_id)
            for batch_id in compaction_ids
            for hour in self._hourly.periods(batch_id, hours)
        )
        pending_df = self.folder.read_batches(self._unfolded(before)).select(
            *self.columns
        )
        return pending_df.unionByName(compacted_df).filter(hours.hold(self.time))

    def _unfolded(self, before: int | None) -> list[int]:
        last_compaction_id = max(self._hourly.batch_ids(before), default=-1)
        return [
            batch_id
            for batch_id in self.folder.batch_ids(before)
            if batch_id > last_compaction_id
        ]
