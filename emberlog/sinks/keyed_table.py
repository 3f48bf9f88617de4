"""A merge-on-read Parquet table maintained by streaming upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberlog import storage
from emberlog.functions.time import DAY
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.hours import Hours
from emberlog.operators.joins import null_safe_anti_join
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.periods import TimePartitionedFolder

IS_DELETED = "is_deleted"


class KeyedTable:
    """A table with one row per key, stored as per-batch changes plus periodic snapshots.

    Each micro-batch writes only its changes, and a read merges at most `snapshot_every` batches of
    changes into a snapshot. The changes folder also serves as the table's changelog.

    If `time` names one of the key columns, snapshots rewrite only the changed daily partitions and
    reads are pruned to the requested days. Snapshots are sorted by the last key column first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 25,
        time: str | None = None,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.time = time
        self.changes = BatchFolder(spark, path, f"{schema}, {IS_DELETED} boolean")
        self.snapshots = TimePartitionedFolder(
            spark, f"{path}/_snapshots", self.changes.schema, time, DAY
        )
        self._own_snapshots: list[int] = []

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot. Do nothing if the table has already been written to."""
        if self.is_new():
            snapshot_df = df.withColumn(IS_DELETED, lit(False)).select(
                *self.changes.columns
            )
            self.snapshots.write(snapshot_df, -1, reversed(self.keys))

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no snapshots or changes, optionally prior to batch `before`."""
        return not self.snapshots.batch_ids(before) and not self.changes.batch_ids(
            before
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `changes_df` (one row per key) and read it back. A true `is_deleted` deletes the key."""
        if IS_DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(IS_DELETED, lit(False))
        written_df = self.changes.append(changes_df, batch_id)
        if len(self._since_snapshot(before=batch_id + 1)) >= self.snapshot_every:
            self._take_snapshot(batch_id)
        return written_df

    def swap(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in `old_df` with `new_df`, which may have different keys.

        Rows present in both produce no change record.
        """
        deletes_df = null_safe_anti_join(old_df, new_df, self.keys).withColumn(
            IS_DELETED, lit(True)
        )
        upserts_df = null_safe_anti_join(
            new_df.select(*old_df.columns), old_df, old_df.columns
        ).withColumn(IS_DELETED, lit(False))
        self.merge(
            upserts_df.unionByName(
                deletes_df.select(*self.keys, IS_DELETED), allowMissingColumns=True
            ),
            batch_id,
        )

    def read(self, before: int | None = None, hours: Hours | None = None) -> DataFrame:
        """Read the table, optionally as of the start of batch `before` and filtered to `hours`."""
        df = self._with_deletes(before, hours).filter(~col(IS_DELETED)).drop(IS_DELETED)
        return df if hours is None else df.filter(hours.hold(self.time))

    def read_overlapping(
        self, before: int | None, hours: Hours, start_column: str
    ) -> DataFrame:
        """Read rows whose interval from `start_column` to `time` overlaps `hours`, pruning earlier days."""
        return self.read(before, hours.onwards()).filter(
            hours.overlap(start_column, self.time)
        )

    def _since_snapshot(self, before: int | None) -> list[int]:
        last_snapshot_id = max(self.snapshots.batch_ids(before), default=-1)
        return [
            batch_id
            for batch_id in self.changes.batch_ids(before)
            if batch_id > last_snapshot_id
        ]

    def _newest_snapshots(
        self, before: int | None, hours: Hours | None = None
    ) -> dict[int, int]:
        """Map each daily partition to the ID of the latest snapshot that contains it."""
        snapshot_ids = self.snapshots.batch_ids(before)
        return {
            day: snapshot_id
            for snapshot_id in snapshot_ids
            for day in self.snapshots.periods(snapshot_id, hours)
        }

    def _with_deletes(self, before: int | None, hours: Hours | None) -> DataFrame:
        """Read the days overlapping `hours`, with recent tombstones so emptied days stay in a snapshot."""
        pending_ids = self._since_snapshot(before)
        changes_df = self.changes.read_batches(pending_ids)
        if len(pending_ids) > 1:
            changes_df = latest_by_key(changes_df, self.keys, ["batch"])
        snapshot_df = self.snapshots.read(
            self._newest_snapshots(before, hours).items()
        ).filter(~col(IS_DELETED))
        return changes_df.drop("batch").unionByName(
            null_safe_anti_join(snapshot_df, changes_df, self.keys)
        )

    def _take_snapshot(self, batch_id: int) -> None:
        changes_df = self.changes.read_batches(self._since_snapshot(batch_id + 1))
        changed_hours = None if self.time is None else Hours.of(changes_df, self.time)
        was_written = self.snapshots.write(
            self._with_deletes(batch_id + 1, changed_hours),
            batch_id,
            reversed(self.keys),
        )
        # This batch may still be replayed, so retain the snapshots it started from.
        retained_ids = set(self._newest_snapshots(before=batch_id).values())
        for expired_id in set(self._own_snapshots) - retained_ids:
            storage.remove_own_folder(
                self.snapshots.spark, f"{self.snapshots.path}/batch={expired_id}"
            )
        self._own_snapshots = [
            *retained_ids.intersection(self._own_snapshots),
            *[batch_id] * was_written,
        ]
