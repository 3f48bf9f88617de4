"""Incrementally publish an append-only table to a topic by polling a timestamp column."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from emberlog import storage
from emberlog.sinks.folders import BatchFolder


class TimestampPoller:
    """Publishes rows whose timestamp in `column` is after a saved high-water mark, then advances the mark.

    Poll N writes batch N of `topic` and derives its mark from that batch. If the job stops between
    the two steps, the next poll finds the batch and only saves the mark, so no rows are lost or
    duplicated. Late rows with a timestamp at or before the mark are never read, so for a table with
    concurrent writes, `until_micros` should precede any timestamp an open transaction could commit.
    """

    def __init__(self, topic: BatchFolder, marks_path: str, column: str):
        self.topic = topic
        self.marks_path = marks_path
        self.column = column

    def polls(self) -> int:
        """Return the number of polls that have published rows and saved their high-water mark."""
        return len(
            storage.list_partition_numbers(self.topic.spark, self.marks_path, "poll")
        )

    def mark(self) -> int | None:
        """Return the saved high-water mark in epoch microseconds, or None before the first poll."""
        num_polls = self.polls()
        if num_polls == 0:
            return None
        return int(
            storage.read_text(self.topic.spark, f"{self.marks_path}/poll={num_polls}")
        )

    def unread(self, table: DataFrame) -> DataFrame:
        """Return the rows after the high-water mark. The filter is pushed down to the files or database."""
        high_water_mark = self.mark()
        if high_water_mark is None:
            return table
        return table.filter(col(self.column) > timestamp_micros(lit(high_water_mark)))

    def poll(self, table: DataFrame, until_micros: int | None = None) -> bool:
        """Publish unread rows up to and including `until_micros`, and return whether there were any."""
        self._save_pending_mark()
        unread_df = self.unread(table)
        if until_micros is not None:
            unread_df = unread_df.filter(
                col(self.column) <= timestamp_micros(lit(until_micros))
            )
        if unread_df.isEmpty():
            return False
        poll_no = self.polls() + 1
        self.topic.append(unread_df.withColumn("poll_no", lit(poll_no)), poll_no)
        self._save_pending_mark()
        return True

    def catch_up(
        self, table: DataFrame, num_polls: int, settle_seconds: float | None = None
    ) -> None:
        """Publish unread rows in `num_polls` polls, or one per distinct timestamp if there are fewer.

        If `settle_seconds` is set, rows newer than that are left for a later call.
        """
        self._save_pending_mark()
        timestamps = (
            self.unread(table).select(unix_micros(self.column).alias("at")).distinct()
        )
        if settle_seconds is not None:
            timestamps = timestamps.filter(
                col("at") <= int((time.time() - settle_seconds) * 1e6)
            )
        quantiles = [step / num_polls for step in range(1, num_polls)]
        cutoffs, max_timestamp = timestamps.agg(
            percentile_approx("at", quantiles or [1.0]), F.max("at")
        ).first()
        if max_timestamp is not None:
            for cutoff in sorted({*cutoffs, max_timestamp}):
                self.poll(table, cutoff)

    def _save_pending_mark(self) -> None:
        poll_no = self.polls() + 1
        if poll_no in self.topic.batch_ids():
            high_water_mark = (
                self.topic.read_batch(poll_no)
                .agg(unix_micros(F.max(self.column)))
                .first()[0]
            )
            storage.write_text(
                self.topic.spark,
                f"{self.marks_path}/poll={poll_no}",
                str(high_water_mark),
            )
