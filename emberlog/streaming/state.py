"""Streaming state stored in tables and combined with each micro-batch using regular joins and windows.

Simple aggregations use Spark's state store. Most jobs that use this module depend on record order
or on records adjacent in time. Spark's stateful operators send all rows for a key to one task,
whereas a micro-batch processed as a table can be split across tasks regardless of key skew.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from emberlog import storage
from emberlog.operators.hours import Hours
from emberlog.operators.joins import null_safe_semi_join, null_safe_anti_join
from emberlog.operators.sessions import Sessions
from emberlog.plans.lineage import cached
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex

IS_CARRIED = "is_carried"
OUT_OF_ORDER_MESSAGE = (
    "a later delivery must continue the offset order of each log partition"
)


@dataclass(frozen=True)
class BatchMetadataStore:
    """Stores a small JSON value for each micro-batch, such as its end offsets."""

    spark: SparkSession
    path: str

    def before(self, batch_id: int, default: Any) -> Any:
        """Return the value of the latest batch before `batch_id`, or `default` if there is none."""
        earlier_ids = [
            saved_id
            for saved_id in storage.list_partition_numbers(
                self.spark, self.path, "batch"
            )
            if saved_id < batch_id
        ]
        return (
            json.loads(
                storage.read_text(self.spark, f"{self.path}/batch={earlier_ids[-1]}")
            )
            if earlier_ids
            else default
        )

    def save(self, value: Any, batch_id: int) -> Any:
        """Store a batch's value and return it. On replay, return the originally stored value."""
        file_path = f"{self.path}/batch={batch_id}"
        if storage.exists(self.spark, file_path):
            return json.loads(storage.read_text(self.spark, file_path))
        storage.write_text(self.spark, file_path, json.dumps(value))
        return value


def deduplicate_batch(
    batch: DataFrame, seen_index: HourlyIndex, batch_id: int
) -> DataFrame:
    """Return the distinct rows of a batch that earlier batches have not added to `seen_index`.

    Rows are matched on the columns of `seen_index`, searching only the hours the batch covers.
    Duplicates are combined before the shuffle and, unlike with a watermark, may arrive arbitrarily late.
    """
    distinct_df = batch.distinct()
    if not seen_index.folder.batch_ids(before=batch_id):
        return distinct_df
    return null_safe_anti_join(
        distinct_df,
        seen_index.within(Hours.of(batch, seen_index.time), before=batch_id),
        seen_index.columns,
    )


def prepend_carried_rows(carried_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch with one carried-over row per group that summarises the group's earlier records.

    Running aggregates over the result then continue from the previous batch.
    """
    return batch.withColumn(IS_CARRIED, lit(False)).unionByName(
        carried_df.withColumn(IS_CARRIED, lit(True)), allowMissingColumns=True
    )


def drop_carried_rows(df: DataFrame, has_predecessor: Column) -> DataFrame:
    """Drop the rows added by `prepend_carried_rows`. Fail on out-of-order input to avoid wrong results."""
    keep_condition = when(~col(IS_CARRIED), True).when(
        has_predecessor, raise_error(OUT_OF_ORDER_MESSAGE)
    )
    return df.filter(keep_condition).drop(IS_CARRIED)


def merge_sessions(
    table: KeyedTable,
    sessions: Sessions,
    events: DataFrame,
    time_column: str,
    batch_id: int,
) -> None:
    """Merge a batch of events into a session table keyed by the session key and `last_time`.

    Only stored sessions that the batch could affect are rewritten. A late event may merge two sessions.
    """
    if table.is_new(before=batch_id):
        table.merge(sessions.of(events, time_column), batch_id)
        return
    overlapping_sessions = table.read_overlapping(
        batch_id, Hours.of(events, time_column, margin=sessions.gap), "first_time"
    )
    affected_sessions = null_safe_semi_join(
        overlapping_sessions, events.select(sessions.key).distinct(), [sessions.key]
    )
    with cached(
        sessions.merge(
            sessions.fragments(events, time_column).unionByName(affected_sessions)
        )
    ) as merged_sessions:
        table.swap(affected_sessions, merged_sessions, batch_id)
