"""Sessionization of events by inactivity gap."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from emberlog.functions.time import period_index, shift_time


@dataclass(frozen=True)
class Sessions:
    """Session windows per `key`. A session ends after inactivity strictly longer than `gap`.

    Each session row has the key, `first_time`, `last_time` and the columns in `totals`, which maps
    each column to an aggregate (such as sum or max) applied to both events and partial sessions.
    """

    key: str
    gap: timedelta
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def fragments(self, events: DataFrame, time_col: str) -> DataFrame:
        """Pre-aggregate events into one partial session per key and time bucket of width `gap`.

        Events in the same bucket always share a session. The output per key is bounded by the time
        range regardless of the event count, so it is safe to `merge` in one task.
        """
        partial_sessions = events.withColumns(
            {"first_time": col(time_col), "last_time": col(time_col)}
        )
        return self._combine(partial_sessions, period_index(time_col, self.gap))

    def merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are at most `gap` apart."""
        window = Window.partitionBy(self.key).orderBy("first_time")
        prev_max_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partial_sessions.withColumn(
            "_opens", col("first_time") > shift_time(prev_max_end, self.gap)
        )
        return self._combine(flagged_df, count_if("_opens").over(window))

    def of(self, events: DataFrame, time_col: str) -> DataFrame:
        """Sessionize a complete table of events."""
        return self.merge(self.fragments(events, time_col))

    def _combine(self, partial_sessions: DataFrame, group_id: Column) -> DataFrame:
        return (
            partial_sessions.withColumn("_group", group_id)
            .groupBy(self.key, "_group")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in self.totals.items()
                ],
            )
            .drop("_group")
        )
