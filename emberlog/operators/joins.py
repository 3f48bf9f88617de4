"""Joins between a large, skewed event log and its dimension tables."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    equal_null,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from emberlog.functions import all_of
from emberlog.functions.time import period_index, shift_time
from emberlog.operators.ordering import (
    nearest,
    sampled_order,
    total,
    with_running_aggregates,
)
from emberlog.plans.lineage import materialize
from emberlog.plans.sizing import size_in_bytes
from emberlog.plans.skew import salt_count
from emberlog.session import session_defaults

# Session config key for the lookup table broadcast threshold, compared with the measured size in bytes.
BROADCAST_BYTES_SETTING = "spark.emberlog.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


class LookupTable:
    """A table with one row per key, materialized and measured once for reuse across joins.

    Small tables are broadcast. Larger ones use a shuffle join that salts the fact table's hot keys
    and replicates only the lookup rows for those keys. `max_bytes` lowers the session's broadcast
    threshold for this table.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_bytes: float = math.inf
    ):
        threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.keys = list(keys)
        self.table = materialize(table)
        self.is_small = size_in_bytes(self.table) <= min(int(threshold), max_bytes)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup table; `how` is "inner" or "left"."""
        if self.is_small:
            return facts.join(broadcast(self.table), self.keys, how)
        return salted_join(facts, self.table, self.keys, how)


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys in `facts` and replicating their rows in `table`."""
    num_salts = salt_count(facts, keys)
    # Hashing row content and partition id is stable across task retries and also spreads duplicate rows.
    hashable_columns = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = facts.withColumn(
        "_salt", pmod(F.hash(*hashable_columns, spark_partition_id()), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a table with one row per key. See `LookupTable`."""
    return LookupTable(table, keys).join(facts, how)


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return rows.join(
        other_keys, all_of(equal_null(key, f"_other_{key}") for key in keys), how
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join keys have a match in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join keys have no match in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_anti")


def asof_join(records: DataFrame, versions: DataFrame, name: str) -> DataFrame:
    """Add a struct column `name` with the version in effect for each record's key and timestamp.

    Both sides must have a non-null `record_key`, `record_time` and `log_offset`. A version takes effect
    at its own timestamp, and ties go to the highest offset; the struct is null before the first version.
    The inputs are unioned and sorted, then versions are forward-filled, avoiding a many-to-many join.
    """
    value_columns = [
        column
        for column in versions.columns
        if column not in ("record_key", "record_time")
    ]
    timeline = records.withColumn("_side", lit(1)).unionByName(
        versions.select(
            "record_key",
            "record_time",
            "log_offset",
            lit(0).alias("_side"),
            struct(*value_columns).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    ordering = sampled_order(
        timeline, ["record_key"], ["record_time", "_side", "log_offset"]
    )
    joined = with_running_aggregates(timeline, ordering, **{name: nearest("_version")})
    return joined.filter(col("_side") == 1).select(*records.columns, name)


def count_following_events(
    anchors: DataFrame, events: DataFrame, group_col: str, duration: timedelta
) -> DataFrame:
    """Count same-key events in a window of `duration` starting at each anchor, grouped by `group_col`.

    Both sides have `record_key` and `record_time`. The result has the anchor's columns, `group_col`
    and a positive count `events`. An anchor and group may produce two rows, which the caller must sum.

    An interval join would pair every anchor of a hot key with every nearby event. Instead, time is
    bucketed into periods of `duration`, so each window covers the end of one period and the start of the
    next, and both parts are derived from running counts. The cost scales with events + anchors * groups.
    """
    period_keys = ["record_key", "_period"]
    endpoints = array(
        struct(lit(True).alias("_opens"), col("record_time")),
        struct(
            lit(False).alias("_opens"),
            shift_time("record_time", duration).alias("record_time"),
        ),
    )
    period = period_index("record_time", duration).alias("_period")
    bounds = anchors.select(
        "record_key", struct("*").alias("_anchor"), inline(endpoints)
    )
    bounds = bounds.select("*", period)
    candidate_events = lookup_join(
        events.select("record_key", period, group_col, "record_time"),
        bounds.select(*period_keys).distinct(),
        period_keys,
    )
    counts = materialize(
        candidate_events.groupBy(*candidate_events.columns).agg(
            count("*").alias("_count")
        )
    )
    period_totals = counts.groupBy(*period_keys, group_col).agg(
        F.sum("_count").alias("_total")
    )
    # This join has a high fan-out, so stop AQE from coalescing its partitions based on input size.
    with session_defaults(
        bounds.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        probes = materialize(salted_join(bounds, period_totals, period_keys))

    # Sort probes before events with the same timestamp, so windows include their start but not their end.
    timeline = counts.withColumn("_tie", lit(2**31)).unionByName(
        probes.withColumn("_tie", F.hash("_anchor")), allowMissingColumns=True
    )
    ordering = sampled_order(
        timeline, [*period_keys, group_col], ["record_time", "_tie"]
    )
    running_count = col("_head")
    return (
        with_running_aggregates(timeline, ordering, _head=total("_count"))
        .filter(col("_anchor").isNotNull())
        .withColumn(
            "events",
            when(col("_opens"), col("_total") - running_count).otherwise(running_count),
        )
        .filter(col("events") > 0)
        .select("_anchor.*", group_col, "events")
    )
