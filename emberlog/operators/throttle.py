"""Rate limiting to at most one record per key in any interval of a given length.

Whether a record is kept depends on the last kept record, a chain that no window function can
express. Keys with few records are scanned sequentially in one bounded array. For hot keys, a scan
of a bounded summary first prunes the time buckets that cannot contain a kept record. Each remaining
record becomes a row pointing to its successor, the record that would be kept next. The chain from
the first record is then resolved by pointer doubling, using joins distributed across all tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from emberlog.functions import floor_div
from emberlog.functions.time import to_micros
from emberlog.operators.joins import LookupTable, salted_join
from emberlog.operators.ordering import (
    highest,
    nearest,
    sampled_order,
    total,
    with_running_aggregates,
)
from emberlog.plans.lineage import materialize
from emberlog.plans.skew import get_slice_rows

_CELLS_PER_KEY = 4096


def throttle(
    records: DataFrame,
    keys: Sequence[str],
    interval: timedelta,
    weight: Column | None = None,
) -> DataFrame:
    """Keep each key's first record, then each record at least `interval` after the last one kept.

    Records are processed in `log_offset` order, with `record_time` as the event time. The added `rank`
    column counts the key's preceding records, kept or not, weighted by `weight` (1 by default).
    """
    if interval <= timedelta(0):
        raise ValueError("the wait must be positive")
    keys = list(keys)
    ranked_df = with_running_aggregates(
        records,
        sampled_order(records, keys, ["log_offset"]),
        rank=total(lit(1) if weight is None else weight),
        _newest=highest("record_time"),
    )
    # Only records newer than all preceding ones can be kept. Their times strictly increase with offset.
    is_newest = col("_newest").isNull() | (col("record_time") > col("_newest"))
    candidates = materialize(
        ranked_df.filter(is_newest).withColumn("_at", unix_micros("record_time"))
    )
    timestamps = candidates.select(
        *keys, "_at", col("_newest").isNull().alias("_passes")
    )

    bucket_width = floor_div(F.max("_at") - F.min("_at"), _CELLS_PER_KEY) + 1
    key_stats = timestamps.groupBy(*keys).agg(
        count("*").alias("_count"), bucket_width.alias("_width")
    )
    hot_keys = LookupTable(
        key_stats.filter(col("_count") > get_slice_rows(records.sparkSession)), keys
    )
    accepted_df = _throttle_sequentially(
        hot_keys.join(timestamps, "left").filter(col("_count").isNull()),
        keys,
        to_micros(interval),
    )
    if not hot_keys.table.isEmpty():
        hot_candidates = _prune_candidates(
            hot_keys.join(timestamps), keys, to_micros(interval)
        ).select(*timestamps.columns)
        accepted_df = accepted_df.union(
            _throttle_by_pointer_doubling(
                materialize(hot_candidates), keys, to_micros(interval)
            )
        )
    return (
        LookupTable(accepted_df, [*keys, "_at"])
        .join(candidates)
        .select(*records.columns, "rank")
    )


def _throttle_sequentially(
    timestamps: DataFrame, keys: list[str], interval_us: int
) -> DataFrame:
    """Return the accepted `_at` timestamps, for keys whose timestamps fit in one array."""

    def append_if_due(acc: Column, ts: Column) -> Column:
        return when(ts < try_element_at(acc, lit(-1)) + interval_us, acc).otherwise(
            array_append(acc, ts)
        )

    accepted = aggregate(
        sort_array(collect_list("_at")), array().cast("array<bigint>"), append_if_due
    )
    return (
        timestamps.groupBy(*keys)
        .agg(accepted.alias("_taken"))
        .select(*keys, explode("_taken").alias("_at"))
    )


def _prune_candidates(
    timestamps: DataFrame, keys: list[str], interval_us: int
) -> DataFrame:
    """Filter timestamps to the time buckets, each `_width` long, that may contain an accepted record.

    Each bucket's minimum and maximum timestamps are used to simulate the earliest and latest possible
    chains. These bound the actual chain, so buckets where their step counts stay equal are pruned.
    """

    def make_state(
        early_due: Column, late_due: Column, lead: Column, bucket_ids: Column
    ) -> Column:
        return struct(
            early_due.alias("early"),
            late_due.alias("late"),
            lead.alias("lead"),
            bucket_ids.alias("kept"),
        )

    def update_state(state: Column, bucket: Column) -> Column:
        first, last = bucket["first"], bucket["last"]
        early_advances = last >= state["early"]
        late_advances = last >= state["late"]
        lead = state["lead"] + early_advances.cast("int")
        return make_state(
            when(
                early_advances, greatest(state["early"], first) + interval_us
            ).otherwise(state["early"]),
            when(first >= state["late"], first + interval_us)
            .when(late_advances, last + interval_us)
            .otherwise(state["late"]),
            lead - late_advances.cast("int"),
            when(lead > 0, array_append(state["kept"], bucket["_cell"])).otherwise(
                state["kept"]
            ),
        )

    # A bucket wider than the interval could hold two accepted records, so such keys are not pruned.
    is_prunable = col("_width") <= interval_us
    bucketed_df = timestamps.withColumn("_cell", col("_at") - pmod("_at", "_width"))
    buckets = (
        bucketed_df.filter(is_prunable)
        .groupBy(*keys, "_cell")
        .agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    )
    initial_state = make_state(
        lit(-(2**63)), lit(-(2**63)), lit(0), array().cast("array<bigint>")
    )
    final_state = aggregate(
        sort_array(collect_list(struct("_cell", "first", "last"))),
        initial_state,
        update_state,
    )
    candidate_buckets = buckets.groupBy(*keys).agg(final_state["kept"].alias("cells"))
    candidate_buckets = candidate_buckets.select(
        *keys, explode("cells").alias("_cell"), lit(True).alias("_kept")
    )
    return (
        LookupTable(candidate_buckets, [*keys, "_cell"])
        .join(bucketed_df, "left")
        .filter(col("_kept") | ~is_prunable)
    )


def _throttle_by_pointer_doubling(
    timestamps: DataFrame, keys: list[str], interval_us: int
) -> DataFrame:
    """Return the accepted `_at` timestamps, for keys with any number of records.

    After n iterations, the first 2^n timestamps of a chain are marked and `_next` points 2^n steps ahead.
    """
    pointers = materialize(_with_successors(timestamps, keys, interval_us))
    while not (
        targets := pointers.filter("_passes").select(*keys, "_next").dropna()
    ).isEmpty():
        marked_df = targets.select(
            *keys, col("_next").alias("_at"), lit(True).alias("_marked")
        )
        next_hops = pointers.select(
            *keys, col("_at").alias("_next"), col("_next").alias("_further")
        )
        doubled_df = salted_join(pointers, next_hops, [*keys, "_next"], "left").join(
            marked_df, [*keys, "_at"], "left"
        )
        is_accepted = coalesce("_marked", "_passes").alias("_passes")
        pointers = materialize(
            doubled_df.select(*keys, "_at", is_accepted, col("_further").alias("_next"))
        )
    return pointers.filter("_passes").select(*keys, "_at")


def _with_successors(
    timestamps: DataFrame, keys: list[str], interval_us: int
) -> DataFrame:
    """Add `_next`, the key's first timestamp at least `interval_us` later, by interleaving probe rows."""
    ts = col("_at")
    probe = struct((ts + interval_us).alias("_time"), lit(0).alias("_is_instant"))
    event = struct(ts.alias("_time"), lit(1).alias("_is_instant"))
    timeline = timestamps.select("*", inline(array(probe, event)))
    next_ts = nearest(when(col("_is_instant") == 1, ts), ahead=True)
    linked_df = with_running_aggregates(
        timeline, sampled_order(timeline, keys, ["_time", "_is_instant"]), _next=next_ts
    )
    return linked_df.filter(col("_is_instant") == 0).drop("_time", "_is_instant")
