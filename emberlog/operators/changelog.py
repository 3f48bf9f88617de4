"""Reconstruct table state from a changelog of upserts and deletes.

Always select the latest record before dropping tombstones; otherwise deleted keys reappear.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from emberlog.functions import all_of, alias_columns
from emberlog.operators.records import drop_null_keys


def _select_row_by_key(
    selector: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = selector(struct(*value_columns), struct(*order_by)).alias("_picked")
    grouped = df.groupBy(*keys).agg(selected_row, *alias_columns(aggregates))
    return grouped.select(*keys, "_picked.*", *aggregates).select(
        *df.columns, *aggregates
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus any `aggregates` over all of the key's rows.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the
    shuffle. On a stream in update mode, it emits the current row for each key in the micro-batch.
    """
    return _select_row_by_key(max_by, df, keys, order_by, aggregates)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return _select_row_by_key(min_by, df, keys, order_by, {})


def latest_per_partition(records: DataFrame) -> DataFrame:
    """Return the latest record per key and log partition, dropping records with a null key."""
    return latest_by_key(
        drop_null_keys(records), ["record_key", "log_partition"], ["log_offset"]
    )


def latest_across_partitions(candidates: DataFrame) -> DataFrame:
    """Deduplicate the output of `latest_per_partition` by key, and add `partition_count`.

    Offsets are not comparable across partitions, so records are ordered by record time.
    """
    return latest_by_key(
        candidates,
        ["record_key"],
        ["record_time", "log_partition"],
        partition_count=count("*"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each key in a topic, which may be a tombstone."""
    return latest_across_partitions(latest_per_partition(records))


def change_feed_to_changelog(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a change data capture (CDC) feed to keyed rows with `log_position` and `is_deleted`.

    `feed` has `log_position`, `op`, and the row images `old_row` and `new_row`. An update that
    changes the primary key emits both a delete and an upsert; a single change never emits two rows
    for the same key. Images with a null key column and unknown operations are dropped.
    """

    def has_key(image: str) -> Column:
        return all_of(col(image)[key].isNotNull() for key in keys)

    def get_key(image: str) -> Column:
        return struct(*[col(image)[key].alias(key) for key in keys])

    is_upsert = col("op").isin("c", "r", "u") & has_key("new_row")
    is_overwrite = is_upsert & (get_key("old_row") == get_key("new_row"))
    is_delete = col("op").isin("u", "d") & has_key("old_row") & ~is_overwrite
    changes = array(
        when(is_delete, col("old_row").withField("is_deleted", lit(True))),
        when(is_upsert, col("new_row").withField("is_deleted", lit(False))),
    )
    return feed.select("log_position", inline(changes)).dropna(subset="is_deleted")
