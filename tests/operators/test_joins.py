"""Tests that joins optimised to avoid skew and row explosion match their naive equivalents."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from emberlog.operators.joins import (
    BROADCAST_BYTES_SETTING,
    LookupTable,
    asof_join,
    count_following_events,
)
from tests.support.tables import timestamp_at, collect_tuples

TIMED_SCHEMA = "record_key string, record_time timestamp, log_offset bigint, value int"


def timed_rows(seed, num_rows):
    rng = random.Random(seed)
    keys = ["hot", "hot", "", f"rare{seed}"]
    return [
        (
            rng.choice(keys),
            timestamp_at(rng.randrange(-20, 20)),
            offset,
            rng.randrange(3),
        )
        for offset in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(splitting, how):
    facts_df = splitting.createDataFrame(
        [*timed_rows(1, 200), (None, timestamp_at(0), 0, 0)], TIMED_SCHEMA
    )
    dim_df = splitting.createDataFrame(
        [("hot", 1), ("", None), ("unused", 3)], "record_key string, rank int"
    )
    lookup = LookupTable(dim_df, ["record_key"])
    assert not lookup.is_small
    assert collect_tuples(lookup.join(facts_df, how)) == collect_tuples(
        facts_df.join(dim_df, "record_key", how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(splitting):
    splitting.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    splitting.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = splitting.range(8000).withColumn("key", least("id", lit(5)))
    joined_df = LookupTable(splitting.range(9).toDF("key"), ["key"]).join(facts_df)
    partition_sizes = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 8000 / 3


def test_broadcast_threshold_uses_uncompressed_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "100000")
    assert LookupTable(session.range(1000), ["id"]).is_small
    assert not LookupTable(
        session.range(1000).withColumn("text", lit("x" * 1000)), ["id"]
    ).is_small


def test_asof_join_returns_latest_version_at_record_time(splitting):
    records = timed_rows(1, 200)
    versions = timed_rows(2, 40)
    dfs = [
        splitting.createDataFrame(rows, TIMED_SCHEMA) for rows in (records, versions)
    ]
    joined_df = asof_join(*dfs, "current")

    def find_version_offset(key, time):
        candidates = [
            (valid_from, offset)
            for version_key, valid_from, offset, _ in versions
            if version_key == key and valid_from <= time
        ]
        return max(candidates)[1] if candidates else None

    result_df = joined_df.select("log_offset", "current.log_offset").toDF(
        "own", "current"
    )
    assert collect_tuples(result_df) == [
        (offset, find_version_offset(key, time)) for key, time, offset, _ in records
    ]


def test_count_following_events_matches_naive_range_join(splitting):
    anchors = timed_rows(1, 60)
    events = timed_rows(2, 400)
    window_duration = timedelta(seconds=7)
    counts_df = count_following_events(
        splitting.createDataFrame(anchors, TIMED_SCHEMA).drop("value"),
        splitting.createDataFrame(events, TIMED_SCHEMA),
        "value",
        window_duration,
    )
    pair_counts = Counter(
        (offset, value)
        for key, start, offset, _ in anchors
        for event_key, time, _, value in events
        if event_key == key and start <= time < start + window_duration
    )
    totals_df = counts_df.groupBy("log_offset", "value").sum("events")
    assert collect_tuples(totals_df) == sorted(
        (*key, count) for key, count in pair_counts.items()
    )
