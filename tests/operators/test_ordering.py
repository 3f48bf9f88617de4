"""Running values over sliced groups equal those of a walk through each whole group."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from emberlog.operators.ordering import (
    SLICE_COLUMN,
    Ordering,
    highest,
    nearest,
    offset_order,
    sampled_order,
    total,
    with_running_aggregates,
)
from tests.support.tables import collect_tuples

ORDERINGS = {
    "whole groups": lambda rows: Ordering(["key"], ["log_offset"]),
    "offset slices": lambda rows: offset_order("key"),
    "sampled slices": lambda rows: sampled_order(rows, ["key"], ["log_offset"]),
}


@pytest.mark.parametrize("slicing", ORDERINGS)
def test_running_values_match_a_plain_walk(splitting, slicing):
    draw = random.Random(3)
    values = [*range(-9, 10), *[None] * 38]
    rows = [
        (draw.choice(["hot", "hot", "", f"rare{offset}"]), offset, draw.choice(values))
        for offset in sorted(draw.sample(range(-100_000, 2_000_000), 300))
    ]
    frame = splitting.createDataFrame(rows, "key string, log_offset bigint, value int")
    result = with_running_aggregates(
        frame,
        ORDERINGS[slicing](frame),
        **{each.__name__: each("value") for each in (highest, total, nearest)},
        **{
            f"{each.__name__}_ahead": each("value", ahead=True)
            for each in (highest, total, nearest)
        },
    )

    def walk(key, others):
        values = [
            value
            for other_key, _, value in others
            if other_key == key and value is not None
        ]
        return max(values, default=None), sum(values), values[-1] if values else None

    expected = [
        (*row, *walk(row[0], rows[:at]), *walk(row[0], rows[:at:-1]))
        for at, row in enumerate(rows)
    ]
    assert collect_tuples(result) == sorted(expected)


def test_a_hot_group_is_split_even_if_all_of_its_rows_share_one_instant(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    rows = spark.range(6_000_000).select(
        key.alias("key"), timestamp_seconds(lit(0)).alias("time"), "id"
    )
    ordering = sampled_order(rows, ["key"], ["time", "id"])
    slices = (
        ordering.with_slice(rows.filter(ordering.is_cut()))
        .groupBy(SLICE_COLUMN)
        .count()
    )
    sizes = Counter(dict(slices.collect()))
    assert sizes.total() == 2_000_000
    assert max(sizes.values()) < 6_000_000 / 16


def test_small_groups_are_left_whole(spark):
    rows = spark.range(500_000).withColumn("key", col("id") % 50_000)
    assert sampled_order(rows, ["key"], ["id"]) == Ordering(["key"], ["id"])
