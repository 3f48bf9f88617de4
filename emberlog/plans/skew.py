"""Skew detection: find hot groups that are too large for one task.

The small sample affects only how work is distributed across tasks. Results never depend on it.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, rand, unix_micros, when, xxhash64
from pyspark.sql.types import TimestampType

from emberlog.functions import map_lookup

# Session setting: the approximate row count below which a group is never split.
SLICE_ROWS_SETTING = "spark.emberlog.skew.sliceRows"
_DEFAULT_SLICE_ROWS = 32_768
_SAMPLES_PER_TASK = 16
_MIN_HOT_GROUP_SAMPLES = 3


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a group may be split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys to a fixed-size group ID. A collision only causes an unnecessary split."""
    return xxhash64(*keys)


def numeric_sort_key(df: DataFrame, order: Sequence[str]) -> Column:
    """Encode the integer and timestamp columns in `order` as an order-preserving bigint array."""
    numeric_cols = [
        unix_micros(name) if df.schema[name].dataType == TimestampType() else col(name)
        for name in order
    ]
    return array(*numeric_cols).cast("array<bigint>")


def sample_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> dict[int, list[list[int]]]:
    """Map each hot group's `group_hash` to the `numeric_sort_key` values of its sampled rows.

    The sample holds at most 16 rows per shuffle partition, distributed in proportion to group size.
    A group is hot if it would fill at least half of an average partition.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        df.select(*keys, *order)
        .sample(1 / get_slice_rows(spark), seed=1)
        .select(
            group_hash(keys), numeric_sort_key(df, order), rand(seed=2).alias("draw")
        )
        .orderBy("draw")
        .limit(_SAMPLES_PER_TASK * num_partitions)
        .collect()
    )
    samples_by_group = defaultdict(list)
    for group, sort_key, _ in sample:
        samples_by_group[group].append(sort_key)
    min_samples = max(_MIN_HOT_GROUP_SAMPLES, len(sample) / num_partitions / 2)
    return {
        group: sort_keys
        for group, sort_keys in samples_by_group.items()
        if len(sort_keys) >= min_samples
    }


def salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's group: scaled to its size in `df` if hot, else 1."""
    sample_counts = Counter(
        {group: len(samples) for group, samples in sample_hot_groups(df, keys).items()}
    )
    num_buckets = map_lookup(
        dict(sample_counts.most_common()), group_hash(keys), "map<bigint,int>"
    )
    return when(group_hash(keys).isin(*sample_counts), num_buckets).otherwise(1)
