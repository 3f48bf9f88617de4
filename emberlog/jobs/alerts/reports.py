"""Batch reports on alerts and unmatched readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    grouping_id,
    lit,
    sequence,
    when,
)

from emberlog.functions import zero_if_null
from emberlog.jobs.telemetry import (
    HIGH_EXCESS,
    RECORD_COLUMNS,
    alert_level,
    degrees_over_threshold,
    read_devices,
    read_readings,
)
from emberlog.operators.joins import asof_join, lookup_join
from emberlog.operators.ordering import (
    nearest,
    sampled_order,
    total,
    with_row_number,
    with_running_aggregates,
)
from emberlog.operators.records import POSITION_COLUMNS, drop_tombstones, drop_null_keys
from emberlog.plans.lineage import materialize
from emberlog.sources.tables import read_table

_TIME_ORDER = ["record_time", *POSITION_COLUMNS]


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive over-threshold readings into episodes.

    An episode has a start, a peak, and a recovery: the first reading back at or below the threshold.
    """
    readings = read_readings(spark, data_dir).select(
        "record_key", *_TIME_ORDER, "temperature"
    )
    ordering = sampled_order(readings, ["record_key"], _TIME_ORDER)
    joined = lookup_join(readings, read_devices(spark, data_dir), ["record_key"])
    is_over = degrees_over_threshold() > 0
    # Gaps and islands: an episode's readings and its recovery share the same count of prior normal readings.
    runs = with_running_aggregates(
        joined,
        ordering,
        calm_before=total((~is_over).cast("int")),
        was_over=nearest(is_over),
    )
    episodes = (
        runs.filter(is_over | col("was_over"))
        .groupBy("record_key", "calm_before")
        .agg(
            F.min("record_time").alias("first_time"),
            F.max(when(is_over, col("record_time"))).alias("last_time"),
            count_if(is_over).alias("readings"),
            F.max(degrees_over_threshold()).alias("peak_excess"),
            F.max(when(~is_over, col("record_time"))).alias("recovered_at"),
        )
        .transform(materialize)
    )
    episode_ordering = sampled_order(episodes, ["record_key"], ["calm_before"])
    return with_row_number(episodes, episode_ordering, "episode_no").select(
        "record_key",
        "episode_no",
        "first_time",
        "last_time",
        "readings",
        "peak_excess",
        alert_level("peak_excess").alias("alert_level"),
        "recovered_at",
    )


def alert_rates_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates by model and firmware, with subtotals per model and a grand total."""
    devices = read_devices(spark, data_dir, "model", "firmware")
    grain = element_at(lit(["firmware", "model", "all"]), 1 + bit_count(grouping_id()))
    return (
        _read_temperature_counts(spark, data_dir)
        .join(devices, "record_key")
        .groupBy("record_key", "model", "firmware")
        .agg(
            F.sum("readings").alias("readings"),
            *_alert_counts(degrees_over_threshold()),
        )
        .rollup("model", "firmware")
        .agg(
            grain.alias("grain"),
            count("*").alias("devices"),
            *[F.sum(name).alias(name) for name in ("readings", "warnings", "highs")],
        )
        .select(
            "grain", "model", "firmware", "devices", "readings", "warnings", "highs"
        )
        .withColumn("alert_rate", (col("warnings") + col("highs")) / col("readings"))
    )


def threshold_what_if(
    spark: SparkSession, data_dir: str, max_shift: int = 5
) -> DataFrame:
    """Count the alerts that would result from shifting all thresholds by up to `max_shift` degrees either way."""
    shifts = explode(sequence(lit(-max_shift), lit(max_shift))).alias("threshold_shift")
    shifted_excess = degrees_over_threshold() - col("threshold_shift")
    counts_by_shift = (
        _read_temperature_counts(spark, data_dir)
        .join(read_devices(spark, data_dir), "record_key")
        .filter(degrees_over_threshold() > -max_shift)
        .select("*", shifts)
        .filter(shifted_excess > 0)
        .groupBy("threshold_shift")
        .agg(
            *_alert_counts(shifted_excess),
            count_distinct("record_key").alias("devices"),
        )
    )
    return (
        spark.range(1)
        .select(shifts)
        .join(counts_by_shift, "threshold_shift", "left")
        .fillna(0)
    )


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings the alert join drops because no device matches at their event time, with a reason."""
    telemetry = read_table(spark, data_dir, "telemetry_log").select(*RECORD_COLUMNS)
    records = drop_tombstones(telemetry, "temperature")
    changes = drop_null_keys(read_table(spark, data_dir, "device_log")).select(
        "record_key",
        "record_time",
        "log_offset",
        col("temperature_threshold").isNull().alias("deletes"),
    )
    record_time = col("record_time")
    lifecycle_times = changes.groupBy("record_key").agg(
        F.min(record_time).alias("first_known"),
        F.min(when(col("deletes"), record_time)).alias("first_deleted"),
    )
    records = lookup_join(records, lifecycle_times, ["record_key"], "left")
    reason = (
        when(col("record_key").isNull(), "no_key")
        .when(col("first_known").isNull(), "unknown")
        .when(record_time < col("first_known"), "not_yet_registered")
    )
    never_matched = records.select(*RECORD_COLUMNS, reason.alias("reason")).dropna(
        subset="reason"
    )
    # Only readings at or after a delete need the more expensive as-of join to the device's history.
    after_delete = records.filter(record_time >= col("first_deleted")).select(
        *RECORD_COLUMNS
    )
    deleted = asof_join(after_delete, changes, "device").filter("device.deletes")
    return never_matched.union(deleted.select(*RECORD_COLUMNS, lit("deleted")))


def _read_temperature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per key and temperature. Even hot keys reduce to a few rows, avoiding join skew."""
    readings = read_readings(spark, data_dir)
    return readings.groupBy("record_key", "temperature").agg(
        count("*").alias("readings")
    )


def _alert_counts(excess: Column) -> list[Column]:
    level_conditions = {
        "warnings": excess.between(1, HIGH_EXCESS - 1),
        "highs": excess >= HIGH_EXCESS,
    }
    return [
        zero_if_null(F.sum(when(condition, col("readings")))).alias(name)
        for name, condition in level_conditions.items()
    ]
