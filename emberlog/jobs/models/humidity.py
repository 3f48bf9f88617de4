"""Imputation of missing humidity values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from emberlog.functions import zero_if_null
from emberlog.functions.time import DAY, period_index
from emberlog.jobs.telemetry import plausible_temperature, read_readings
from emberlog.operators.joins import LookupTable
from emberlog.operators.records import POSITION_COLUMNS


def estimate_humidity(training: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `estimated_humidity` to `readings`; it is null only if `training` has no humidity values.

    The linear model adjusts each device's mean humidity by a shared slope times the deviation from
    the device's mean temperature. Unseen devices fall back to the overall mean.
    All sums are exact, so the estimates do not depend on partitioning.
    """
    humidity = _clamp_percent(col("humidity"))
    temperature = plausible_temperature()
    paired_humidity = when(temperature.isNotNull(), humidity)
    device_stats = (
        training.dropna(subset="humidity")
        .groupBy("record_key")
        .agg(
            count("*").alias("examples"),
            F.sum(humidity).alias("humidity_sum"),
            try_divide(F.sum(temperature), count(temperature)).alias(
                "usual_temperature"
            ),
            _centred_product_sum(temperature, temperature).alias("variation"),
            _centred_product_sum(temperature, paired_humidity).alias("covariation"),
        )
    )
    device_lookup = LookupTable(device_stats, ["record_key"])
    overall_mean, slope = device_lookup.table.agg(
        try_divide(F.sum("humidity_sum"), F.sum("examples")),
        try_divide(
            F.sum("covariation").cast("double"), F.sum("variation").cast("double")
        ),
    ).first()
    mean_humidity = coalesce(col("humidity_sum") / col("examples"), lit(overall_mean))
    deviation = zero_if_null(temperature - col("usual_temperature"))
    estimate = _clamp_percent(mean_humidity + (slope or 0) * deviation).alias(
        "estimated_humidity"
    )
    return device_lookup.join(readings, "left").select(*readings.columns, estimate)


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute humidity for readings that lack it, such as those written with the first schema version.

    The latest UTC day is held out of training, and all its readings are scored to evaluate the model.
    """
    readings = read_readings(spark, data_dir).select(
        *POSITION_COLUMNS,
        "record_key",
        "temperature",
        "humidity",
        period_index("record_time", DAY).alias("day")
    )
    is_holdout = col("day") == readings.agg(F.max("day")).first()[0]
    readings_to_score = readings.filter(is_holdout | col("humidity").isNull())
    return estimate_humidity(readings.filter(~is_holdout), readings_to_score).drop(
        "temperature", "day"
    )


def _clamp_percent(value: Column) -> Column:
    return when(value < 0, 0).when(value > 100, 100).otherwise(value)


def _centred_product_sum(left: Column, right: Column) -> Column:
    """Sum (left - mean(left)) * (right - mean(right)) for integer columns that are null in the same rows."""
    correction = try_divide(F.sum(left).cast("double") * F.sum(right), count(left))
    return (F.sum(left * right) - correction).cast("decimal(28,6)")
