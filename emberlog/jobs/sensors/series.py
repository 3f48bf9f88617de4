"""Time series analysis of field sensor readings."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    explode,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sin,
    sqrt,
    timestamp_micros,
    unix_micros,
    var_pop,
)

from emberlog.functions import floor_div, is_finite
from emberlog.functions.time import DAY, HOUR, to_micros, period_index, utc_date
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.joins import lookup_join
from emberlog.sources.tables import read_table

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Minimum number of distinct hours of the day with readings needed to fit a sensor's daily cycle.
_MIN_HOURS_OF_DAY = 8


def sensor_resample(
    spark: SparkSession, data_dir: str, fill_limit_hours: int = 6
) -> DataFrame:
    """Resample sensor temperatures hourly, forward-filling values less than `fill_limit_hours` old.

    Readings are first reduced to the latest per hour, so the size of each sensor's sort is bounded
    by the time range rather than by its reporting frequency.
    """
    ceil_hour = -floor_div(-unix_micros("read_time"), to_micros(HOUR))
    readings = _read_temperatures(spark, data_dir).withColumn("hour", ceil_hour)
    hourly = latest_by_key(
        readings, ["sensor_id", "hour"], ["read_time", "temperature"]
    )
    next_reading_hour = lead("hour").over(
        Window.partitionBy("sensor_id").orderBy("hour")
    )
    grid_time = timestamp_micros(col("hour") * to_micros(HOUR)).alias("grid_time")
    return (
        hourly.withColumn(
            "end", least(next_reading_hour, col("hour") + fill_limit_hours)
        )
        .withColumn("hour", explode(sequence("hour", col("end") - 1)))
        .select("sensor_id", grid_time, "read_time", "temperature")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of sensor temperature and humidity, as a basis for alert ranges."""
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        read_table(spark, data_dir, "sensor_readings")
        .unpivot("read_time", ["temperature", "humidity"], "metric", "value")
        .filter(is_finite("value"))
        .groupBy("metric", utc_date("read_time").alias("reading_date"))
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("metric", "reading_date", "value_count", *quantiles)
    )


def sensor_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = 3, min_degrees: float = 1
) -> DataFrame:
    """Detect anomalies relative to each sensor's daily cycle, which fixed thresholds would miss.

    A reading is flagged if its absolute residual exceeds both `deviations` times the sensor's
    RMS residual and `min_degrees`.
    """
    angle = (
        2
        * math.pi
        * pmod(unix_micros("read_time"), lit(to_micros(DAY)))
        / to_micros(DAY)
    )
    readings = _read_temperatures(spark, data_dir)
    features = {"sine": sin(angle), "cosine": cos(angle)}
    cycles = _fit_daily_cycles(readings.distinct().withColumns(features))
    expected = col("a") + col("b") * features["sine"] + col("c") * features["cosine"]
    tolerance = greatest(deviations * col("residual_rms"), lit(min_degrees))
    return (
        lookup_join(readings, cycles, ["sensor_id"])
        .select(*readings.columns, expected.alias("expected"), "residual_rms")
        .filter(F.abs(col("temperature") - col("expected")) > tolerance)
        .distinct()
    )


def _fit_daily_cycles(readings: DataFrame) -> DataFrame:
    """Fit temperature = a + b * sine + c * cosine per sensor, by least squares from covariances."""
    hour_of_day = pmod(period_index("read_time", HOUR), lit(24)).cast("int")
    moments = readings.groupBy("sensor_id").agg(
        bit_count(bit_or(call_function("shiftleft", lit(1), hour_of_day))).alias(
            "hours"
        ),
        *[avg(name).alias(name) for name in ("sine", "cosine", "temperature")],
        var_pop("sine").alias("ss"),
        var_pop("cosine").alias("cc"),
        var_pop("temperature").alias("tt"),
        covar_pop("sine", "cosine").alias("sc"),
        covar_pop("sine", "temperature").alias("st"),
        covar_pop("cosine", "temperature").alias("ct"),
    )
    ss, cc, tt, sc, st, ct = map(col, ("ss", "cc", "tt", "sc", "st", "ct"))
    determinant = ss * cc - sc * sc
    b = (st * cc - ct * sc) / determinant
    c = (ct * ss - st * sc) / determinant
    a = col("temperature") - b * col("sine") - c * col("cosine")
    residual_rms = sqrt(greatest(tt - b * st - c * ct, lit(0.0)))
    return moments.filter(col("hours") >= _MIN_HOURS_OF_DAY).select(
        "sensor_id",
        a.alias("a"),
        b.alias("b"),
        c.alias("c"),
        residual_rms.alias("residual_rms"),
    )


def _read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings")
    return readings.filter(is_finite("temperature")).select(
        "sensor_id", "read_time", "temperature"
    )
