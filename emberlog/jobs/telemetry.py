"""Definitions of readings, devices and alerts shared by the telemetry jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from emberlog.functions import ColumnOrName, as_column
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.records import drop_tombstones, drop_null_keys
from emberlog.sources.tables import read_table

# Readings at or above this temperature are high; those below it are low.
HIGH_TEMPERATURE = 30
# Alerts at least this many degrees over the device's threshold are HIGH; the rest are WARNING.
HIGH_EXCESS = 5
# Temperatures outside this range are sensor glitches, such as -127 and 255.
PLAUSIBLE_TEMPERATURES = (-60, 80)

RECORD_COLUMNS = (
    "log_partition",
    "log_offset",
    "record_key",
    "record_time",
    "device_id",
    "temperature",
)
RECORD_SCHEMA = (
    "log_partition int, log_offset bigint, record_key string, record_time timestamp, "
    "device_id bigint, temperature int"
)


def filter_readings(telemetry: DataFrame) -> DataFrame:
    """Return records with a non-null key and temperature. Resent readings are not deduplicated."""
    return drop_tombstones(drop_null_keys(telemetry), "temperature")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings from the stored telemetry log."""
    return filter_readings(read_table(spark, data_dir, "telemetry_log"))


def plausible_temperature() -> Column:
    """Return the temperature, or null for an out-of-range glitch that would distort a model."""
    return when(col("temperature").between(*PLAUSIBLE_TEMPERATURES), col("temperature"))


def get_current_devices(device_log: DataFrame, *columns: str) -> DataFrame:
    """Return the key, threshold and `columns` of each device's latest change, excluding deleted devices."""
    changes = drop_null_keys(device_log).select(
        "record_key", "log_offset", "temperature_threshold", *columns
    )
    latest = latest_by_key(changes, ["record_key"], ["log_offset"])
    return drop_tombstones(latest, "temperature_threshold").drop("log_offset")


def read_devices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the stored device log and apply `get_current_devices`."""
    return get_current_devices(read_table(spark, data_dir, "device_log"), *columns)


def degrees_over_threshold() -> Column:
    """Return the temperature minus the device's threshold, as a bigint to avoid overflow."""
    return col("temperature").cast("bigint") - col("temperature_threshold")


def alert_level(degrees_over: ColumnOrName) -> Column:
    """Return the alert severity, HIGH or WARNING."""
    return when(as_column(degrees_over) >= HIGH_EXCESS, "HIGH").otherwise("WARNING")
