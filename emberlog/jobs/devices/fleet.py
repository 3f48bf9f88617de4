"""Fleet reports: inactive devices and keys that refer to the same hardware."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from emberlog.functions import zero_if_null
from emberlog.functions.time import HOUR, shift_time, whole_units_between
from emberlog.jobs.telemetry import read_devices, read_readings
from emberlog.operators.components import connected_components
from emberlog.operators.joins import LookupTable, lookup_join
from emberlog.operators.records import drop_null_keys
from emberlog.plans.lineage import materialize
from emberlog.sources.tables import read_table


def silent_devices(
    spark: SparkSession, data_dir: str, quiet_hours: int = 24
) -> DataFrame:
    """Find current devices with no readings, or none within `quiet_hours` of the latest reading overall."""
    readings = read_readings(spark, data_dir)
    last_seen = materialize(
        readings.groupBy("record_key").agg(F.max("record_time").alias("last_seen"))
    )
    is_overdue = shift_time("last_seen", timedelta(hours=quiet_hours)) < col("now")
    silent_hours = whole_units_between("last_seen", "now", HOUR).alias("silent_hours")
    return (
        read_devices(spark, data_dir, "serial", "model")
        .join(last_seen, "record_key", "left")
        .withColumn("now", last_seen.agg(F.max("last_seen")).scalar())
        .filter(col("last_seen").isNull() | is_overdue)
        .select("record_key", "serial", "model", "last_seen", silent_hours)
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that have ever shared a serial number, directly or transitively.

    This traces swapped and re-registered hardware. Each key is linked only to the minimum key of each
    of its serials, so a factory default shared by a million devices produces only a million edges.
    """
    serial = nullif("serial", lit("")).alias("serial")
    device_log = drop_null_keys(read_table(spark, data_dir, "device_log"))
    key_serial_pairs = materialize(device_log.select("record_key", serial).distinct())
    with_serial = key_serial_pairs.dropna(subset="serial")
    serial_owners = LookupTable(
        with_serial.groupBy("serial").agg(F.min("record_key").alias("owner")),
        ["serial"],
    )
    components = connected_components(
        serial_owners.join(with_serial).select("record_key", "owner")
    )
    serial_counts = serial_owners.table.groupBy(
        col("owner").alias("record_key")
    ).count()
    members = (
        key_serial_pairs.select("record_key")
        .distinct()
        .join(components.withColumnRenamed("node", "record_key"), "record_key", "left")
        .withColumn("group_key", coalesce("root", "record_key"))
    )
    group_stats = (
        members.join(serial_counts, "record_key", "left")
        .groupBy("group_key")
        .agg(
            count("*").alias("group_size"),
            zero_if_null(F.sum("count")).alias("group_serials"),
        )
    )
    joined = lookup_join(members, group_stats, ["group_key"])
    return joined.select("record_key", "group_key", "group_size", "group_serials")
