"""Inspect stored topics without decoding their values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_entries,
    max_by,
    octet_length,
    struct,
    try_element_at,
    unix_millis,
)

from emberlog import storage
from emberlog.functions.headers import header_count, header_text
from emberlog.operators.ordering import highest, offset_order, with_running_aggregates
from emberlog.operators.records import (
    ARCHIVE_POSITION_COLUMNS,
    POSITION_COLUMNS,
    drop_tombstones,
    drop_null_keys,
)
from emberlog.sinks.folders import next_version_path
from emberlog.sources.tables import read_table
from emberlog.workspace import Workspace


def record_metadata(records: DataFrame) -> DataFrame:
    """Select each raw record's position, key, timestamp, size, header count and producer client."""
    return records.select(
        *ARCHIVE_POSITION_COLUMNS,
        "record_key",
        unix_millis("record_time").alias("time_millis"),
        octet_length("record_value").alias("value_bytes"),
        header_count().alias("header_count"),
        header_text("client").alias("client"),
    )


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated metadata for all archived records."""
    return record_metadata(read_table(spark, data_dir, "wire_records")).distinct()


def format_log_line() -> Column:
    """Format a telemetry record as a line of text."""

    def to_string(column: Column) -> Column:
        return coalesce(column.cast("string"), lit("null"))

    value = concat(
        lit('{"id": '),
        to_string(col("device_id")),
        lit(', "temperature": '),
        "temperature",
        lit("}"),
    )
    fields = {
        "partition": col("log_partition"),
        "offset": col("log_offset"),
        "timestamp": unix_millis("record_time"),
        "key": col("record_key"),
        "value": value,
    }
    return concat_ws(
        " ",
        *[
            concat(lit(f"{label}:"), to_string(field))
            for label, field in fields.items()
        ],
    )


def record_log(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the telemetry topic as text files sorted by offset, with one directory per partition."""
    workspace = workspace or Workspace.scratch(spark)
    telemetry = read_table(spark, data_dir, "telemetry_log")
    sorted_records = telemetry.repartitionByRange(
        *POSITION_COLUMNS
    ).sortWithinPartitions(*POSITION_COLUMNS)
    storage.write_rows(
        sorted_records.select("log_partition", format_log_line().alias("log_line")),
        next_version_path(spark, workspace.output("record_log")),
        partition_by=["log_partition"],
        presorted=True,
        file_format="text",
    )
    return telemetry.select(*POSITION_COLUMNS, format_log_line().alias("log_line"))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archived partition for duplicates, offset gaps, out-of-order timestamps, tombstones and null keys."""
    records = (
        read_table(spark, data_dir, "wire_records")
        .groupBy(
            *ARCHIVE_POSITION_COLUMNS,
            "record_time",
            col("record_value").isNull().alias("is_tombstone"),
            col("record_key").isNull().alias("is_keyless"),
        )
        .agg(count("*").alias("copies"))
    )
    running_stats = with_running_aggregates(
        records,
        offset_order("topic", "log_partition"),
        previous_offset=highest("log_offset"),
        newest_before=highest("record_time"),
    )
    return running_stats.groupBy("topic", "log_partition").agg(
        count("*").alias("records"),
        F.sum(col("copies") - 1).alias("extra_copies"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(col("log_offset") > col("previous_offset") + 1).alias("gaps"),
        count_if(col("record_time") < col("newest_before")).alias("out_of_order"),
        count_if("is_tombstone").alias("tombstones"),
        count_if("is_keyless").alias("keyless"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find keys that account for at least `min_percent` percent of a telemetry partition's keyed records.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch would.
    """
    records = drop_null_keys(read_table(spark, data_dir, "telemetry_log"))
    key_counts = records.groupBy("log_partition", "record_key").agg(
        count("*").alias("key_records")
    )
    totals = key_counts.groupBy("log_partition").agg(
        F.sum("key_records").alias("partition_records")
    )
    # The map has one entry per log partition; joining on the partition would shuffle all of its keys to one task.
    totals_by_partition = totals.agg(
        map_from_entries(collect_list(struct("*")))
    ).scalar()
    partition_records = try_element_at(totals_by_partition, "log_partition").alias(
        "partition_records"
    )
    return key_counts.select(
        "log_partition", "record_key", partition_records, "key_records"
    ).filter(col("key_records") * 100 >= col("partition_records") * min_percent)


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and therefore have no ordering guarantee.

    This happens when producers use different partitioners, or after partitions have been added.
    """
    records = drop_null_keys(read_table(spark, data_dir, "telemetry_log"))
    return (
        records.groupBy("record_key", "log_partition")
        .count()
        .groupBy("record_key")
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("records"),
            max_by("log_partition", struct("count", "log_partition")).alias(
                "main_partition"
            ),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
        .filter(col("partitions") > 1)
    )


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and last write time per client and schema version, for review before retiring a version."""
    records = drop_tombstones(
        read_table(spark, data_dir, "telemetry_log"), "temperature"
    )
    return (
        records.withColumn("client", header_text("client"))
        .groupBy("client", "schema_version")
        .agg(
            count("*").alias("records"),
            count_distinct("record_key").alias("devices"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
        )
    )
