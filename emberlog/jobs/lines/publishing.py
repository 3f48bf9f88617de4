"""Publish readings as JSON text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from emberlog.functions.headers import header_text
from emberlog.operators.records import (
    POSITION_COLUMNS,
    add_header,
    key_by_field,
    partition_round_robin,
)
from emberlog.sinks.folders import publish
from emberlog.sources.tables import read_table
from emberlog.workspace import Workspace


def to_json_records(telemetry_df: DataFrame, client: str) -> DataFrame:
    """Serialize complete readings as JSON records, keyed by device and with a `client` header."""
    json_value = concat(
        lit('{"id":'), "device_id", lit(', "temperature":'), "temperature", lit("}")
    )
    readings_df = key_by_field(
        telemetry_df.dropna(subset=["device_id", "temperature"]), "device_id"
    )
    records_df = readings_df.select(
        *POSITION_COLUMNS, "record_key", json_value.alias("record_value")
    )
    return add_header(records_df, "client", client)


def publish_json(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    partitions: int = 3,
    client: str = "java",
) -> DataFrame:
    """Publish readings to a topic as keyed JSON text, partitioned round-robin regardless of key."""
    workspace = workspace or Workspace.scratch(spark)
    records_df = to_json_records(read_table(spark, data_dir, "telemetry_log"), client)
    partitioned_df = records_df.withColumn(
        "target_partition", partition_round_robin(partitions)
    )
    published_df = publish(
        partitioned_df,
        workspace.output("telemetry_json"),
        ["target_partition"],
        subfolders=partitions,
    )
    client_header = header_text("client").alias("client")
    return published_df.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_value",
        client_header,
        "target_partition"
    )
