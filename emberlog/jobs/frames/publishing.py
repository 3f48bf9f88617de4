"""Publish readings as Avro frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from emberlog.avro.frames import encode_frame, is_encodable
from emberlog.avro.registry import Registry
from emberlog.functions import map_lookup
from emberlog.operators.records import (
    POSITION_COLUMNS,
    add_header,
    drop_tombstones,
    key_by_field,
    partition_by_key,
)
from emberlog.sinks.folders import publish
from emberlog.sources.logs import TELEMETRY_TOPIC, column_name_for_field
from emberlog.sources.tables import read_registry, read_table
from emberlog.workspace import Workspace


def to_avro_records(
    telemetry_df: DataFrame, registry: Registry
) -> tuple[DataFrame, DataFrame]:
    """Encode each reading with its `schema_version`, keyed by device; return (encoded, rejected)."""
    writers = registry.versions(TELEMETRY_TOPIC)
    schema_ids = {writer.version: writer.schema_id for writer in writers}
    schema_id = map_lookup(schema_ids, "schema_version", "map<int,bigint>")
    values = {
        field: col(column_name_for_field(field))
        for field in ("id", "temperature", "humidity", "read_at")
    }
    readings_df = key_by_field(
        drop_tombstones(telemetry_df, "temperature"), "device_id"
    )
    encodable = is_encodable(writers, schema_id, values)
    frame = encode_frame(writers, schema_id, values)
    reason = when(schema_id.isNull(), "unregistered_schema").otherwise(
        "does_not_fit_schema"
    )
    return (
        readings_df.filter(encodable).select(
            *POSITION_COLUMNS, "record_key", frame.alias("record_value")
        ),
        readings_df.filter(~encodable).withColumn("reason", reason).drop("headers"),
    )


def publish_avro(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    partitions: int = 3,
    client: str = "java",
) -> DataFrame:
    """Publish readings of all schema versions to one topic, each tagged with its schema ID."""
    job = "publish_avro"
    workspace = workspace or Workspace.scratch(spark)
    telemetry_df = read_table(spark, data_dir, "telemetry_log")
    records_df, rejected_df = to_avro_records(
        telemetry_df, read_registry(spark, data_dir)
    )
    publish(rejected_df, workspace.rejects(job))
    tagged_df = add_header(records_df, "client", client)
    partitioned_df = tagged_df.withColumn(
        "target_partition", partition_by_key("record_key", partitions)
    )
    published_df = publish(
        partitioned_df,
        workspace.output("telemetry_avro"),
        ["target_partition"],
        subfolders=partitions,
    )
    return published_df.drop("headers")
