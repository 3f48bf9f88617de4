"""Decode all topics during schema evolution, buffering frames whose schema is not yet registered."""

from contextlib import ExitStack
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from emberlog.avro.frames import (
    OUT_OF_RANGE_TIMES_TYPE,
    QUARANTINE_SCHEMA,
    validate_headers,
    decode_frames,
    get_quarantined_records,
)
from emberlog.avro.registry import SUBJECT_SUFFIX, Registration, Registry
from emberlog.plans.lineage import cached
from emberlog.plans.sizing import collect_metadata
from emberlog.sinks.folders import BatchFolder, empty_dataframe
from emberlog.sources.schemas import SCHEMAS
from emberlog.sources.tables import read_registry, read_table, stream_table
from emberlog.streaming.frames import SEEN_SCHEMA, each_frame_once, frame_values
from emberlog.streaming.runner import finish, start_foreach_batch
from emberlog.workspace import Workspace

_JOB = "stream_schema_rollout"
_PENDING_SCHEMA = (
    f"{SEEN_SCHEMA}, record_key string, record_value binary, frame_schema_id bigint"
)
_REPORTED_SCHEMA = (
    "topic string, writer_version int, was_held boolean, record_time timestamp"
)


def start_schema_rollout(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> StreamingQuery:
    """Start a query that decodes each frame with its writer schema into `decoded/<topic>/version-<N>`.

    Frames with an unknown schema ID are buffered in the job's state. Each batch snapshots the registry
    to determine, even on replay, which IDs are new and therefore which pending frames to reprocess.
    """
    registry_snapshots = BatchFolder(
        spark, workspace.state(_JOB, "registries"), SCHEMAS["schema_versions"]
    )
    pending_state = BatchFolder(spark, workspace.state(_JOB, "held"), _PENDING_SCHEMA)
    rejects_sink = BatchFolder(spark, workspace.rejects(_JOB), QUARANTINE_SCHEMA)

    def decode_batch(batch_df: DataFrame, batch_id: int) -> None:
        schemas_df = registry_snapshots.append(
            read_table(spark, data_dir, "schema_versions"), batch_id
        )
        registry = Registry.from_table(schemas_df)
        new_schemas_df = schemas_df.join(
            registry_snapshots.read_newest(before=batch_id), "schema_id", "left_anti"
        )
        new_schema_ids = [
            row.schema_id
            for row in collect_metadata(new_schemas_df, "registered schemas")
        ]
        frames_df = batch_df.withColumn("was_held", lit(False))
        if new_schema_ids:
            recovered_df = pending_state.read(before=batch_id).filter(
                col("frame_schema_id").isin(new_schema_ids)
            )
            frames_df = frames_df.unionByName(
                recovered_df.drop("frame_schema_id").withColumn("was_held", lit(True))
            )

        validated_df = validate_headers(frames_df, registry)
        pending_state.append(
            validated_df.filter(col("reason") == "unknown_schema"), batch_id
        )
        valid_df = validated_df.filter(col("reason").isNull())
        batch_schema_ids = {
            row[0]
            for row in collect_metadata(
                valid_df.select("frame_schema_id").distinct(), "schema ids"
            )
        }
        with ExitStack() as stack:
            rejected_df = get_quarantined_records(
                validated_df.filter(col("reason") != "unknown_schema")
            )
            for writer in (
                entry
                for entry in registry.entries
                if entry.schema_id in batch_schema_ids
            ):
                writer_frames_df = valid_df.filter(
                    col("frame_schema_id") == writer.schema_id
                )
                decoded_df = stack.enter_context(
                    cached(decode_frames(writer_frames_df, registry, writer.schema))
                )
                _get_decoded_folder(spark, workspace, writer).append(
                    decoded_df.filter(col("reason").isNull()), batch_id
                )
                rejected_df = rejected_df.union(get_quarantined_records(decoded_df))
            rejects_sink.append(rejected_df, batch_id)

    # Stream the registry too, so a new schema triggers reprocessing even if no new records arrive.
    records_df = stream_table(spark, data_dir, "wire_records", workspace)
    schema_updates_df = stream_table(spark, data_dir, "schema_versions").select(
        col("schema_id").alias("log_offset")
    )
    frames_df = frame_values(
        records_df.unionByName(schema_updates_df, allowMissingColumns=True)
    )
    return start_foreach_batch(
        frames_df,
        workspace,
        _JOB,
        each_frame_once(spark, workspace, _JOB, decode_batch),
    )


def rollout_report(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Count output records decoded on arrival and recovered from the buffer, by topic and version."""
    empty_df = empty_dataframe(spark, _REPORTED_SCHEMA)
    writers = read_registry(spark, data_dir).entries
    output_dfs = [
        _get_decoded_folder(spark, workspace, writer).read().select(*empty_df.columns)
        for writer in writers
    ]
    combined_df = reduce(DataFrame.union, output_dfs, empty_df).withColumnRenamed(
        "writer_version", "schema_version"
    )
    return combined_df.groupBy("topic", "schema_version").agg(
        count_if(~col("was_held")).alias("on_arrival"),
        count_if("was_held").alias("recovered"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )


def stream_schema_rollout(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Decode all topics as schemas are registered, recovering frames that arrived before their schema."""
    workspace = workspace or Workspace.scratch(spark)
    finish([start_schema_rollout(spark, data_dir, workspace)], workspace)
    return rollout_report(spark, data_dir, workspace)


def _get_decoded_folder(
    spark: SparkSession, workspace: Workspace, writer: Registration
) -> BatchFolder:
    fields = ",".join(
        f"`{field.name}`:{field.spark_type}" for field in writer.schema.fields
    )
    schema = (
        f"{SEEN_SCHEMA}, record_key string, writer_version int, was_held boolean, "
        f"payload struct<{fields}>, far_times {OUT_OF_RANGE_TIMES_TYPE}"
    )
    topic = quote(writer.subject.removesuffix(SUBJECT_SUFFIX), safe="")
    return BatchFolder(
        spark, workspace.output(f"decoded/{topic}/version-{writer.version}"), schema
    )
