"""Batch and streaming readers for the input tables.

`data_dir` is usually a folder in which each table is a file or folder named `<name>.parquet`. It can
also be a Kafka URI (see `KafkaSource.parse`), in which case logs are read from live topics, or a
JDBC URL (batch reads only).

Decoded logs cannot store invalid frames from a live topic, so those go to the workspace's rejects:
`<table>` for batch reads, and `<job>-<table>` for streams, via a separate streaming query.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from emberlog import storage
from emberlog.avro.frames import decode_frames
from emberlog.avro.registry import Registry
from emberlog.avro.schema import RecordSchema
from emberlog.plans.lineage import cached
from emberlog.relational import JdbcTable
from emberlog.sinks.rejects import quarantine_bad_frames
from emberlog.sources.kafka import KafkaSource
from emberlog.sources.logs import DECODED_LOGS
from emberlog.sources.schemas import SCHEMAS
from emberlog.streaming.runner import start_foreach_batch
from emberlog.workspace import SideStream, Workspace

# Number of Kafka records that count as one file when applying a workspace's rate limit.
_RECORDS_PER_FILE = 500_000


def read_table(
    spark: SparkSession, data_dir: str, name: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read a table with its declared schema."""
    if kafka := KafkaSource.parse(data_dir):
        return _read_from_kafka(spark, kafka, name, workspace, streaming=False)
    if data_dir.startswith("jdbc:"):
        return (
            JdbcTable(spark, data_dir, name)
            .read()
            .select(*StructType.fromDDL(SCHEMAS[name]).names)
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read a table as a stream, oldest files first, using the rate limit from `workspace`."""
    if kafka := KafkaSource.parse(data_dir):
        return _read_from_kafka(spark, kafka, name, workspace, streaming=True)
    path = f"{data_dir}/{name}.parquet"
    if storage.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _rate_limited_reader(spark, workspace).schema(SCHEMAS[name]).parquet(path)


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Read the registered schemas."""
    return Registry.from_table(read_table(spark, data_dir, "schema_versions"))


def read_archive(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Read the raw records of one or all topics, without headers. Archived rows are deduplicated."""
    if topic is not None and (kafka := KafkaSource.parse(data_dir)):
        return kafka.read(spark, [topic], streaming=False).drop("headers")
    raw_df = read_table(spark, data_dir, "wire_records").drop("headers")
    return (
        raw_df if topic is None else raw_df.filter(col("topic") == topic)
    ).distinct()


def stream_archive(
    spark: SparkSession, data_dir: str, topic: str, workspace: Workspace
) -> DataFrame:
    """Stream the raw records of one topic. Redelivered records are not deduplicated."""
    if kafka := KafkaSource.parse(data_dir):
        return _rate_limited_source(kafka, workspace).read(
            spark, [topic], streaming=True
        )
    return stream_table(spark, data_dir, "wire_records", workspace).filter(
        col("topic") == topic
    )


def stream_lines(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read the text files that appear in a folder as a stream of `line_text`."""
    return (
        _rate_limited_reader(spark, workspace)
        .text(folder)
        .withColumnRenamed("value", "line_text")
    )


def _rate_limited_reader(
    spark: SparkSession, workspace: Workspace | None
) -> DataStreamReader:
    if workspace is None or workspace.files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", workspace.files_per_batch)


def _rate_limited_source(
    kafka: KafkaSource, workspace: Workspace | None
) -> KafkaSource:
    if workspace is None or workspace.files_per_batch is None:
        return kafka
    return kafka.with_defaults(
        maxOffsetsPerTrigger=str(workspace.files_per_batch * _RECORDS_PER_FILE)
    )


def _read_from_kafka(
    spark: SparkSession,
    kafka: KafkaSource,
    name: str,
    workspace: Workspace | None,
    streaming: bool,
) -> DataFrame:
    log = DECODED_LOGS.get(name)
    if log is None and name != "wire_records":
        return (stream_table if streaming else read_table)(
            spark, kafka.tables_dir, name, workspace
        )
    registry = read_registry(spark, kafka.tables_dir)
    source = _rate_limited_source(kafka, workspace) if streaming else kafka
    if log is None:
        return source.read(spark, registry.topics(), streaming)

    reader_schema = log.reader(registry)
    decoded_df = decode_frames(
        source.read(spark, [log.topic], streaming), registry, reader_schema
    )
    if workspace is not None:
        _write_rejects(decoded_df, reader_schema, workspace, name)
    return log.records(decoded_df)


def _write_rejects(
    decoded_df: DataFrame,
    reader_schema: RecordSchema,
    workspace: Workspace,
    table_name: str,
) -> None:
    def quarantine_batch(
        name: str, frames_df: DataFrame, batch_id: int | None = None
    ) -> None:
        with cached(
            frames_df.filter(col("reason").isNotNull() | (size("far_times") > 0))
        ) as flagged_df:
            quarantine_bad_frames(flagged_df, reader_schema, workspace, name, batch_id)

    def start_query(job_name: str) -> StreamingQuery:
        name = f"{job_name}-{table_name}"
        return start_foreach_batch(
            decoded_df,
            replace(workspace, side_streams=[]),
            name,
            partial(quarantine_batch, name),
        )

    if decoded_df.isStreaming:
        workspace.side_streams.append(SideStream(start_query))
    else:
        quarantine_batch(table_name, decoded_df)
