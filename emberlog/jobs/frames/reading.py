"""Read a topic whose producers use different schema versions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year
from pyspark.sql.types import StructType

from emberlog.avro.frames import decode_frames, get_quarantined_records
from emberlog.jobs.lines.ingest import parse_reading_lines
from emberlog.operators.records import POSITION_COLUMNS
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sources.logs import RENAMED_FIELDS, TELEMETRY_TOPIC, column_name_for_field
from emberlog.sources.tables import (
    read_archive,
    read_registry,
    read_table,
    stream_archive,
)
from emberlog.streaming.frames import frame_consumer, frame_values
from emberlog.streaming.runner import run_batches
from emberlog.workspace import Workspace

_MERGED_SCHEMA = (
    "origin string, record_key string, record_time timestamp, device_id bigint, temperature int, "
    "humidity int"
)


def consume_avro(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    version: int | None = None,
) -> DataFrame:
    """Consume the Avro telemetry topic with the given reader schema version (default: latest).

    Each version's consumer has its own checkpoint and output.
    """
    workspace = workspace or Workspace.scratch(spark)
    reader = read_registry(spark, data_dir).get(TELEMETRY_TOPIC, version)
    job = f"consume_avro_v{reader.version}"
    fields = [
        f"`{column_name_for_field(f.name)}` {f.spark_type}"
        for f in reader.schema.fields
    ]
    schema = ", ".join(
        ["log_partition int, log_offset bigint, record_key string", *fields]
    )
    sink = BatchFolder(spark, workspace.output(job), schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(_flatten_payload(batch_df), batch_id)

    frames_df = frame_values(
        stream_archive(spark, data_dir, TELEMETRY_TOPIC, workspace)
    )
    run_batches(
        frames_df,
        workspace,
        job,
        frame_consumer(spark, data_dir, reader.schema, workspace, job, write_batch),
    )
    return sink.read()


def consume_avro_v1(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Consume the telemetry topic with schema version 1, dropping fields added in later versions."""
    return consume_avro(spark, data_dir, workspace, version=1)


def consume_avro_v2(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Consume the telemetry topic with schema version 2; older records get the default humidity."""
    return consume_avro(spark, data_dir, workspace, version=2)


def ingest_avro_latest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the Avro telemetry topic into one table using its latest schema, keeping tombstones."""
    job = "ingest_avro_latest"
    workspace = workspace or Workspace.scratch(spark)
    is_valid_year = year("read_at").between(1000, 9999)
    with cached(_read_with_latest_schema(spark, data_dir)) as decoded_df:
        publish(get_quarantined_records(decoded_df), workspace.rejects(job))
        valid_df = decoded_df.filter(col("reason").isNull())
        flat_df = _flatten_payload(
            valid_df.select(
                *POSITION_COLUMNS,
                "record_key",
                "record_time",
                "writer_version",
                "payload",
            )
        )
        flat_df = flat_df.withColumn("read_at", when(is_valid_year, col("read_at")))
        return publish(flat_df, workspace.output("telemetry_latest"))


def merge_producers(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Union decoded, Avro and JSON readings into one table; fields missing from a source are null."""
    workspace = workspace or Workspace.scratch(spark)
    source_dfs = {
        "log": read_table(spark, data_dir, "telemetry_log"),
        "frame": _flatten_payload(_read_with_latest_schema(spark, data_dir)),
        "line": parse_reading_lines(read_table(spark, data_dir, "console_lines")),
    }
    schema = StructType.fromDDL(_MERGED_SCHEMA)
    aligned_dfs = [
        df.withColumn("origin", lit(origin)).to(schema)
        for origin, df in source_dfs.items()
    ]
    merged_df = reduce(DataFrame.union, aligned_dfs).dropna(
        subset=["device_id", "temperature"]
    )
    return publish(merged_df, workspace.output("all_readings"))


def _read_with_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_registry(spark, data_dir)
    frames_df = read_archive(spark, data_dir, TELEMETRY_TOPIC)
    return decode_frames(frames_df, registry, registry.get(TELEMETRY_TOPIC).schema)


def _flatten_payload(decoded_df: DataFrame) -> DataFrame:
    return (
        decoded_df.select("*", "payload.*")
        .drop("payload")
        .withColumnsRenamed(RENAMED_FIELDS)
    )
