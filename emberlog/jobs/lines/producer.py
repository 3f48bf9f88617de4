"""Streaming producer that publishes each incoming JSON reading exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from emberlog.avro.frames import encode_frame
from emberlog.functions.headers import HEADERS_TYPE
from emberlog.jobs.lines.ingest import MEMBER_COLUMNS, line_errors, parse_reading_lines
from emberlog.operators.ordering import offset_order, total, with_running_aggregates
from emberlog.operators.records import add_header, key_by_field, partition_by_key
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import BatchFolder
from emberlog.sources.logs import TELEMETRY_TOPIC
from emberlog.sources.tables import read_registry, stream_table
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import run_batches
from emberlog.streaming.state import prepend_carried_rows, drop_carried_rows
from emberlog.workspace import Workspace

_RECORD_SCHEMA = (
    "line_no bigint, record_key string, record_value binary, target_partition int, target_offset bigint, "
    f"headers {HEADERS_TYPE}"
)
_PROGRESS_SCHEMA = "target_partition int, log_offset bigint, published bigint"


def stream_producer(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    value_format: str = "avro",
    version: int = 2,
    partitions: int = 3,
    client: str = "java",
) -> DataFrame:
    """Publish each valid JSON reading, keyed by device ID, with an assigned partition and offset.

    Values are Avro frames using the registered schema `version`, or UTF-8 text if `value_format` is
    "json". Offsets are contiguous per partition and ordered by line number. Invalid lines are quarantined.
    """
    job = "stream_producer"
    workspace = workspace or Workspace.scratch(spark)
    encoded_value = _encode_value(spark, data_dir, value_format, version)
    topic_sink = BatchFolder(
        spark,
        workspace.output("produced_telemetry"),
        _RECORD_SCHEMA,
        ["target_partition"],
    )
    rejects_sink = BatchFolder(
        spark, workspace.rejects(job), "line_no bigint, line_text string, reason string"
    )
    progress_state = BatchFolder(
        spark, workspace.state(job, "progress"), _PROGRESS_SCHEMA
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_reading_lines(batch_df).withColumn("reason", line_errors())
        with cached(
            parsed_df.select(*batch_df.columns, *MEMBER_COLUMNS.values(), "reason")
        ) as validated_df:
            rejects_sink.append(validated_df.filter(col("reason") != ""), batch_id)
            readings_df = key_by_field(
                validated_df.filter(col("reason") == ""), "device_id"
            )
            partitioned_df = readings_df.withColumn(
                "target_partition", partition_by_key("record_key", partitions)
            )
            combined_df = prepend_carried_rows(
                progress_state.read_newest(before=batch_id), partitioned_df
            ).fillna({"published": 1})
            with_offsets_df = with_running_aggregates(
                combined_df,
                offset_order("target_partition"),
                target_offset=total("published"),
            )
            records_df = drop_carried_rows(
                with_offsets_df, col("target_offset") > 0
            ).withColumn("record_value", encoded_value)
            topic_sink.append(add_header(records_df, "client", client), batch_id)
            progress_df = combined_df.groupBy("target_partition").agg(
                F.max("log_offset"), F.sum("published")
            )
            progress_state.append(progress_df.toDF(*progress_state.columns), batch_id)

    lines_df = stream_table(
        spark, data_dir, "console_lines", without_rate_limit(workspace)
    )
    log_df = lines_df.withColumn("log_offset", col("line_no"))
    run_batches(
        log_df, workspace, job, OffsetOrderedHandler(workspace, job, publish_batch)
    )
    return topic_sink.read().drop("headers")


def _encode_value(
    spark: SparkSession, data_dir: str, value_format: str, version: int
) -> Column:
    fields = {name: col(column) for name, column in MEMBER_COLUMNS.items()}
    match value_format:
        case "avro":
            writer = read_registry(spark, data_dir).get(TELEMETRY_TOPIC, version)
            return encode_frame([writer], lit(writer.schema_id), fields)
        case "json":
            return to_json(
                struct(*[value.alias(name) for name, value in fields.items()])
            ).cast("binary")
    raise ValueError(
        f"unknown value format {value_format!r}; choose from ['avro', 'json']"
    )
