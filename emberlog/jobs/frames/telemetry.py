"""Run the high, low and maximum temperature jobs directly on wire-format topics."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from emberlog.avro.frames import encode_frame
from emberlog.avro.registry import Registration
from emberlog.jobs.maxima.stream import MAX_TOPIC, make_maxima_publisher, maxima_topic
from emberlog.jobs.readings.filters import HIGH_TOPIC, LOW_TOPIC, is_high, is_low_update
from emberlog.sinks.folders import BatchFolder, empty_dataframe
from emberlog.sources.logs import TELEMETRY_TOPIC
from emberlog.sources.tables import read_registry, stream_archive
from emberlog.streaming.frames import frame_consumer, frame_values
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import BatchHandler, finish, start_foreach_batch
from emberlog.workspace import Workspace

# Output path per job. The jobs on decoded logs write topics with the same names in the parent directory.
_OUTPUTS = {
    "high": f"encoded/{HIGH_TOPIC}",
    "low": f"encoded/{LOW_TOPIC}",
    "max": f"encoded/{MAX_TOPIC}",
}
_RECORD_SCHEMA = "log_partition int, log_offset bigint, record_key string, record_time timestamp, record_value binary"


def telemetry_jobs_from_frames(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    names: Sequence[str] = tuple(_OUTPUTS),
) -> DataFrame:
    """Decode the telemetry topic, and publish its high and low readings as frames and its maxima as text.

    Each job in `names` is an independent consumer with its own checkpoint and rejects. Readings are
    encoded with schema version 1. The result includes the latest maximum for each key and minute.
    """
    if unknown := set(names) - _OUTPUTS.keys():
        raise ValueError(
            f"unknown jobs {sorted(unknown)}; choose from {list(_OUTPUTS)}"
        )
    workspace = workspace or Workspace.scratch(spark)
    first_version = read_registry(spark, data_dir).get(TELEMETRY_TOPIC, 1)
    with ExitStack() as stack:
        queries = []
        for name in names:
            queries.append(
                _start_encoded_stream(spark, data_dir, workspace, name, first_version)
            )
            stack.callback(queries[-1].stop)
        finish(queries, workspace)
    published_dfs = [
        _read_published_records(spark, workspace, name).select(lit(name), "*")
        for name in names
    ]
    return reduce(
        DataFrame.union,
        published_dfs,
        empty_dataframe(spark, f"job_name string, {_RECORD_SCHEMA}"),
    )


def _start_encoded_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    name: str,
    registration: Registration,
) -> StreamingQuery:
    job = f"{name}_from_frames"
    if name == "max":
        publish_batch = make_maxima_publisher(
            maxima_topic(spark, workspace, _OUTPUTS[name]), workspace, job
        )
    else:
        publish_batch = _make_forwarding_handler(spark, workspace, name, registration)

    def flatten_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(batch_df.select("*", "payload.*"), batch_id)

    handler = frame_consumer(
        spark, data_dir, registration.schema, workspace, job, flatten_and_publish
    )
    source_workspace = workspace
    if name == "max":
        handler = OffsetOrderedHandler(workspace, job, handler)
        source_workspace = without_rate_limit(workspace)
    return start_foreach_batch(
        frame_values(
            stream_archive(spark, data_dir, TELEMETRY_TOPIC, source_workspace)
        ),
        workspace,
        job,
        handler,
    )


def _make_forwarding_handler(
    spark: SparkSession, workspace: Workspace, name: str, writer: Registration
) -> BatchHandler:
    topic_sink = BatchFolder(spark, workspace.output(_OUTPUTS[name]), _RECORD_SCHEMA)
    predicate = is_high() if name == "high" else is_low_update()
    values = {field.name: col(field.name) for field in writer.schema.fields}
    frame = encode_frame([writer], lit(writer.schema_id), values)
    return lambda df, batch_id: topic_sink.append(
        df.filter(predicate).withColumn("record_value", frame), batch_id
    )


def _read_published_records(
    spark: SparkSession, workspace: Workspace, name: str
) -> DataFrame:
    if name != "max":
        return BatchFolder(
            spark, workspace.output(_OUTPUTS[name]), _RECORD_SCHEMA
        ).read()
    maxima_df = maxima_topic(spark, workspace, _OUTPUTS[name]).read()
    null_position_cols = [
        lit(None).alias(column) for column in ("log_partition", "log_offset")
    ]
    return maxima_df.select(
        *null_position_cols,
        "record_key",
        "window_start",
        col("max_text").cast("binary"),
    )
