"""Forward telemetry job output to Kafka for downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberlog.avro.frames import encode_frame
from emberlog.avro.registry import Registry
from emberlog.jobs.alerts.critical import CRITICAL_TOPIC, alert_topic
from emberlog.jobs.control import TELEMETRY_JOBS
from emberlog.jobs.maxima.stream import MAX_TOPIC, maxima_topic
from emberlog.jobs.readings.filters import HIGH_TOPIC, LOW_TOPIC, filtered_topic
from emberlog.operators.changelog import latest_by_key
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.kafka import write_topic
from emberlog.sources.logs import TELEMETRY_TOPIC, column_name_for_field
from emberlog.sources.tables import read_registry
from emberlog.streaming.runner import run_batches
from emberlog.workspace import Workspace

_VALUE_COLUMN = "record_value"


def forward_to_kafka(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    name: str = "critical",
    servers: str = "localhost:9092",
) -> DataFrame:
    """Stream the output of the "high", "low", "max" or "critical" job to its Kafka topic.

    Maxima are sent as text. Alerts and readings are sent as Avro frames, with readings using version 1
    of the telemetry schema. Returns the records quarantined because they do not conform to the schema.
    """
    topic, source, value_expr = _resolve_route(
        spark, read_registry(spark, data_dir), workspace, name
    )
    job = f"forward_to_kafka-{name}"
    rejects = BatchFolder(spark, workspace.rejects(job), source.schema)

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn(_VALUE_COLUMN, value_expr)) as records:
            rejects.append(records.filter(col(_VALUE_COLUMN).isNull()), batch_id)
            write_topic(records.filter(col(_VALUE_COLUMN).isNotNull()), servers, topic)

    def send_latest_maxima(batch: DataFrame, batch_id: int) -> None:
        # Write order across tasks is not guaranteed, so send only the latest update per key and window.
        updates = batch.withColumn("maximum", col("max_text").cast("int"))
        send_batch(
            latest_by_key(updates, ["record_key", "window_start"], ["maximum"]),
            batch_id,
        )

    run_batches(
        source.stream(),
        workspace,
        job,
        send_latest_maxima if name == "max" else send_batch,
    )
    return rejects.read()


def _resolve_route(
    spark: SparkSession, registry: Registry, workspace: Workspace, name: str
) -> tuple[str, BatchFolder, Column]:
    """Return a job's Kafka topic, its output folder, and the expression for the record value."""
    match name:
        case "high" | "low":
            topic = HIGH_TOPIC if name == "high" else LOW_TOPIC
            source, writer_schema = filtered_topic(
                spark, workspace, topic
            ), registry.get(TELEMETRY_TOPIC, 1)
        case "critical":
            topic = CRITICAL_TOPIC
            source, writer_schema = alert_topic(spark, workspace), registry.get(topic)
        case "max":
            return MAX_TOPIC, maxima_topic(spark, workspace).changes, col("max_text")
        case _:
            raise ValueError(
                f"unknown job {name!r}; choose from {list(TELEMETRY_JOBS)}"
            )
    fields = [
        field.name
        for field in writer_schema.schema.fields
        if column_name_for_field(field.name) in source.columns
    ]
    values = {field: col(column_name_for_field(field)) for field in fields}
    return (
        topic,
        source,
        encode_frame([writer_schema], lit(writer_schema.schema_id), values),
    )
