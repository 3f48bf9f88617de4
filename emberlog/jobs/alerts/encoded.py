"""The critical alert job for topics in Avro wire format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from emberlog.avro.frames import decode_frames, encode_frame, get_quarantined_records
from emberlog.avro.registry import Registry
from emberlog.jobs.alerts.critical import CRITICAL_TOPIC, build_alerts
from emberlog.jobs.telemetry import filter_readings
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.joins import lookup_join
from emberlog.operators.records import POSITION_COLUMNS, drop_tombstones, drop_null_keys
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import publish
from emberlog.sources.logs import DEVICES_TOPIC, TELEMETRY_TOPIC
from emberlog.sources.tables import read_archive, read_registry
from emberlog.workspace import Workspace


def critical_alerts_from_frames(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Decode archived readings and devices, join them, and publish the alerts as Avro frames.

    Invalid frames are quarantined, as are readings whose alert cannot be encoded with the alert schema.
    """
    job = "critical_alerts_from_frames"
    workspace = workspace or Workspace.scratch(spark)
    registry = read_registry(spark, data_dir)

    def decode_topic(topic: str, *fields: str) -> DataFrame:
        reader_schema = registry.get(topic).schema.select(*fields)
        frames = decode_frames(
            read_archive(spark, data_dir, topic), registry, reader_schema
        )
        return frames.select("*", "payload.*").drop("payload")

    with (
        cached(decode_topic(TELEMETRY_TOPIC, "id", "temperature")) as telemetry,
        cached(decode_topic(DEVICES_TOPIC, "temperature_threshold")) as device_log,
    ):
        joined = lookup_join(
            filter_readings(telemetry),
            _get_latest_thresholds(device_log),
            ["record_key"],
        )
        with cached(_with_alert_frame(build_alerts(joined), registry)) as alerts:
            rejects = (
                get_quarantined_records(telemetry)
                .union(get_quarantined_records(device_log))
                .union(get_quarantined_records(alerts))
            )
            publish(rejects, workspace.rejects(job))
            frames = alerts.filter(col("reason").isNull()).select(
                *POSITION_COLUMNS,
                "record_key",
                "alert_level",
                col("alert_frame").alias("record_value"),
            )
            return publish(frames, workspace.output(job))


def _get_latest_thresholds(device_log: DataFrame) -> DataFrame:
    changes = drop_null_keys(device_log).filter(col("reason").isNull())
    changes = changes.select("record_key", *POSITION_COLUMNS, "temperature_threshold")
    latest = latest_by_key(changes, ["record_key"], ["log_offset", "log_partition"])
    return drop_tombstones(latest, "temperature_threshold").drop(*POSITION_COLUMNS)


def _with_alert_frame(alerts: DataFrame, registry: Registry) -> DataFrame:
    writer_schema = registry.get(CRITICAL_TOPIC)
    values = {name: col(name) for name in alerts.columns}
    encoded = alerts.withColumn(
        "alert_frame",
        encode_frame([writer_schema], lit(writer_schema.schema_id), values),
    )
    return encoded.withColumn(
        "reason", when(col("alert_frame").isNull(), "alert_not_encodable")
    )
