"""Tests for writes to the Kafka and MongoDB connectors, which are mocked rather than installed."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from emberlog import jobs
from emberlog.jobs.maxima.stream import MAX_TOPIC
from emberlog.jobs.readings.filters import HIGH_TOPIC
from emberlog.sinks.kafka import write_topic
from tests.support.expected import to_millis
from tests.support.plain_avro import read_frame
from tests.support.rough_data import registry_rows
from tests.support.tables import (
    timestamp_at,
    make_device_log,
    collect_dicts,
    make_telemetry_log,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def sent(monkeypatch):
    """Capture the options and rows of each write to a connector."""
    writes, original_save = [], DataFrameWriter.save

    def capture_or_save(writer, *args, **options):
        if options.get("format") in ("kafka", "mongodb"):
            writes.append((options, collect_dicts(writer._df)))
        else:
            original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_or_save)
    return writes


def test_write_topic_uses_kafka_connector_schema(spark, sent):
    schema = "record_key string, record_value string, log_partition int, other int"
    write_topic(
        spark.createDataFrame([("7", "21", 2, 0)], schema),
        "one:9092",
        "maxima",
        "log_partition",
    )
    assert sent == [
        (
            {
                "format": "kafka",
                "mode": "append",
                "kafka.bootstrap.servers": "one:9092",
                "kafka.acks": "all",
            },
            [{"topic": "maxima", "key": "7", "value": "21", "partition": 2}],
        )
    ]


def test_telemetry_topics_are_forwarded_once_as_avro_or_text(
    spark, tmp_path, workspace, sent
):
    first_reading, second_reading = make_telemetry_log(("7", 0, 36), ("7", 1, 41))
    schemas = registry_rows()
    write_tables(
        tmp_path,
        telemetry_log=[first_reading],
        device_log=make_device_log(("7", 0, 35)),
    )
    data_dir = write_tables(
        tmp_path,
        telemetry_log=[second_reading | {"device_id": 7}],
        schema_versions=schemas,
    )
    jobs.run_telemetry_jobs(spark, data_dir, replace(workspace, files_per_batch=1))
    names = ["high", "max", "critical", "critical"]
    assert [
        jobs.forward_to_kafka(spark, data_dir, workspace, name).count()
        for name in names
    ] == [1, 0, 1, 1]

    (high,), (maximum,), (alert,) = (rows for _, rows in sent)
    assert (high["topic"], high["key"], high["value"].hex()) == (
        HIGH_TOPIC,
        "7",
        "00000000010e52",
    )
    assert maximum == {"topic": MAX_TOPIC, "key": "7", "value": "41"}
    fields = read_frame(alert["value"], alert["topic"], schemas)["payload"].values()
    assert list(fields) == [7, 41, 35, 6, "HIGH", to_millis(timestamp_at(1))]


def test_sensor_alerts_are_upserted_into_mongodb_by_id(spark, rough_dir, sent):
    alerts = jobs.sensor_alerts(
        spark, rough_dir, mongodb_uri="mongodb://documents/farm"
    )
    ((options, documents),) = sent
    assert (options["collection"], options["operationType"]) == (
        "sensor_alerts",
        "replace",
    )
    assert sorted((document["_id"],) for document in documents) == collect_tuples(
        alerts, "document_id"
    )
