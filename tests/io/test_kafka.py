"""Tests for jobs that read from Kafka, using a stub source with the connector's schema and no broker."""

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from emberlog import jobs
from emberlog.sinks.folders import current_version_path
from emberlog.sources import kafka
from emberlog.sources.kafka import KafkaSource
from tests.support.expected import read_decoded_archive, expected_rows
from tests.support.tables import assert_same_rows, collect_dicts

CONNECTOR_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


def session_with_stub(spark, records):
    """Create a session with a stub Kafka source that serves `records`."""
    columns = (
        "record_value",
        "topic",
        "log_partition",
        "log_offset",
        "record_time",
        "headers",
    )
    rows = [
        (
            None if row["record_key"] is None else row["record_key"].encode(),
            *[row[name] for name in columns],
        )
        for row in records
    ]

    def read_subscribed_rows(options):
        assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
        assert (options["startingOffsets"], options["includeHeaders"]) == (
            "earliest",
            "true",
        )
        return iter([row for row in rows if row[2] in options["subscribe"].split(",")])

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class BatchReader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return read_subscribed_rows(self.options)

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"done": False}

        def read(self, start):
            return iter([]) if start["done"] else read_subscribed_rows(self.options), {
                "done": True
            }

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class StubKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stub"

        def schema(self):
            return CONNECTOR_COLUMNS

        def reader(self, schema):
            return BatchReader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

    session = spark.newSession()
    session.dataSource.register(StubKafkaSource)
    return session


@pytest.fixture(scope="module")
def session(spark, rough_dir):
    return session_with_stub(spark, read_decoded_archive(rough_dir))


def test_jobs_return_same_results_from_kafka_and_stored_logs(
    spark, session, rough_dir, workspace, monkeypatch
):
    monkeypatch.setattr(kafka, "FORMAT", "kafka_stub")
    jobs.decode_archive(spark, rough_dir, workspace)
    decoded_dir = current_version_path(spark, workspace.output("decoded_archive"))
    kafka_url = f"kafka://one:9092,two:9092?tables={rough_dir}"
    for job, data_dir in [
        (jobs.critical_alerts, decoded_dir),
        (jobs.latest_registrations, decoded_dir),
        (jobs.consume_avro_v1, rough_dir),
        (jobs.ingest_avro_latest, rough_dir),
        (jobs.contract_impact, rough_dir),
    ]:
        assert_same_rows(
            collect_dicts(job(session, kafka_url)),
            expected_rows(job.__name__, data_dir),
        )


def test_malformed_kafka_frames_are_written_to_rejects(
    spark, session, rough_dir, workspace, monkeypatch
):
    monkeypatch.setattr(kafka, "FORMAT", "kafka_stub")
    jobs.critical_alerts(
        session, f"kafka://one:9092,two:9092?tables={rough_dir}", workspace
    )
    for topic, name in [
        ("temperature-telemetry", "critical_alerts-telemetry_log"),
        ("devices", "device_log"),
    ]:
        expected_rejects = [
            row
            for row in expected_rows("frame_dead_letters", rough_dir)
            if row["topic"] == topic
        ]
        assert_same_rows(
            collect_dicts(
                spark.read.parquet(workspace.rejects(name)).drop("batch", "version")
            ),
            expected_rejects,
        )
    assert not session.streams.active


def test_parses_servers_tables_and_options_from_url():
    parsed = KafkaSource.parse(
        "kafka://one:9092?tables=hdfs:///data&maxOffsetsPerTrigger=500"
    )
    assert parsed == KafkaSource(
        "one:9092", "hdfs:///data", {"maxOffsetsPerTrigger": "500"}
    )
    assert KafkaSource.parse("/data") is None
    with pytest.raises(ValueError, match="tables=FOLDER"):
        KafkaSource.parse("kafka://one:9092")
