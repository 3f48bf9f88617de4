"""Kafka sink. Requires Spark's `spark-sql-kafka` package on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberlog.sources import kafka

# Maps the library's column names to those expected by Spark's Kafka sink.
_SINK_COLUMNS = {
    "topic": "topic",
    "record_key": "key",
    "record_value": "value",
    "headers": "headers",
}


def write_topic(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str | None = None,
    partition_column: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a table or micro-batch to Kafka with `acks=all`. Delivery is at least once.

    If `topic` is omitted, records are routed by their `topic` column. Kafka's default key-based
    partitioning applies unless `partition_column` is given, e.g. when mirroring a topic.
    """
    if topic is not None:
        df = df.withColumn("topic", lit(topic))
    column_mapping = {
        source: target
        for source, target in _SINK_COLUMNS.items()
        if source in df.columns
    }
    if partition_column is not None:
        column_mapping[partition_column] = "partition"
    write_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        **(options or {}),
    }
    df.select(*column_mapping).toDF(*column_mapping.values()).write.save(
        format=kafka.FORMAT, mode="append", **write_options
    )
