"""Batch conversion of topics between Avro frames and decoded logs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from emberlog import storage
from emberlog.avro.frames import (
    validate_headers,
    decode_frames,
    get_quarantined_records,
)
from emberlog.operators.records import ARCHIVE_POSITION_COLUMNS
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import next_version_path, publish
from emberlog.sinks.rejects import quarantine_bad_frames
from emberlog.sources.logs import DECODED_LOGS
from emberlog.sources.tables import read_registry, read_table
from emberlog.workspace import Workspace


def encode_logs(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    tables: Sequence[str] = ("device_log", "user_log", "transaction_log"),
) -> DataFrame:
    """Publish the device, user and transaction logs as Avro topics using their latest schemas.

    Tombstones are preserved. Records that lack a required field, or overflow one, are quarantined.
    """
    workspace = workspace or Workspace.scratch(spark)
    registry = read_registry(spark, data_dir)
    topic_dfs = []
    for table in tables:
        frames_df, rejected_df = DECODED_LOGS[table].encode(
            read_table(spark, data_dir, table), registry
        )
        publish(rejected_df, workspace.rejects(f"encode_logs-{table}"))
        topic_dfs.append(frames_df)
    published_df = publish(
        reduce(DataFrame.union, topic_dfs), workspace.output("encoded_logs"), ["topic"]
    )
    return published_df.select(
        *ARCHIVE_POSITION_COLUMNS, "record_key", "record_time", "record_value"
    )


def decode_archive(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Decode the archived topics into a directory of log tables that other jobs can use as input.

    Returns summary counts for each log. All other records are quarantined with a reason, which is
    `no_log` for topics that have no corresponding log table.
    """
    workspace = workspace or Workspace.scratch(spark)
    registry = read_registry(spark, data_dir)
    archive_df = read_table(spark, data_dir, "wire_records")
    output_dir = next_version_path(spark, workspace.output("decoded_archive"))
    summary_dfs = []
    unmapped_df = archive_df.filter(
        ~col("topic").isin([log.topic for log in DECODED_LOGS.values()])
    )
    rejected_df = get_quarantined_records(
        validate_headers(unmapped_df, registry).withColumn("reason", lit("no_log"))
    )
    publish(rejected_df.distinct(), workspace.rejects("decode_archive-other_topics"))
    for table, log in DECODED_LOGS.items():
        frames_df = archive_df.filter(col("topic") == log.topic).distinct()
        reader_schema = log.reader(registry)
        with cached(decode_frames(frames_df, registry, reader_schema)) as decoded_df:
            valid_df = quarantine_bad_frames(
                decoded_df, reader_schema, workspace, f"decode_archive-{table}"
            )
            storage.write_rows(log.records(valid_df), f"{output_dir}/{table}.parquet")
        summary_dfs.append(
            read_table(spark, output_dir, table).agg(
                lit(table).alias("table_name"),
                count("*").alias("records"),
                count_if(col(log.value_column).isNull()).alias("tombstones"),
                F.max("record_time").alias("last_time"),
            )
        )
    return reduce(DataFrame.union, summary_dfs)
