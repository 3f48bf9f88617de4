"""Consumer groups that each read the whole telemetry topic independently and commit their offsets."""

from collections.abc import Mapping
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
)

from emberlog.jobs.telemetry import RECORD_COLUMNS, RECORD_SCHEMA
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.joins import lookup_join
from emberlog.plans.sizing import collect_metadata
from emberlog.sinks.folders import BatchFolder
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.runner import run_batches
from emberlog.workspace import Workspace

_SCAN_POLL_SECONDS = 0.1


class Reader:
    """Storage for one consumer's records and committed offsets."""

    def __init__(self, spark: SparkSession, workspace: Workspace, job: str):
        self.records = BatchFolder(spark, workspace.output(job), RECORD_SCHEMA)
        self.commits = BatchFolder(
            spark,
            workspace.state(job, "commits"),
            "log_partition int, next_offset bigint",
        )

    def take(self, records: DataFrame, batch_id: int) -> None:
        """Write the records, committing each partition's next offset only after the write succeeds."""
        written = self.records.append(records, batch_id)
        next_offsets = written.select(
            "log_partition", (col("log_offset") + 1).alias("next_offset")
        )
        all_offsets = next_offsets.unionByName(
            self.commits.read_newest(before=batch_id)
        )
        positions = all_offsets.groupBy("log_partition").agg(
            F.max("next_offset").alias("next_offset")
        )
        self.commits.append(positions, batch_id)

    def positions(self) -> DataFrame:
        """Return the next offset to read for each partition consumed so far."""
        return self.commits.read_newest()


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an earlier commit has a higher offset."""
    latest = latest_by_key(
        commits.drop("commit_time"), ["group_name", "log_partition"], ["commit_no"]
    )
    return latest.drop("commit_no")


def is_unread(positions: Mapping[int, int | None]) -> Column:
    """Build a predicate for records at or after their partition's position, in a form that allows file skipping."""
    consumed_predicates = [
        f"(log_partition = {partition} AND log_offset < {next_offset})"
        for partition, next_offset in positions.items()
        if next_offset is not None
    ]
    return ~expr(" OR ".join(consumed_predicates) or "false")


def resume_scan(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    group: str = "billing-eu",
) -> DataFrame:
    """Resume reading from a consumer group's committed offsets, then commit the new offsets.

    A partition with no committed offset is read from the beginning. Offsets saved in the workspace
    by earlier runs override those in `consumer_commits`.
    """
    workspace = workspace or Workspace.scratch(spark)
    reader = Reader(spark, workspace, f"resume_scan/group-{quote(group, safe='')}")
    commits = read_table(spark, data_dir, "consumer_commits").filter(
        col("group_name") == group
    )
    positions = {
        row.log_partition: row.next_offset
        for source in (get_committed_positions(commits), reader.positions())
        for row in collect_metadata(source, "log partitions")
    }
    batch_id = len(reader.commits.batch_ids())
    reader.take(
        read_table(spark, data_dir, "telemetry_log").filter(is_unread(positions)),
        batch_id,
    )
    return reader.records.read_batch(batch_id)


def timed_scan(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    seconds: float = 1,
) -> DataFrame:
    """Consume the topic for `seconds` of wall-clock time and commit the offsets reached.

    The in-flight batch runs to completion on timeout, so batches default to one file unless the workspace
    overrides it. Returns the records read by this run; the next run resumes from the committed offsets.
    """
    job = "timed_scan"
    workspace = workspace or Workspace.scratch(spark)
    workspace = replace(
        workspace,
        run_seconds=seconds,
        files_per_batch=workspace.files_per_batch or 1,
        poll_seconds=_SCAN_POLL_SECONDS,
    )
    reader = Reader(spark, workspace, job)
    prior_commit_count = len(reader.commits.batch_ids())
    telemetry = stream_table(spark, data_dir, "telemetry_log", workspace)
    run_batches(telemetry.select(*RECORD_COLUMNS), workspace, job, reader.take)
    return reader.records.read_batches(
        reader.commits.batch_ids()[prior_commit_count:]
    ).drop("batch")


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per group and partition: the unread record count and oldest unread timestamp.

    Committed offsets split each partition into offset ranges. Each record is counted once, in its
    range, and a group's lag is the sum of the range counts from its committed offset onward.
    """
    positions = get_committed_positions(read_table(spark, data_dir, "consumer_commits"))
    boundaries = positions.groupBy("log_partition").agg(
        collect_set("next_offset").alias("cuts")
    )
    records = read_table(spark, data_dir, "telemetry_log").select(
        "log_partition", "log_offset", "record_time"
    )
    range_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("log_offset"))
    )
    partition_stats = (
        lookup_join(records, boundaries, ["log_partition"], "left")
        .withColumn("start", range_start)
        .groupBy("log_partition", "start")
        .agg(
            count("*").alias("records"),
            F.min("record_time").alias("oldest"),
            F.max("log_offset").alias("last_offset"),
        )
        .groupBy("log_partition")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            collect_list(struct("start", "records", "oldest")).alias("stretches"),
        )
    )
    position = col("next_offset")
    unread_ranges = F.filter(
        "stretches",
        lambda offset_range: position.isNull() | (offset_range["start"] >= position),
    )
    unread_records = aggregate(
        unread_ranges["records"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        partition_stats.withColumn(
            "groups", positions.agg(collect_set("group_name")).scalar()
        )
        .withColumn("group_name", explode("groups"))
        .join(positions, ["group_name", "log_partition"], "left")
        .select(
            "group_name",
            "log_partition",
            "next_offset",
            "end_offset",
            unread_records.alias("unread_records"),
            array_min(unread_ranges["oldest"]).alias("oldest_unread"),
        )
    )
