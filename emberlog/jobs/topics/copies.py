"""Jobs that compact, re-key or mirror topics, or ingest them into a data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    equal_null,
    lit,
    octet_length,
)

from emberlog.functions.headers import header_count
from emberlog.functions.time import utc_date
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.ordering import (
    offset_order,
    sampled_order,
    total,
    with_row_number,
    with_running_aggregates,
)
from emberlog.operators.records import (
    POSITION_COLUMNS,
    drop_null_keys,
    partition_by_key,
    observe_metrics,
)
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sinks.periods import HourlyIndex
from emberlog.sources.schemas import SCHEMAS
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.frames import SEEN_SCHEMA
from emberlog.streaming.order import OffsetOrderedHandler, without_rate_limit
from emberlog.streaming.runner import run_batches, run_to_folder
from emberlog.streaming.state import (
    prepend_carried_rows,
    drop_carried_rows,
    deduplicate_batch,
)
from emberlog.workspace import Workspace

_PARTITION_KEYS = ["topic", "log_partition"]
_CONTENT_COLUMNS = ["record_key", "record_time", "record_value"]
_PROGRESS_SCHEMA = "topic string, log_partition int, log_offset bigint, copied bigint"


def compact(records: DataFrame) -> DataFrame:
    """Return the latest record per topic, partition and key, unless it is a tombstone.

    `superseded` counts the earlier records that it replaces. Records with a null key are dropped.
    """
    keys = [*_PARTITION_KEYS, "record_key"]
    latest = latest_by_key(drop_null_keys(records), keys, ["log_offset"])
    # Identify duplicates by offset alone, so that only each task's latest values are shuffled.
    counts = (
        drop_null_keys(records)
        .groupBy(*keys)
        .agg((count_distinct("log_offset") - 1).alias("superseded"))
    )
    return latest.filter(col("record_value").isNotNull()).join(counts, keys)


def compact_topics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compact the archived topics to the latest value per key, without decoding them."""
    workspace = workspace or Workspace.scratch(spark)
    compacted = compact(read_table(spark, data_dir, "wire_records"))
    published = publish(
        compacted, workspace.output("compacted"), partition_by=["topic"]
    )
    return published.select(
        *_PARTITION_KEYS,
        "record_key",
        "log_offset",
        "record_time",
        "record_value",
        "superseded",
    )


def rekey_by_device(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    partitions: int = 6,
) -> DataFrame:
    """Re-key records by the device ID in the payload and repartition the topic on the new key.

    A record without a device ID, such as a tombstone, keeps its key. Within a target partition,
    each key's records are sorted by time, and a hot key can span multiple files.
    """
    job = "rekey_by_device"
    workspace = workspace or Workspace.scratch(spark)
    new_key = coalesce(col("device_id").cast("string"), "record_key")
    records = read_table(spark, data_dir, "telemetry_log")
    publish(records.filter(new_key.isNull()), workspace.rejects(job))

    rekeyed = records.filter(new_key.isNotNull()).withColumns(
        {
            "new_key": new_key,
            "key_changed": ~equal_null("record_key", new_key),
            "target_partition": partition_by_key(new_key, partitions),
        }
    )
    ordering = sampled_order(
        rekeyed, ["target_partition", "new_key"], ["record_time", *POSITION_COLUMNS]
    )
    sorted_records = with_row_number(rekeyed, ordering, "key_seq", sort=True)
    published = publish(
        sorted_records,
        workspace.output("telemetry_by_device"),
        ["target_partition"],
        presorted=True,
    )
    return published.select(
        *POSITION_COLUMNS, "new_key", "key_changed", "key_seq", "target_partition"
    )


def lake_sink(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write every raw record to the data lake exactly as delivered, partitioned by topic and UTC date."""
    job = "lake_sink"
    workspace = workspace or Workspace.scratch(spark)
    records = stream_table(spark, data_dir, "wire_records", workspace)
    records = observe_metrics(
        records, job, value_bytes=F.sum(octet_length("record_value"))
    )
    dated_records = records.withColumn("record_date", utc_date("record_time"))
    lake = run_to_folder(
        dated_records, workspace, job, "lake", partition_by=["topic", "record_date"]
    )
    return lake.select(
        "topic",
        "record_date",
        *POSITION_COLUMNS,
        *_CONTENT_COLUMNS,
        header_count().alias("header_count"),
    )


def mirror_topics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Mirror all topics in offset order, mapping source offsets to contiguous target offsets.

    The state holds the last source offset and the number of records copied for each partition.
    """
    job = "mirror_topics"
    workspace = workspace or Workspace.scratch(spark)
    schema = f"{SCHEMAS['wire_records']}, target_offset bigint"
    mirror = BatchFolder(
        spark, workspace.output("mirror"), schema, partition_by=["topic"]
    )
    dedup_index = HourlyIndex(
        mirror, "record_time", workspace.state(job, "seen_by_hour"), SEEN_SCHEMA
    )
    progress = BatchFolder(spark, workspace.state(job, "progress"), _PROGRESS_SCHEMA)

    def mirror_batch(batch: DataFrame, batch_id: int) -> None:
        prior_state = progress.read_newest(before=batch_id)
        new_records = deduplicate_batch(batch, dedup_index, batch_id)
        records = prepend_carried_rows(prior_state, new_records)
        preceding_count = total(coalesce("copied", lit(1)))
        numbered = with_running_aggregates(
            records, offset_order(*_PARTITION_KEYS), target_offset=preceding_count
        )
        copied = dedup_index.append(
            drop_carried_rows(numbered, col("target_offset") > 0), batch_id
        )

        batch_offsets = copied.select(
            *_PARTITION_KEYS, "log_offset", col("target_offset") + 1
        )
        new_state = (
            prior_state.union(batch_offsets)
            .groupBy(*_PARTITION_KEYS)
            .max("log_offset", "copied")
        )
        progress.append(new_state.toDF(*progress.columns), batch_id)

    records = stream_table(
        spark, data_dir, "wire_records", without_rate_limit(workspace)
    )
    run_batches(
        records, workspace, job, OffsetOrderedHandler(workspace, job, mirror_batch)
    )
    return mirror.read().select(
        "topic",
        *POSITION_COLUMNS,
        "target_offset",
        *_CONTENT_COLUMNS,
        header_count().alias("header_count"),
    )
