"""End-to-end sales pipeline: topic to table, table to topic, topic to summary."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from emberlog.functions.money import sale_amount, total_revenue
from emberlog.functions.time import HOUR, floor_time
from emberlog.jobs.sales.exports import EXPORT_SCHEMA
from emberlog.jobs.sales.loading import (
    REJECTED_SALE_SCHEMA,
    SALE_KEY,
    SALES_TABLE,
    validate_sales,
    insert_sales,
)
from emberlog.operators.changelog import latest_by_key
from emberlog.operators.hours import Hours
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.records import POSITION_COLUMNS, key_by_field
from emberlog.plans.lineage import cached
from emberlog.relational import open_table
from emberlog.relational.definition import TableColumn
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.keyed_table import IS_DELETED, KeyedTable
from emberlog.sources.logs import TRANSACTIONS_TOPIC
from emberlog.sources.tables import read_registry, stream_archive
from emberlog.streaming.frames import frame_consumer, frame_values
from emberlog.streaming.polling import TimestampPoller
from emberlog.streaming.runner import BatchHandler, repeat, run_batches, stream_id
from emberlog.workspace import Workspace

_JOB = "sales_end_to_end"
_LOADED_AT = TableColumn("loaded_at", "timestamp", required=True)
_SOURCE_POSITION_COLUMNS = (
    TableColumn("log_partition", "int", required=True),
    TableColumn("log_offset", "bigint", required=True),
)
_HOUR_KEY = ["category", "hour_start"]
_HOURLY_SCHEMA = "category string, hour_start timestamp, sale_count bigint, units bigint, revenue decimal(38,2)"


def sales_end_to_end(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load encoded transactions into a new table, export them incrementally, and aggregate them by hour.

    The stages run sequentially on the available data, repeating if `run_seconds` is set, and each resumes
    from its own checkpoint. The export polls on `loaded_at`, so it also picks up late sales and those
    that replace a sale loaded from a higher offset. The replaced sale is then retracted from the summary.
    """
    workspace = workspace or Workspace.scratch(spark)
    run_once_workspace = replace(workspace, run_seconds=None)
    reader_schema = read_registry(spark, data_dir).get(TRANSACTIONS_TOPIC).schema
    table = open_table(spark, workspace.database, "decoded_sales")
    table.prepare(
        replace(
            SALES_TABLE,
            columns=(*SALES_TABLE.columns, _LOADED_AT, *_SOURCE_POSITION_COLUMNS),
        )
    )
    rejects = BatchFolder(
        spark, workspace.rejects(f"{_JOB}_sales"), REJECTED_SALE_SCHEMA
    )
    export_topic = BatchFolder(
        spark,
        workspace.output("decoded_sales_export"),
        f"{EXPORT_SCHEMA}, loaded_at timestamp",
    )
    poller = TimestampPoller(
        export_topic, workspace.state(_JOB, "marks"), _LOADED_AT.name
    )
    summary = KeyedTable(
        spark,
        workspace.output("hourly_sales"),
        _HOURLY_SCHEMA,
        _HOUR_KEY,
        time="hour_start",
    )
    load_stream_id = stream_id(spark, workspace, _JOB)

    def load_batch(frames: DataFrame, batch_id: int) -> None:
        # Keep `loaded_at` above the high-water mark even if there is clock skew between runs.
        loaded_at_ms = max(
            time.time_ns() // 1_000_000, (poller.mark() or 0) // 1000 + 1
        )
        loaded_at = timestamp_millis(lit(loaded_at_ms)).alias(_LOADED_AT.name)
        records = frames.select(
            *POSITION_COLUMNS, "record_time", "payload.*", loaded_at
        )
        with cached(validate_sales(records, table)) as validated:
            insert_sales(validated, table, rejects, load_stream_id, batch_id)

    load_handler = frame_consumer(
        spark, data_dir, reader_schema, workspace, _JOB, load_batch
    )
    summary_handler = _make_summary_handler(spark, workspace, summary)

    def run_stages() -> None:
        run_batches(
            frame_values(
                stream_archive(spark, data_dir, TRANSACTIONS_TOPIC, run_once_workspace)
            ),
            run_once_workspace,
            _JOB,
            load_handler,
        )
        poller.poll(key_by_field(table.read(), "transaction_id"))
        run_batches(
            export_topic.stream(),
            run_once_workspace,
            f"{_JOB}_summary",
            summary_handler,
        )

    repeat(workspace, run_stages)
    return summary.read()


def _make_summary_handler(
    spark: SparkSession, workspace: Workspace, summary: KeyedTable
) -> BatchHandler:
    """Return a handler that adds exported sales to the summary and retracts their previous versions."""
    counted_sales = KeyedTable(
        spark,
        workspace.state(_JOB, "counted"),
        EXPORT_SCHEMA,
        SALE_KEY,
        time="inserted_at",
    )

    def update_summary(records: DataFrame, batch_id: int) -> None:
        sales = counted_sales.merge(
            latest_by_key(records, SALE_KEY, ["poll_no"]), batch_id
        )
        affected_hours = Hours.of(sales, "inserted_at")
        replaced_sales = null_safe_semi_join(
            counted_sales.read(batch_id, affected_hours), sales, SALE_KEY
        )
        deltas = _entries(sales, sign=1).union(_entries(replaced_sales, sign=-1))
        previous_totals = null_safe_semi_join(
            summary.read(batch_id, affected_hours),
            deltas.select(*_HOUR_KEY).distinct(),
            _HOUR_KEY,
        )
        new_totals = (
            previous_totals.union(deltas)
            .groupBy(*_HOUR_KEY)
            .agg(
                F.sum("sale_count").alias("sale_count"),
                F.sum("units").alias("units"),
                total_revenue("revenue").alias("revenue"),
            )
        )
        summary.merge(
            new_totals.withColumn(IS_DELETED, col("sale_count") == 0), batch_id
        )

    return update_summary


def _entries(sales: DataFrame, sign: int) -> DataFrame:
    hour_start = floor_time("inserted_at", HOUR).alias("hour_start")
    return sales.select(
        "category",
        hour_start,
        lit(sign),
        col("quantity").cast("bigint") * sign,
        sale_amount() * sign,
    )
