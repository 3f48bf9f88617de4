"""Full and incremental exports of the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from emberlog.functions.money import total_revenue
from emberlog.functions.time import utc_date
from emberlog.operators.records import key_by_field
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sources.tables import read_table
from emberlog.streaming.polling import TimestampPoller
from emberlog.streaming.runner import repeat
from emberlog.workspace import Workspace

EXPORT_SCHEMA = (
    "transaction_id string, inserted_at timestamp, record_key string, product_id string, "
    "category string, quantity int, price decimal(10,2), poll_no int"
)


def sales_incremental_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    polls: int = 3,
    settle_seconds: float | None = None,
) -> DataFrame:
    """Publish sales newer than the saved high-water mark as records keyed by transaction ID.

    The backlog is split across `polls` polls, so a failure only requires retrying one. For a table
    with concurrent writes, `settle_seconds` defers the most recent rows to the next poll. If
    `run_seconds` is set, the job keeps polling.
    """
    job = "sales_incremental_export"
    workspace = workspace or Workspace.scratch(spark)
    topic = BatchFolder(spark, workspace.output("sales_export"), EXPORT_SCHEMA)
    poller = TimestampPoller(topic, workspace.state(job, "marks"), "inserted_at")
    poll_counts = iter([polls])

    def export_new_sales() -> None:
        sales = key_by_field(
            read_table(spark, data_dir, "sales_transactions"), "transaction_id"
        )
        poller.catch_up(sales, next(poll_counts, 1), settle_seconds)

    repeat(workspace, export_new_sales)
    return topic.read()


def sales_table_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Export the full sales table partitioned by date, and compute control totals from the output files.

    Rows are range-partitioned on the primary key, timestamp first, into `slices` partitions. This keeps
    tasks balanced even when daily volume is skewed, and each writes to only a few date directories.
    By default, Spark chooses the number of partitions.
    """
    workspace = workspace or Workspace.scratch(spark)
    sales = read_table(spark, data_dir, "sales_transactions").withColumn(
        "sale_date", utc_date("inserted_at")
    )
    range_key = ("inserted_at", "transaction_id")
    repartitioned = (
        sales.repartitionByRange(*range_key)
        if slices is None
        else sales.repartitionByRange(slices, *range_key)
    )
    exported = publish(
        repartitioned, workspace.output("sales_by_day"), partition_by=["sale_date"]
    )
    return exported.groupBy("sale_date").agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transaction_ids"),
        F.sum("quantity").alias("units"),
        total_revenue().alias("revenue"),
        F.min("inserted_at").alias("first_at"),
        F.max("inserted_at").alias("last_at"),
    )
