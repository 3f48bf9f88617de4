"""Change data capture (CDC) jobs that consume inserts, updates and deletes from the sales database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberlog.functions.money import sale_amount, total_revenue
from emberlog.functions.time import utc_date
from emberlog.jobs.sales.loading import SALE_KEY
from emberlog.operators.changelog import change_feed_to_changelog, latest_by_key
from emberlog.operators.hours import Hours
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.keyed_table import IS_DELETED, KeyedTable
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.runner import run_batches
from emberlog.workspace import Workspace

_COPY_SCHEMA = (
    "transaction_id string, inserted_at timestamp, product_id string, category string, "
    "quantity int, price decimal(10,2), last_position bigint"
)
_REVENUE_SCHEMA = (
    "category string, sale_date date, sale_count bigint, revenue decimal(38,2)"
)


def cdc_apply(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the CDC feed to a replica of the sales table, handling out-of-order changes."""
    workspace = workspace or Workspace.scratch(spark)
    replica = _init_sales_replica(spark, data_dir, workspace.output("sales_copy"))
    run_batches(
        _stream_latest_sale_changes(spark, data_dir, workspace),
        workspace,
        "cdc_apply",
        replica.merge,
    )
    return replica.read()


def stream_cdc_revenue(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally maintain daily revenue per category as sales are inserted, updated and deleted.

    Each batch retracts the old values of changed sales from the summary and adds their new values.
    Old values come from the stored replica rather than the feed's before images.
    """
    job = "stream_cdc_revenue"
    workspace = workspace or Workspace.scratch(spark)
    replica = _init_sales_replica(spark, data_dir, workspace.state(job, "sales"))
    summaries = BatchFolder(spark, workspace.output("daily_revenue"), _REVENUE_SCHEMA)

    def read_summary(before: int | None = None) -> DataFrame:
        if summaries.batch_ids(before):
            return summaries.read_newest(before)
        return _aggregate_revenue(_entries(replica.read(before), sign=1))

    def update_summary(changes: DataFrame, batch_id: int) -> None:
        changed_sales = replica.merge(changes, batch_id)
        previous_sales = replica.read(batch_id, Hours.of(changed_sales, "inserted_at"))
        retractions = _entries(
            previous_sales.join(changed_sales, SALE_KEY, "left_semi"), sign=-1
        )
        additions = _entries(changed_sales.filter(~col(IS_DELETED)), sign=1)
        summaries.append(
            _aggregate_revenue(
                read_summary(before=batch_id).union(retractions).union(additions)
            ),
            batch_id,
        )

    run_batches(
        _stream_latest_sale_changes(spark, data_dir, workspace),
        workspace,
        job,
        update_summary,
    )
    return read_summary()


def _init_sales_replica(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    table = KeyedTable(spark, path, _COPY_SCHEMA, SALE_KEY, time="inserted_at")
    sales = read_table(spark, data_dir, "sales_transactions")
    table.initialize(sales.withColumn("last_position", lit(None).cast("bigint")))
    return table


def _stream_latest_sale_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Stream the latest change for each sale by commit order. Spark's state store also retains deletes."""
    change_feed = stream_table(spark, data_dir, "sales_changes", workspace)
    latest_changes = latest_by_key(
        change_feed_to_changelog(change_feed, SALE_KEY), SALE_KEY, ["log_position"]
    )
    return latest_changes.withColumnRenamed("log_position", "last_position")


def _entries(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        "category",
        utc_date("inserted_at").alias("sale_date"),
        lit(sign).alias("sale_count"),
        (sale_amount() * sign).alias("revenue"),
    )


def _aggregate_revenue(entries: DataFrame) -> DataFrame:
    grouped = entries.groupBy("category", "sale_date")
    totals = grouped.agg(
        F.sum("sale_count").alias("sale_count"),
        total_revenue("revenue").alias("revenue"),
    )
    return totals.filter(col("sale_count") > 0)
