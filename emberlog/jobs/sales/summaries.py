"""Sales aggregations by category. Returns are included with their negative quantities."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, trunc

from emberlog.functions.money import total_revenue
from emberlog.functions.time import utc_date
from emberlog.operators.ranking import top_k_per_group
from emberlog.operators.windows import aggregate_windows, with_watermark
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.runner import run_to_table
from emberlog.workspace import Workspace

SUMMARY_KEY = ["category", "window_start"]


def summarise_sales(sales: DataFrame, window_duration: timedelta) -> DataFrame:
    """Aggregate sale count, units and revenue per category and window."""
    return aggregate_windows(
        sales,
        "category",
        "inserted_at",
        window_duration,
        sale_count=count("*"),
        units=F.sum("quantity"),
        revenue=total_revenue(),
    )


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    window_minutes: int = 1,
    grace_minutes: int | None = None,
) -> DataFrame:
    """Maintain sale count, units and revenue per category and window (one minute by default).

    Late sales are never dropped unless `grace_minutes` sets a watermark, which also lets Spark evict window state.
    """
    job = "sales_summary"
    workspace = workspace or Workspace.scratch(spark)
    sales = stream_table(spark, data_dir, "sales_transactions", workspace)
    if grace_minutes is not None:
        sales = with_watermark(sales, "inserted_at", timedelta(minutes=grace_minutes))
    summary = summarise_sales(sales, timedelta(minutes=window_minutes))
    return run_to_table(summary, workspace, job, job, SUMMARY_KEY)


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank the top `k` products by revenue per category and week. Weeks start on Monday in UTC."""
    keys = ["week_start", "category"]
    product_totals = (
        read_table(spark, data_dir, "sales_transactions")
        .withColumn("week_start", trunc(utc_date("inserted_at"), "week"))
        .groupBy(*keys, "product_id")
        .agg(F.sum("quantity").alias("units"), total_revenue().alias("revenue"))
    )
    category_totals = product_totals.groupBy(*keys).agg(
        total_revenue("revenue").alias("category_revenue")
    )
    ranked = top_k_per_group(
        product_totals, keys, [desc("revenue"), asc("product_id")], k
    )
    return ranked.join(category_totals, keys).select(
        *keys, "place", "product_id", "units", "revenue", "category_revenue"
    )
