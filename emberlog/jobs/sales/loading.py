"""Load the transactions topic into the sales table and reconcile the two."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lit, struct, when

from emberlog.functions import all_of
from emberlog.functions.money import float_to_decimal, total_revenue
from emberlog.functions.time import SECOND, floor_time, utc_date
from emberlog.operators.changelog import earliest_by_key
from emberlog.operators.hours import Hours
from emberlog.operators.joins import LookupTable
from emberlog.operators.records import POSITION_COLUMNS, drop_tombstones
from emberlog.plans.lineage import cached, materialize
from emberlog.relational import Table, open_table
from emberlog.relational.definition import TableColumn, TableDefinition
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.order import (
    OffsetOrderedHandler,
    require_rising_offsets,
    without_rate_limit,
)
from emberlog.streaming.runner import run_batches, stream_id
from emberlog.workspace import Workspace

SALE_KEY = ["transaction_id", "inserted_at"]
SALE_VALUES = ["product_id", "category", "quantity", "price"]
SALES_TABLE = TableDefinition(
    (
        TableColumn("transaction_id", "string", required=True, max_length=50),
        TableColumn("inserted_at", "timestamp", required=True),
        TableColumn("product_id", "string", required=True, max_length=50),
        TableColumn("category", "string", required=True, max_length=100),
        TableColumn("quantity", "int", required=True),
        TableColumn("price", "decimal(10,2)", required=True),
    ),
    primary_key=tuple(SALE_KEY),
)
REJECTED_SALE_SCHEMA = (
    "log_partition int, log_offset bigint, transaction_id string, inserted_at timestamp, "
    "product_id string, category string, quantity int, sent_price float, reason string"
)


def with_insert_time(records: DataFrame) -> DataFrame:
    """Add `inserted_at`, the record time truncated to seconds, so that reloads produce the same key."""
    return records.withColumn("inserted_at", floor_time("record_time", SECOND))


def validate_sales(records: DataFrame, table: Table) -> DataFrame:
    """Convert transaction records to table rows, with a rejection `reason` for each invalid row."""
    return table.definition().check(
        with_insert_time(records).withColumn("sent_price", col("price"))
    )


def insert_sales(
    validated: DataFrame,
    table: Table,
    rejects: BatchFolder,
    query_id: str,
    batch_id: int,
) -> None:
    """Insert a cached batch from `validate_sales`, writing constraint violations to `rejects`.

    Valid records are deduplicated by primary key, keeping the lowest offset, then the lowest partition.
    If the table stores log positions, existing rows are ranked too and may be replaced; otherwise they are kept.
    """
    load_id = f"{query_id}-{batch_id}"
    can_replace = set(POSITION_COLUMNS) <= set(table.definition().names)
    # Pack the rank into one number: unlike a struct, its minimum can be aggregated without a sort.
    rank = col("log_offset") * lit(Decimal(2**32)) + col("log_partition")
    existing = table.read().filter(
        Hours.of(validated, "inserted_at").hold("inserted_at")
    )
    if not can_replace:
        existing = existing.withColumns(
            {"log_offset": lit(-(2**63)), "log_partition": lit(0)}
        )
    valid = validated.filter(col("reason").isNull())
    candidates = valid.select(*SALE_KEY, rank.alias("rank"), lit(False).alias("old"))
    candidates = candidates.union(existing.select(*SALE_KEY, rank, lit(True)))
    key_stats = candidates.groupBy(*SALE_KEY).agg(
        F.min("rank").alias("winner"),
        F.max("old").alias("is_stored"),
        count("*").alias("claims"),
    )
    conflicts = LookupTable(key_stats.filter(col("claims") > 1), SALE_KEY)

    duplicate_reason = when(rank != col("winner"), "duplicate_key")
    flagged = conflicts.join(validated, "left").withColumn(
        "reason", coalesce("reason", duplicate_reason)
    )
    rejected = flagged.dropna(subset="reason")
    accepted = conflicts.join(valid, "left").filter(duplicate_reason.isNull())
    if can_replace:
        superseded = conflicts.join(existing).withColumns(
            {"reason": duplicate_reason, "sent_price": col("price").cast("float")}
        )
        rejected = rejected.select(*rejects.columns).union(
            superseded.dropna(subset="reason").select(*rejects.columns)
        )
    # Write rejects first: once the batch is in the table, a replay would flag all of its rows as duplicates.
    rejects.append(rejected, batch_id)
    table.append(accepted.filter(~equal_null("is_stored", lit(True))), load_id)
    if can_replace and not superseded.dropna(subset="reason").isEmpty():
        table.replace(accepted.filter("is_stored"), f"{load_id}-replacing")


def sales_to_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the transactions topic into a copy of the sales table, enforcing its schema and primary key."""
    job, workspace = "sales_to_table", workspace or Workspace.scratch(spark)
    table = open_table(spark, workspace.database, "sales")
    table.prepare(SALES_TABLE)
    table.append(read_table(spark, data_dir, "sales_transactions"), "initial")
    rejects = BatchFolder(spark, workspace.rejects(job), REJECTED_SALE_SCHEMA)
    query_id = stream_id(spark, workspace, job)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(validate_sales(batch, table)) as validated:
            require_rising_offsets(validated, workspace, job, batch_id)
            insert_sales(validated, table, rejects, query_id, batch_id)

    records = stream_table(
        spark, data_dir, "transaction_log", without_rate_limit(workspace)
    )
    sales = (
        drop_tombstones(records, "transaction_id")
        .drop("record_key")
        .withColumn("log_partition", lit(0))
    )
    run_batches(sales, workspace, job, OffsetOrderedHandler(workspace, job, load_batch))
    return table.read()


def compare_sales(transaction_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Full outer join the log and table on the sale key, returning `in_log`, `in_table` and a match `status`."""
    records = with_insert_time(drop_tombstones(transaction_log, "transaction_id"))
    log_sales = earliest_by_key(
        records.select(*SALE_KEY, *SALE_VALUES, "log_offset"), SALE_KEY, ["log_offset"]
    )
    log_sales = log_sales.withColumn("price", float_to_decimal("price"))
    in_log = col("in_log")
    in_table = col("in_table")
    status = (
        when(in_table.isNull(), "only_log")
        .when(in_log.isNull(), "only_table")
        .when(all_of(in_log[name] == in_table[name] for name in SALE_VALUES), "matched")
        .otherwise("differs")
    )
    return (
        log_sales.select(*SALE_KEY, struct("log_offset", *SALE_VALUES).alias("in_log"))
        .join(
            sales.select(*SALE_KEY, struct(*SALE_VALUES).alias("in_table")),
            SALE_KEY,
            "full",
        )
        .withColumn("status", status)
    )


def sales_reconciliation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Reconcile the topic with the table, reporting matched, mismatched and missing sales per day."""
    workspace = workspace or Workspace.scratch(spark)
    compared = compare_sales(
        read_table(spark, data_dir, "transaction_log"),
        read_table(spark, data_dir, "sales_transactions"),
    )
    revenue = total_revenue(col("in_table.quantity") * col("in_table.price"))
    with cached(compared):
        publish(
            compared.filter(col("status") != "matched"),
            workspace.output("unmatched_sales"),
        )
        daily_groups = compared.groupBy(
            utc_date("inserted_at").alias("sale_date"), "status"
        )
        return materialize(
            daily_groups.agg(
                count("*").alias("sale_count"), revenue.alias("table_revenue")
            )
        )
