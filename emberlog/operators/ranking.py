"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit before the shuffle too, so each task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows, with a 1-based row number in `place`, avoiding a full global sort."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
