"""K-means clustering of devices by temperature profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from emberlog.jobs.telemetry import read_readings
from emberlog.operators.clustering import k_means


def device_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_readings: int = 10
) -> DataFrame:
    """Cluster devices by temperature mean and standard deviation to find those that can share a threshold."""
    counts = read_readings(spark, data_dir).groupBy("record_key", "temperature").count()
    # Exact decimal sums keep each device's features deterministic across runs.
    weight = col("count").cast("decimal(14)")
    temperature = col("temperature")
    n_readings = F.sum(weight)
    total = F.sum(weight * temperature)
    sum_of_squares = F.sum(weight * temperature * temperature)
    features = (
        counts.groupBy("record_key")
        .agg(
            n_readings.alias("readings"),
            (total.cast("double") / n_readings).alias("mean_temperature"),
            (sqrt(n_readings * sum_of_squares - total * total) / n_readings).alias(
                "spread"
            ),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )
    return k_means(features, ["mean_temperature", "spread"], clusters).select(
        *features.columns,
        "cluster_no",
        col("centre")[0].alias("centre_mean"),
        col("centre")[1].alias("centre_spread"),
    )
