"""Daily and hourly reports on the telemetry topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from emberlog.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    utc_date,
)
from emberlog.jobs.readings.filters import filter_high_records
from emberlog.jobs.telemetry import read_readings
from emberlog.operators.ranking import top_k_per_group
from emberlog.operators.records import drop_tombstones
from emberlog.sources.tables import read_table

# A sketch of 2^14 entries is exact up to that many keys, and has a standard error of 0.8% above that.
_SKETCH_BITS = 14


def hottest_devices_daily(
    spark: SparkSession, data_dir: str, top_k: int = 10
) -> DataFrame:
    """Rank the `top_k` devices per UTC day by the number of minutes at or above 30 degrees."""
    daily_stats = (
        filter_high_records(read_readings(spark, data_dir))
        .groupBy(utc_date("record_time").alias("reading_date"), "record_key")
        .agg(
            count_distinct(period_index("record_time", MINUTE)).alias("hot_minutes"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    order_by = [desc("hot_minutes"), desc("max_temperature"), asc("record_key")]
    return top_k_per_group(daily_stats, ["reading_date"], order_by, top_k).select(
        "reading_date", "place", "record_key", "hot_minutes", "max_temperature"
    )


def schema_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of each schema version and how producers populate the newer fields.

    A `read_at` in 1970 indicates a producer that writes epoch seconds instead of milliseconds.
    """
    daily_total = F.sum("records").over(Window.partitionBy("record_date"))
    return (
        drop_tombstones(read_table(spark, data_dir, "telemetry_log"), "temperature")
        .groupBy(utc_date("record_time").alias("record_date"), "schema_version")
        .agg(
            count("*").alias("records"),
            count_distinct("record_key").alias("devices"),
            count("humidity").alias("with_humidity"),
            count("read_at").alias("with_read_at"),
            count_if(year("read_at") == 1970).alias("read_at_in_1970"),
        )
        .select(
            "record_date",
            "schema_version",
            "records",
            "devices",
            (col("records") / daily_total).alias("day_share"),
            "with_humidity",
            "with_read_at",
            "read_at_in_1970",
        )
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per UTC hour and day.

    Only fixed-size sketches are shuffled, and daily sketches are unions of hourly ones. A theta sketch
    depends only on the set of keys, so duplicates and arrival order do not affect the estimate.
    """
    # Hash the keys first because the sketch ignores empty strings.
    hourly_sketches = (
        read_readings(spark, data_dir)
        .groupBy(floor_time("record_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg(xxhash64("record_key"), _SKETCH_BITS).alias("keys"),
        )
    )
    return (
        hourly_sketches.withColumn("day", floor_time("hour", DAY))
        .unpivot(["readings", "keys"], ["hour", "day"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            theta_sketch_estimate(theta_union_agg("keys", _SKETCH_BITS)).alias(
                "devices"
            ),
        )
    )
