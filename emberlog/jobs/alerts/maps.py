"""Aggregate readings and alerts on a latitude/longitude grid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    min_by,
    when,
)

from emberlog.functions.time import utc_date
from emberlog.jobs.telemetry import degrees_over_threshold, read_devices, read_readings
from emberlog.operators.components import connected_components
from emberlog.operators.joins import asof_join, lookup_join
from emberlog.operators.records import drop_null_keys
from emberlog.plans.lineage import materialize
from emberlog.sources.tables import read_table


def temperature_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 1
) -> DataFrame:
    """Aggregate daily temperatures and alerts by grid cell, using the device location as of each reading."""
    readings = read_readings(spark, data_dir).select(
        "record_key", "record_time", "log_offset", "temperature"
    )
    versions = drop_null_keys(read_table(spark, data_dir, "device_log")).select(
        "record_key",
        "record_time",
        "log_offset",
        "temperature_threshold",
        *_grid_cell(cells_per_degree)
    )
    return (
        asof_join(readings, versions, "device")
        .select("record_key", "record_time", "temperature", "device.*")
        .dropna(subset=["temperature_threshold", "cell_lat"])
        .groupBy(utc_date("record_time").alias("reading_date"), "cell_lat", "cell_lon")
        .agg(
            count_distinct("record_key").alias("devices"),
            count("*").alias("readings"),
            count_if(degrees_over_threshold() > 0).alias("alerts"),
            avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def hot_zones(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Cluster adjacent cells with overheating devices into zones, to distinguish site-wide heat from faults.

    Each zone is identified by its lowest-numbered cell.
    """
    max_temperatures = (
        read_readings(spark, data_dir)
        .groupBy("record_key")
        .agg(F.max("temperature").alias("temperature"))
    )
    # Number cells in row-major order, with a padding column so that adjacency does not wrap between rows.
    row_length = 360 * cells_per_degree + 2
    cells = (
        max_temperatures.join(
            read_devices(spark, data_dir, "latitude", "longitude"), "record_key"
        )
        .filter(degrees_over_threshold() > 0)
        .select(*_grid_cell(cells_per_degree))
        .dropna()
        .groupBy("cell_lat", "cell_lon")
        .agg(count("*").alias("hot_devices"))
        .withColumn(
            "node", col("cell_lat").cast("bigint") * row_length + col("cell_lon")
        )
        .transform(materialize)
    )
    forward_neighbours = array(
        *[
            col("node") + offset
            for offset in (1, row_length - 1, row_length, row_length + 1)
        ]
    )
    candidate_edges = cells.select(
        col("node").alias("origin"), explode(forward_neighbours).alias("node")
    )
    components = connected_components(candidate_edges.join(cells, "node", "left_semi"))
    zoned_cells = cells.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    zones = zoned_cells.groupBy("root").agg(
        min_by("cell_lat", "node").alias("zone_lat"),
        min_by("cell_lon", "node").alias("zone_lon"),
        count("*").alias("zone_cells"),
        F.sum("hot_devices").alias("zone_devices"),
    )
    return lookup_join(zoned_cells, zones, ["root"]).drop("root", "node")


def _grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid cell columns; null for out-of-range coordinates or (0, 0), which means unknown."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    is_valid = is_in_range & ((latitude != 0) | (longitude != 0))
    return [
        when(is_valid, floor(degrees * cells_per_degree)).cast("int").alias(name)
        for name, degrees in (("cell_lat", latitude), ("cell_lon", longitude))
    ]
