"""Synthetic data generators for testing jobs and sizing clusters.

By default, each generator produces as many rows as the corresponding source table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from emberlog.sinks.folders import publish
from emberlog.sources.generator import (
    Rule,
    choice,
    counter_rule,
    generate_table,
    integers,
    pattern_rule,
    reals,
    rules_from_schema,
)
from emberlog.sources.tables import read_table
from emberlog.workspace import Workspace

Rules = Mapping[str, Rule]

# Values to sample from when generating devices and transactions.
FIRMWARES = ["v1.2.3", "v1.3.1", "v2.0.0-beta", "v2.1.4", "v3.0.0"]
MODELS = [
    "TEMP-SENSOR-PRO",
    "ENV-MONITOR-3000",
    "CLIMATE-GUARD-X1",
    "SMART-THERMO-V2",
    "IoT-CLIMA-LITE",
]
LATITUDES = [
    52.52,
    48.86,
    51.51,
    41.39,
    48.21,
    59.44,
    52.23,
    50.85,
    55.76,
    38.72,
    44.84,
    37.98,
    42.70,
    50.08,
    53.35,
]
LONGITUDES = [
    13.41,
    2.35,
    -0.13,
    -2.17,
    16.37,
    24.75,
    21.01,
    4.35,
    37.62,
    -9.14,
    20.47,
    23.72,
    23.32,
    4.35,
    -6.26,
]
CATEGORIES = ["fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil"]

# The start and end of the UTC year 2018, and of the week from 2 June 2025, in epoch milliseconds.
YEAR_2018 = (1_514_764_800_000, 1_546_300_800_000)
SAMPLE_WEEK = (1_748_822_400_000, 1_749_427_200_000)

PRESETS: Mapping[str, Rules] = {
    "devices": {
        "device_id": counter_rule(),
        "serial": pattern_rule("SN[A-Z0-9]{8}"),
        "firmware": choice(FIRMWARES),
        "model": choice(MODELS),
        "temperature_threshold": integers(35, 40),
        "latitude": choice(LATITUDES, "double"),
        "longitude": choice(LONGITUDES, "double"),
    },
    "telemetry": {
        "device_id": counter_rule(last=100, dtype="int"),
        "temperature": integers(10, 45),
    },
    "transactions": {
        "transaction_id": pattern_rule("tx[1-9]{5}"),
        "product_id": pattern_rule("prod_[1-9]{3}"),
        "category": choice(CATEGORIES),
        "quantity": integers(1, 10),
        "price": reals(10, 200, "float"),
    },
    "users": {
        "registertime": integers(*YEAR_2018, "bigint"),
        "userid": pattern_rule("User_[1-9]"),
        "regionid": pattern_rule("Region_[1-9]"),
        "gender": choice(["MALE", "FEMALE", "OTHER"]),
    },
}


def _make_field_with_rule(name: str, primitive_type: str, **rule) -> dict:
    return {"name": name, "type": {"type": primitive_type, "arg.properties": rule}}


SENSOR_SCHEMA = {
    "type": "record",
    "name": "SensorReading",
    "fields": [
        _make_field_with_rule("sensor_id", "string", regex="sensor_[0-9]{3}"),
        _make_field_with_rule(
            "read_millis", "long", range={"min": SAMPLE_WEEK[0], "max": SAMPLE_WEEK[1]}
        ),
        _make_field_with_rule("temperature", "double", range={"min": -5, "max": 45}),
        _make_field_with_rule("humidity", "double", range={"min": 10, "max": 100}),
    ],
}


def generate_devices(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rows: int | None = None,
    seed: int = 0,
    key_field: str = "device_id",
    rules: Rules = PRESETS["devices"],
) -> DataFrame:
    """Generate keyed device records with sequential IDs starting at 1."""
    rows = _resolve_row_count(spark, data_dir, "device_log", rows)
    devices_df = generate_table(spark, rows, rules, seed, key_field)
    non_key_cols = [name for name in rules if name != key_field]
    return _publish_generated_records(
        devices_df.select(key_field, "record_key", *non_key_cols), workspace, "devices"
    )


def generate_telemetry(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rows: int | None = None,
    seed: int = 0,
    key_field: str = "device_id",
    rules: Rules = PRESETS["telemetry"],
) -> DataFrame:
    """Generate keyed readings that cycle through 100 device IDs."""
    rows = _resolve_row_count(spark, data_dir, "telemetry_log", rows)
    return _publish_generated_records(
        generate_table(spark, rows, rules, seed, key_field), workspace, "telemetry"
    )


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rows: int | None = None,
    seed: int = 0,
    key_field: str = "transaction_id",
    rules: Rules = PRESETS["transactions"],
) -> DataFrame:
    """Generate keyed sales records. Transaction IDs are randomly sampled, so they are not unique."""
    rows = _resolve_row_count(spark, data_dir, "transaction_log", rows)
    return _publish_generated_records(
        generate_table(spark, rows, rules, seed, key_field), workspace, "transactions"
    )


def generate_users(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rows: int | None = None,
    seed: int = 0,
    preset: str = "users",
    registered_millis: tuple[int, int] | None = None,
) -> DataFrame:
    """Generate user registrations from a named preset, dated within `registered_millis` (default: 2018)."""
    rules = dict(PRESETS[preset])
    if registered_millis is not None:
        rules["registertime"] = integers(*registered_millis, "bigint")
    rows = _resolve_row_count(spark, data_dir, "user_log", rows)
    return _publish_generated_records(
        generate_table(spark, rows, rules, seed), workspace, preset
    )


def generate_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rows: int | None = None,
    seed: int = 0,
    key_field: str = "sensor_id",
    schema: Mapping = SENSOR_SCHEMA,
) -> DataFrame:
    """Generate keyed sensor records from an Avro schema annotated with per-field generation rules."""
    rows = _resolve_row_count(spark, data_dir, "sensor_readings", rows)
    readings_df = generate_table(
        spark, rows, rules_from_schema(schema), seed, key_field
    )
    return _publish_generated_records(readings_df, workspace, "sensor_readings")


def _resolve_row_count(
    spark: SparkSession, data_dir: str, table: str, rows: int | None
) -> int:
    return read_table(spark, data_dir, table).count() if rows is None else rows


def _publish_generated_records(
    df: DataFrame, workspace: Workspace | None, name: str
) -> DataFrame:
    workspace = workspace or Workspace.scratch(df.sparkSession)
    return publish(df, workspace.output(f"generated_{name}"))
