"""Decoded log tables for topics, and conversion between wire records and decoded rows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructType

from emberlog.avro.frames import encode_frame, is_encodable
from emberlog.avro.registry import Registry
from emberlog.avro.schema import RecordSchema
from emberlog.functions.casts import convert
from emberlog.sources.schemas import SCHEMAS

TELEMETRY_TOPIC = "temperature-telemetry"
DEVICES_TOPIC = "devices"
USERS_TOPIC = "users"
TRANSACTIONS_TOPIC = "_transactions"

# Maps record field names to column names where they differ.
RENAMED_FIELDS = {"id": "device_id"}


def column_name_for_field(field_name: str) -> str:
    """Return the column name for a record field."""
    return RENAMED_FIELDS.get(field_name, field_name)


@dataclass(frozen=True)
class DecodedLog:
    """A table with a topic's fields as columns, in which a null `value_column` marks a tombstone."""

    table: str
    topic: str
    value_column: str

    def reader(self, registry: Registry) -> RecordSchema:
        """Return the topic's latest schema, with logical types removed from fields stored as bigint."""
        long_columns = {
            column.name
            for column in StructType.fromDDL(SCHEMAS[self.table])
            if column.dataType == LongType()
        }
        fields = registry.get(self.topic).schema.fields
        return RecordSchema(
            tuple(
                replace(f, logical_type=None) if f.name in long_columns else f
                for f in fields
            )
        )

    def records(self, decoded_df: DataFrame) -> DataFrame:
        """Conform valid frames and tombstones from `decode_frames` (batch or streaming) to this log's schema."""
        valid_df = decoded_df.filter(col("reason").isNull()).select("*", "payload.*")
        valid_df = valid_df.withColumnsRenamed(
            {"writer_version": "schema_version", **RENAMED_FIELDS}
        )
        return _conform_to_schema(valid_df, self.table)

    def encode(self, df: DataFrame, registry: Registry) -> tuple[DataFrame, DataFrame]:
        """Encode `df` with the topic's latest schema. Return the frames and the unencodable records."""
        writer_schema = registry.get(self.topic)
        dtypes = dict(df.dtypes)
        values = {
            field.name: convert(col(column), dtypes[column], field.spark_type)
            for field in writer_schema.schema.fields
            if (column := column_name_for_field(field.name)) in dtypes
        }
        is_tombstone = col(self.value_column).isNull()
        schema_id = when(~is_tombstone, writer_schema.schema_id)
        is_valid = is_tombstone | is_encodable([writer_schema], schema_id, values)
        frames_df = df.filter(is_valid).withColumns(
            {
                "topic": lit(self.topic),
                "record_value": encode_frame([writer_schema], schema_id, values),
            }
        )
        return _conform_to_schema(frames_df, "wire_records").fillna(
            {"log_partition": 0}
        ), df.filter(~is_valid)


DECODED_LOGS = {
    log.table: log
    for log in (
        DecodedLog("telemetry_log", TELEMETRY_TOPIC, "temperature"),
        DecodedLog("device_log", DEVICES_TOPIC, "temperature_threshold"),
        DecodedLog("user_log", USERS_TOPIC, "userid"),
        DecodedLog("transaction_log", TRANSACTIONS_TOPIC, "transaction_id"),
    )
}


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    dtypes, columns = dict(df.dtypes), []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        value = col(field.name) if field.name in dtypes else lit(None)
        converted = convert(
            value, dtypes.get(field.name, "void"), field.dataType.simpleString()
        )
        columns.append(converted.alias(field.name))
    return df.select(*columns)
