"""Encode and decode frames: magic byte 0, a 4-byte big-endian schema ID, and one Avro record.

Header validation and logical type conversion run in the JVM. Only record bodies are sent to Python,
in Arrow batches, and all writer schema versions of a topic are decoded in a single pass.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    date_from_unix_date,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    struct,
    substr,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from emberlog.avro.batches import ARROW_TYPES, DecodedBatch, encode_batch
from emberlog.avro.registry import SUBJECT_SUFFIX, Registration, Registry
from emberlog.avro.schema import SPARK_TYPES, Field, RecordSchema
from emberlog.functions import all_of, map_lookup
from emberlog.functions.time import ntz_to_micros, to_utc_ntz
from emberlog.plans.shipping import ship_library

MAGIC = b"\x00"
HEADER_BYTES = 5
# Reader schema for validating frames without extracting any fields.
EMPTY_SCHEMA = RecordSchema(())
QUARANTINE_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, record_key string, record_value binary, "
    "frame_schema_id bigint, reason string"
)
OUT_OF_RANGE_TIME_SCHEMA = (
    "topic string, log_partition int, log_offset bigint, field string, millis bigint"
)
OUT_OF_RANGE_TIMES_TYPE = "array<struct<field:string,millis:bigint>>"

# Spark timestamps span about 292,000 years either side of 1970; this limit stays within that range.
_MAX_ABS_MILLIS = 9 * 10**15


def decode_frames(
    frames_df: DataFrame, registry: Registry, reader_schema: RecordSchema = EMPTY_SCHEMA
) -> DataFrame:
    """Decode each `record_value` with its writer schema and resolve it against `reader_schema`.

    Fields are matched by name. Reader-only fields take the reader's default; writer-only fields are
    validated and dropped. Invalid input never fails the job. Adds these columns:

    - `frame_schema_id` and `writer_version`: set when they can be determined from the header.
    - `reason`: why the frame is invalid. One of `too_short`, `bad_magic`, `unknown_schema`,
      `wrong_subject`, `unsupported_schema`, `bad_body`, or `schema_mismatch` (a value is
      incompatible with the reader schema).
    - `payload`: a struct of the reader's fields, null for invalid frames and tombstones.
    - `far_times`: the `field` and exact `millis` of each out-of-range timestamp. In the payload,
      these values are clamped to the minimum or maximum supported timestamp.
    """
    writer_schemas = {entry.schema_id: entry.schema for entry in registry.entries}
    fields_by_alias = {
        f"field{index}": field for index, field in enumerate(reader_schema.fields)
    }
    arrow_type = pa.struct(
        {"fits": pa.bool_()}
        | {
            alias: ARROW_TYPES[field.primitive]
            for alias, field in fields_by_alias.items()
        }
    )
    fields_ddl = "".join(
        f",{alias}:{SPARK_TYPES[field.primitive]}"
        for alias, field in fields_by_alias.items()
    )

    def decode_batch(schema_id: int, bodies: pa.Array) -> pa.Array:
        batch = DecodedBatch(bodies, writer_schemas[schema_id])
        columns = []
        all_compatible = np.ones(len(bodies), bool)
        for field in reader_schema.fields:
            column, is_compatible = batch.column(field)
            columns.append(column)
            all_compatible &= is_compatible
        return pa.StructArray.from_arrays(
            [all_compatible, *columns],
            type=arrow_type,
            mask=pa.array(~batch.well_formed),
        )

    decoded_df = _decode_bodies(
        frames_df,
        registry,
        decode_batch,
        arrow_type,
        f"struct<fits:boolean{fields_ddl}>",
    )
    body = col("_body")
    payload_cols = [
        _from_primitive(body[alias], field).alias(field.name)
        for alias, field in fields_by_alias.items()
    ]
    out_of_range_times = [
        when(
            ~body[alias].between(-_MAX_ABS_MILLIS, _MAX_ABS_MILLIS),
            struct(lit(field.name), body[alias]),
        ).cast("struct<field:string,millis:bigint>")
        for alias, field in fields_by_alias.items()
        if field.is_millis
    ]
    return decoded_df.withColumns(
        {
            "far_times": array_compact(array(*out_of_range_times)).cast(
                OUT_OF_RANGE_TIMES_TYPE
            ),
            "reason": coalesce("reason", when(~body["fits"], "schema_mismatch")),
            "payload": when(body["fits"], struct(*payload_cols)),
        }
    ).drop("_body", *([] if payload_cols else ["payload"]))


def get_quarantined_records(decoded_df: DataFrame) -> DataFrame:
    """Return records with an error `reason`, including the raw bytes and log position needed for replay."""
    return decoded_df.dropna(subset="reason").select(
        *StructType.fromDDL(QUARANTINE_SCHEMA).names
    )


def get_out_of_range_times(decoded_df: DataFrame) -> DataFrame:
    """Return the log position, field and exact value of each out-of-range timestamp in valid frames."""
    valid_df = decoded_df.filter(col("reason").isNull())
    return valid_df.select("topic", "log_partition", "log_offset", inline("far_times"))


def read_union_branches(frames_df: DataFrame, registry: Registry) -> DataFrame:
    """Return each valid frame's `frame_schema_id` and `branches`, the union branch index of each field."""
    writer_schemas = {entry.schema_id: entry.schema for entry in registry.entries}

    def decode_branches(schema_id: int, bodies: pa.Array) -> pa.Array:
        batch = DecodedBatch(bodies, writer_schemas[schema_id])
        branch_indices = (
            np.array(list(batch.branches.values())).T.ravel().astype(np.int8)
        )
        offsets = np.arange(len(bodies) + 1, dtype=np.int32) * len(batch.branches)
        return pa.ListArray.from_arrays(
            offsets, branch_indices, mask=pa.array(~batch.well_formed)
        )

    decoded_df = _decode_bodies(
        frames_df, registry, decode_branches, pa.list_(pa.int8()), "array<tinyint>"
    )
    valid_df = decoded_df.filter(col("_body").isNotNull())
    return valid_df.select("frame_schema_id", col("_body").alias("branches"))


def is_encodable(
    writers: Sequence[Registration], schema_id: Column, values: Mapping[str, Column]
) -> Column:
    """Return whether `schema_id` matches one of `writers` and `values` satisfy that schema."""

    def is_field_valid(field: Field) -> Column:
        is_allowed_null = values.get(field.name, lit(None)).isNull() & field.optional
        return _get_primitive_value(field, values).isNotNull() | is_allowed_null

    valid_ids = [
        when(all_of(map(is_field_valid, writer.schema.fields)), writer.schema_id)
        for writer in writers
    ]
    return coalesce(schema_id.isin(valid_ids), lit(False))


def encode_frame(
    writers: Sequence[Registration], schema_id: Column, values: Mapping[str, Column]
) -> Column:
    """Encode `values`, keyed by field name, as a frame using the writer schema for `schema_id`.

    Fields missing from `values` take their default. The result is null where `is_encodable` is false.
    """
    schemas = {writer.schema_id: writer.schema for writer in writers}
    fields = list(
        dict.fromkeys(field for schema in schemas.values() for field in schema.fields)
    )
    if not fields:
        return lit(None).cast("binary")

    def encode_rows(writer_id: int, rows: pa.Array) -> pa.Array:
        columns = {
            field.name: rows.field(fields.index(field))
            for field in schemas[writer_id].fields
        }
        return encode_batch(
            columns, schemas[writer_id], MAGIC + writer_id.to_bytes(4, "big")
        )

    primitive_cols = [
        _get_primitive_value(field, values).alias(f"field{index}")
        for index, field in enumerate(fields)
    ]
    encodable_id = when(is_encodable(writers, schema_id, values), schema_id)
    return _make_per_schema_udf(encode_rows, pa.binary(), "binary")(
        encodable_id, struct(*primitive_cols)
    )


def validate_headers(frames_df: DataFrame, registry: Registry) -> DataFrame:
    """Add `frame_schema_id`, `writer_version` and an error `reason` based on the header alone."""
    value = col("record_value")
    schema_id = col("frame_schema_id")
    too_short = octet_length(value) < HEADER_BYTES
    bad_magic = substring(value, 1, 1) != MAGIC
    header_schema_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")
    all_entries = (*registry.entries, *registry.unsupported)
    subject = map_lookup(
        {entry.schema_id: entry.subject for entry in all_entries},
        schema_id,
        "map<bigint,string>",
    )
    version = map_lookup(
        {entry.schema_id: entry.version for entry in all_entries},
        schema_id,
        "map<bigint,int>",
    )
    header_error = (
        when(value.isNull(), None)
        .when(too_short, "too_short")
        .when(bad_magic, "bad_magic")
        .when(subject.isNull(), "unknown_schema")
        .when(subject != concat("topic", lit(SUBJECT_SUFFIX)), "wrong_subject")
        .when(
            schema_id.isin([entry.schema_id for entry in registry.unsupported]),
            "unsupported_schema",
        )
    )
    with_id_df = frames_df.withColumn(
        "frame_schema_id", when(~too_short & ~bad_magic, header_schema_id)
    )
    return with_id_df.withColumns({"writer_version": version, "reason": header_error})


def _decode_bodies(
    frames_df: DataFrame,
    registry: Registry,
    decode_fn: Callable,
    arrow_type: pa.DataType,
    spark_type: str,
) -> DataFrame:
    """Validate headers and add `_body`: the output of `decode_fn`, or null if the body is malformed."""
    value = col("record_value")
    body = _make_per_schema_udf(decode_fn, arrow_type, spark_type)(
        when(col("reason").isNull(), col("frame_schema_id")),
        substr(value, lit(HEADER_BYTES + 1)),
    )
    body_error = when(value.isNotNull() & col("_body").isNull(), "bad_body")
    decoded_df = validate_headers(frames_df, registry).withColumn("_body", body)
    return decoded_df.withColumn("reason", coalesce("reason", body_error))


def _make_per_schema_udf(
    convert_fn: Callable[[int, pa.Array], pa.Array],
    arrow_type: pa.DataType,
    spark_type: str,
) -> Callable[[Column, Column], Column]:
    """Build an Arrow UDF over (schema ID, value) that calls `convert_fn` once per schema in each batch."""

    def convert_batch(schema_ids: pa.Array, values: pa.Array) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        results = [pa.nulls(1, arrow_type)]
        result_indices = np.zeros(len(ids), np.int64)
        for schema_id in np.unique(ids[ids >= 0]):
            row_indices = np.flatnonzero(ids == schema_id)
            result_indices[row_indices] = sum(map(len, results)) + np.arange(
                len(row_indices)
            )
            results.append(convert_fn(int(schema_id), values.take(row_indices)))
        return pa.concat_arrays(results).take(result_indices)

    ship_library()
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters on its result.
    return arrow_udf(convert_batch, spark_type).asNondeterministic()


def _from_primitive(value: Column, field: Field) -> Column:
    """Convert a primitive to the field's logical type. See `decode_frames` for out-of-range timestamps."""
    if field.spark_type == "date":
        return date_from_unix_date(value)
    if not field.spark_type.startswith("timestamp"):
        return value
    if field.is_millis:
        clamped_millis = greatest(
            least(value, lit(_MAX_ABS_MILLIS)), lit(-_MAX_ABS_MILLIS)
        )
        value = when(value.isNotNull(), clamped_millis * 1000)
    timestamp = timestamp_micros(value)
    return timestamp if field.spark_type == "timestamp" else to_utc_ntz(timestamp)


def _get_primitive_value(field: Field, values: Mapping[str, Column]) -> Column:
    value = (
        _to_primitive(values[field.name], field)
        if field.name in values
        else lit(field.default)
    )
    return value.try_cast(SPARK_TYPES[field.primitive])


def _to_primitive(value: Column, field: Field) -> Column:
    if field.spark_type == "date":
        return unix_date(value)
    if not field.spark_type.startswith("timestamp"):
        return value
    timestamp = (
        value
        if field.spark_type == "timestamp"
        else timestamp_micros(ntz_to_micros(value))
    )
    return unix_millis(timestamp) if field.is_millis else unix_micros(timestamp)
