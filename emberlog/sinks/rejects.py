"""Quarantine sink for invalid frames and out-of-range timestamps, which decoded tables cannot store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberlog.avro.frames import (
    OUT_OF_RANGE_TIME_SCHEMA,
    QUARANTINE_SCHEMA,
    get_out_of_range_times,
    get_quarantined_records,
)
from emberlog.avro.schema import RecordSchema
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.workspace import Workspace


def quarantine_bad_frames(
    decoded_df: DataFrame,
    reader_schema: RecordSchema,
    workspace: Workspace,
    name: str,
    batch_id: int | None = None,
) -> DataFrame:
    """Write invalid frames to the rejects folder `name` and return the valid rows.

    Output is written as a micro-batch if `batch_id` is given, otherwise as a new version.
    The exact values of out-of-range timestamps are written to `far_times/<name>`.
    """

    def write_output(df: DataFrame, path: str, schema: str) -> None:
        if batch_id is None:
            publish(df, path)
        else:
            BatchFolder(df.sparkSession, path, schema).append(df, batch_id)

    write_output(
        get_quarantined_records(decoded_df), workspace.rejects(name), QUARANTINE_SCHEMA
    )
    if any(field.is_millis for field in reader_schema.fields):
        write_output(
            get_out_of_range_times(decoded_df),
            workspace.output(f"far_times/{name}"),
            OUT_OF_RANGE_TIME_SCHEMA,
        )
    return decoded_df.filter(col("reason").isNull())
