"""Data quality checks for archived records that are unreadable under current or proposed schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, exists, get, when

from emberlog.avro.frames import (
    decode_frames,
    get_quarantined_records,
    read_union_branches,
)
from emberlog.avro.registry import Registration
from emberlog.avro.schema import RecordSchema
from emberlog.functions import zero_if_null
from emberlog.plans.sizing import collect_metadata
from emberlog.sinks.folders import publish
from emberlog.sources.tables import read_archive, read_registry, read_table
from emberlog.workspace import Workspace

_COMPATIBILITY_SCHEMA = (
    "draft_name string, schema_version int, frame_schema_id bigint, missing_fields string, "
    "mismatched_fields string, misfits array<struct<field:int,branch:int>>"
)


def frame_dead_letters(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine every archived record that cannot be decoded, along with its failure reason."""
    workspace = workspace or Workspace.scratch(spark)
    decoded_df = decode_frames(
        read_table(spark, data_dir, "wire_records"), read_registry(spark, data_dir)
    )
    # Deduplicate last so that only the few invalid records are shuffled.
    return publish(
        get_quarantined_records(decoded_df).distinct(),
        workspace.rejects("frame_dead_letters"),
    )


def contract_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records that each draft schema cannot read, and list the incompatible fields.

    A schema compatibility check only shows whether records could fail; this counts how many would.
    For example, making an optional field required breaks only the records where it is null. The
    archive is decoded once, regardless of the number of drafts.
    """
    registry = read_registry(spark, data_dir)
    drafts = collect_metadata(
        read_table(spark, data_dir, "schema_drafts"), "schema drafts"
    )
    compatibility_rows = [
        (
            draft.draft_name,
            *_check_compatibility(RecordSchema.parse(draft.definition), writer),
        )
        for draft in drafts
        for writer in registry.entries
        if writer.subject == draft.subject
    ]
    valid_df = read_union_branches(read_archive(spark, data_dir), registry)
    branch_counts_df = valid_df.groupBy("frame_schema_id", "branches").agg(
        count("*").alias("records")
    )
    has_incompatible_branch = exists(
        "misfits", lambda x: get("branches", x["field"]) == x["branch"]
    )
    unreadable_count = when(
        (col("missing_fields") != "") | has_incompatible_branch, col("records")
    )
    return (
        spark.createDataFrame(compatibility_rows, _COMPATIBILITY_SCHEMA)
        .join(branch_counts_df, "frame_schema_id", "left")
        .groupBy("draft_name", "schema_version")
        .agg(
            zero_if_null(F.sum("records")).alias("stored_records"),
            zero_if_null(F.sum(unreadable_count)).alias("unreadable_records"),
            any_value("missing_fields").alias("missing_fields"),
            any_value("mismatched_fields").alias("mismatched_fields"),
        )
    )


def _check_compatibility(draft: RecordSchema, writer: Registration) -> tuple:
    missing_fields = draft.missing_from(writer.schema)
    mismatches = draft.misfits_of(writer.schema)
    incompatible_branches = [
        (field_index, branch)
        for field_index, field in enumerate(writer.schema.fields)
        for branch in mismatches.get(field.name, [])
    ]
    return (
        writer.version,
        writer.schema_id,
        ",".join(missing_fields),
        ",".join(mismatches),
        incompatible_branches,
    )
