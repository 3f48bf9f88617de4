"""Text lines of the form `key,{"id": 7, "temperature": 21}`: taking them in, typing and checking them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from emberlog.operators.json_text import integer_member, with_json_members
from emberlog.operators.records import drop_null_keys, split_keyed_lines
from emberlog.plans.lineage import cached
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sources.tables import read_table, stream_lines
from emberlog.streaming.runner import run_batches
from emberlog.workspace import Workspace

# Maps each field of a JSON reading to its output column. All fields are integers.
MEMBER_COLUMNS = {
    "id": "device_id",
    "temperature": "temperature",
    "humidity": "humidity",
}
REQUIRED_MEMBERS = ("id", "temperature")


def keyed_lines_ingest(
    spark: SparkSession,
    lines_dir: str,
    workspace: Workspace | None = None,
    separator: str = ",",
) -> DataFrame:
    """Ingest text files as they arrive in a directory, with one `key,value` record per line."""
    job = "keyed_lines_ingest"
    workspace = workspace or Workspace.scratch(spark)
    records_sink = BatchFolder(
        spark, workspace.output("keyed_lines"), "record_key string, record_value string"
    )
    rejects_sink = BatchFolder(spark, workspace.rejects(job), "line_text string")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = split_keyed_lines(batch_df, separator)
        records_sink.append(drop_null_keys(parsed_df), batch_id)
        rejects_sink.append(parsed_df.filter(col("record_key").isNull()), batch_id)

    run_batches(stream_lines(spark, lines_dir, workspace), workspace, job, ingest_batch)
    return records_sink.read()


def parse_reading_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding its key, value, raw JSON fields (`members`) and typed columns."""
    typed_cols = {
        column: integer_member(col("members")[name])
        for name, column in MEMBER_COLUMNS.items()
    }
    return with_json_members(
        split_keyed_lines(lines_df), "record_value", list(MEMBER_COLUMNS)
    ).withColumns(typed_cols)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse keyed JSON readings into typed columns, keeping the raw text if it is not a JSON object."""
    lines_df = read_table(spark, data_dir, "console_lines").filter(
        col("line_text").contains(",")
    )
    corrupt_text = when(col("members").isNull(), col("record_value")).alias(
        "corrupt_text"
    )
    parsed_df = parse_reading_lines(lines_df)
    return parsed_df.select(
        "line_no", "record_key", *MEMBER_COLUMNS.values(), corrupt_text
    )


def enforce_contract(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write valid JSON readings to a typed table and quarantine the rest with their validation errors."""
    job = "enforce_contract"
    workspace = workspace or Workspace.scratch(spark)
    output_cols = ["line_no", "record_key", *MEMBER_COLUMNS.values()]
    parsed_df = parse_reading_lines(read_table(spark, data_dir, "console_lines"))
    is_valid = col("errors") == ""
    with cached(
        parsed_df.select(*output_cols, "line_text", line_errors().alias("errors"))
    ) as validated_df:
        accepted_df = publish(
            validated_df.filter(is_valid).select(*output_cols),
            workspace.output("valid_readings"),
        )
        rejected_df = validated_df.filter(~is_valid).select(
            "line_no", "line_text", "errors"
        )
        rejected_df = publish(rejected_df, workspace.rejects(job))
    results_df = rejected_df.select("line_no", "errors").union(
        accepted_df.select("line_no", lit(""))
    )
    return results_df.select("line_no", is_valid.alias("accepted"), "errors")


def line_errors() -> Column:
    """Return the validation errors for a line parsed by `parse_reading_lines`; empty if it is valid."""
    field_errors = []
    for name, column in MEMBER_COLUMNS.items():
        missing_error = f"missing:{name}" if name in REQUIRED_MEMBERS else None
        is_missing = col("members")[name].isNull()
        has_invalid_type = col(column).isNull()
        field_errors.append(
            when(is_missing, missing_error).when(has_invalid_type, f"type:{name}")
        )
    return (
        when(col("record_value").isNull(), "no_separator")
        .when(col("members").isNull(), "not_object")
        .otherwise(concat_ws(",", *field_errors))
    )
