"""Load the users topic into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from emberlog.avro.schema import Field, RecordSchema
from emberlog.functions.time import in_calendar
from emberlog.operators.changelog import latest_across_partitions, latest_per_partition
from emberlog.operators.joins import null_safe_semi_join
from emberlog.operators.records import drop_tombstones
from emberlog.relational import open_table
from emberlog.relational.definition import TableDefinition
from emberlog.sinks.folders import BatchFolder
from emberlog.sinks.keyed_table import IS_DELETED, KeyedTable
from emberlog.sources.logs import USERS_TOPIC
from emberlog.sources.schemas import SCHEMAS
from emberlog.sources.tables import read_registry, stream_archive, stream_table
from emberlog.streaming.frames import frame_consumer, frame_values
from emberlog.streaming.runner import run_batches, stream_id
from emberlog.workspace import Workspace

USER_RECORD = RecordSchema(
    (
        Field("registertime", ("long",)),
        Field("userid", ("string",)),
        Field("regionid", ("string",)),
        Field("gender", ("string",)),
    )
)

_REJECT_SCHEMA = f"{SCHEMAS['user_log']}, reason string"
_CURRENT_USER_SCHEMA = (
    "record_key string, registertime bigint, userid string, regionid string, gender string, "
    "log_partition int, log_offset bigint"
)


def users_to_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append registrations to a table created from the record schema, with no primary key."""
    job = "users_to_table"
    workspace = workspace or Workspace.scratch(spark)
    table = open_table(spark, workspace.database, USERS_TOPIC)
    definition = table.prepare(TableDefinition.for_records(USER_RECORD))
    rejects = BatchFolder(spark, workspace.rejects(job), _REJECT_SCHEMA)
    query_id = stream_id(spark, workspace, job)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        validated = definition.check(batch)
        rejects.append(validated.filter(col("reason").isNotNull()), batch_id)
        table.append(validated.filter(col("reason").isNull()), f"{query_id}-{batch_id}")

    registrations = drop_tombstones(
        stream_table(spark, data_dir, "user_log", workspace), "userid"
    )
    run_batches(registrations, workspace, job, load_batch)
    return table.read()


def users_to_table_v2(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    name_pattern: str = "{topic}_v2",
) -> DataFrame:
    """Decode the users topic with its latest schema and load it into a table with a timestamp column.

    Column types are immutable, so the timestamp requires a new table. Reading the full history with
    the latest schema also converts the numeric times in older records to timestamps.

    `route_tables` loads the same table by default, so use only one of the two per database.
    """
    job = "users_to_table_v2"
    workspace = workspace or Workspace.scratch(spark)
    reader_schema = read_registry(spark, data_dir).common_reader(USERS_TOPIC)
    table = open_table(
        spark, workspace.database, name_pattern.format(topic=USERS_TOPIC)
    )
    table.prepare(TableDefinition.for_records(reader_schema))
    query_id = stream_id(spark, workspace, job)

    def load_batch(frames: DataFrame, batch_id: int) -> None:
        table.append(frames.select("payload.*"), f"{query_id}-{batch_id}")

    frames = frame_values(stream_archive(spark, data_dir, USERS_TOPIC, workspace))
    reject_reason = when(~in_calendar("payload.registertime"), "time_out_of_range")
    run_batches(
        frames,
        workspace,
        job,
        frame_consumer(
            spark, data_dir, reader_schema, workspace, job, load_batch, reject_reason
        ),
    )
    return table.read()


def users_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain one row per user key, upserting its latest record or deleting the row on a tombstone.

    The state holds each key's latest record in every partition. The overall latest is not enough: the next
    record in its partition may have an earlier timestamp, making another partition's record the latest.
    """
    job = "users_upsert"
    workspace = workspace or Workspace.scratch(spark)
    users = KeyedTable(
        spark, workspace.output("current_users"), _CURRENT_USER_SCHEMA, ["record_key"]
    )
    candidates = KeyedTable(
        spark,
        workspace.state(job, "candidates"),
        SCHEMAS["user_log"],
        ["record_key", "log_partition"],
    )
    rejects = BatchFolder(spark, workspace.rejects(job), _REJECT_SCHEMA)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        null_key_records = batch.filter(col("record_key").isNull())
        rejects.append(null_key_records.withColumn("reason", lit("no_key")), batch_id)
        keys = batch.select("record_key").distinct()
        existing = null_safe_semi_join(
            candidates.read(before=batch_id), keys, ["record_key"]
        )
        updated = candidates.merge(
            latest_per_partition(batch.unionByName(existing)), batch_id
        )
        latest = latest_across_partitions(updated)
        users.merge(latest.withColumn(IS_DELETED, col("userid").isNull()), batch_id)

    run_batches(
        stream_table(spark, data_dir, "user_log", workspace),
        workspace,
        job,
        upsert_batch,
    )
    return users.read()
