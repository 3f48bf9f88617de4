"""Start, trigger and stop streaming queries. Each job tracks its offsets in its own checkpoint."""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberlog import storage
from emberlog.plans.lineage import cached, scratch_scope
from emberlog.session import is_local, session_defaults
from emberlog.sinks.folders import schema_ddl
from emberlog.sinks.keyed_table import IS_DELETED, KeyedTable
from emberlog.storage import WRITE_DEFAULTS
from emberlog.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], object]

# Keep state on disk rather than on the heap, and checkpoint only what changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL_SECONDS = 0.05


def stream_id(spark: SparkSession, workspace: Workspace, job: str) -> str:
    """Get or create the ID that links a job's state to its output. It lasts as long as the state.

    Batch IDs restart from 0 in every new checkpoint. With output from another checkpoint, new
    batches would be mistaken for replays and dropped, so a mismatch raises ValueError.
    """
    state_dir = workspace.state(job, "id")
    output_dir = workspace.output(f"_streams/{job}")
    state_ids = storage.list_names(spark, state_dir)
    output_ids = storage.list_names(spark, output_dir)
    if state_ids != output_ids and (
        output_ids or storage.exists(spark, workspace.state(job, "checkpoint"))
    ):
        raise ValueError(f"the state and the output of {job} do not belong together")
    identifier = state_ids[0] if state_ids else f"{job}-{uuid.uuid4().hex[:12]}"
    if not output_ids:
        storage.make_folder(spark, f"{state_dir}/{identifier}")
        storage.make_folder(spark, f"{output_dir}/{identifier}")
    return identifier


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` to cache each micro-batch, so that repeated actions read the source only once."""

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch, batch_id)

    return handle_cached


def start_foreach_batch(
    stream: DataFrame, workspace: Workspace, job: str, handler: BatchHandler
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`. Aggregations emit only updated rows."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_with_cleanup)
    return _start_query(stream.sparkSession, writer, workspace, job)


def run_batches(
    stream: DataFrame, workspace: Workspace, job: str, handler: BatchHandler
) -> None:
    """Pass each micro-batch to `handler` for the run duration configured in the workspace."""
    finish([start_foreach_batch(stream, workspace, job, handler)], workspace)


def run_to_folder(
    stream: DataFrame,
    workspace: Workspace,
    job: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to the output `name` with Spark's exactly-once file sink, and read it back."""
    spark = stream.sparkSession
    path = workspace.output(name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    finish([_start_query(spark, writer, workspace, job)], workspace)
    output_df = spark.read.schema(stream.schema).parquet(path)
    return output_df.select(*stream.columns).fillna("", list(partition_by))


def run_to_table(
    updates: DataFrame, workspace: Workspace, job: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Merge a streaming aggregation into the `KeyedTable` at output `name`, and read it back."""
    schema = schema_ddl(updates.drop(IS_DELETED))
    table = KeyedTable(updates.sparkSession, workspace.output(name), schema, keys)
    run_batches(updates, workspace, job, table.merge)
    return table.read()


def finish(queries: Sequence[StreamingQuery], workspace: Workspace) -> None:
    """Wait until the queries drain their input or `run_seconds` elapses. If one fails, all are stopped."""
    queries = [
        *queries,
        *(
            side_stream.query
            for side_stream in workspace.side_streams
            if side_stream.query
        ),
    ]
    workspace.side_streams.clear()
    try:
        if workspace.run_seconds is not None:
            deadline = time.monotonic() + workspace.run_seconds
            while time.monotonic() < deadline and all(
                query.isActive for query in queries
            ):
                time.sleep(_POLL_INTERVAL_SECONDS)
            for query in queries:
                stop_gracefully(query)
        else:
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def repeat(workspace: Workspace, poll: Callable[[], object]) -> None:
    """Call `poll` once to process pending input, then every poll interval for `run_seconds`, if set."""
    deadline = time.monotonic() + (workspace.run_seconds or 0)
    poll()
    while (remaining_seconds := deadline - time.monotonic()) > 0:
        time.sleep(min(workspace.poll_seconds, remaining_seconds))
        poll()


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop a query after its in-flight micro-batch commits, so that its work is not wasted.

    Query failures are propagated. If the next batch has just started, it is cancelled without an error.
    """

    def last_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    initial_timestamp = last_progress_timestamp()
    while (
        query.isActive
        and last_progress_timestamp() == initial_timestamp
        and not query.status["message"].startswith("Waiting")
    ):
        time.sleep(_POLL_INTERVAL_SECONDS)
    if not query.isActive:
        query.awaitTermination()
    query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, workspace: Workspace, job: str
) -> StreamingQuery:
    stream_id(spark, workspace, job)
    for side_stream in workspace.side_streams:
        side_stream.query = side_stream.query or side_stream.start(job)
    defaults = {**WRITE_DEFAULTS, **_STATE_DEFAULTS}
    if is_local(spark):
        # State partitions cannot be coalesced at runtime, and 200 state stores are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if workspace.run_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{workspace.poll_seconds} seconds")
    with session_defaults(spark, defaults):
        return writer.start(checkpointLocation=workspace.state(job, "checkpoint"))
