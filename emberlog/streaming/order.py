"""Process a log in offset order when its input files are unordered."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, input_file_name, spark_partition_id

from emberlog import storage
from emberlog.plans.lineage import scratch_scope
from emberlog.plans.sizing import collect_metadata
from emberlog.streaming.runner import BatchHandler
from emberlog.streaming.state import OUT_OF_ORDER_MESSAGE, BatchMetadataStore
from emberlog.workspace import Workspace


def without_rate_limit(workspace: Workspace) -> Workspace:
    """Return settings with no file limit for `OffsetOrderedHandler`, which does its own rate limiting."""
    return replace(workspace, files_per_batch=None)


@dataclass(frozen=True)
class OffsetOrderedHandler:
    """A batch handler that passes a backlog to `handle` in steps of ascending `log_offset`.

    Any pending file may contain the lowest offsets, so files cannot be read a few at a time.
    If there are more than `files_per_batch`, they are staged once into offset ranges of about
    that size, and each range is processed with its own batch ID. A restart reuses the original
    ranges, even if the rate limit has changed, and skips completed steps.
    """

    workspace: Workspace
    job: str
    handle: BatchHandler

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging_dir, progress_dir = (
            self._folder(name, batch_id) for name in ("backlog", "steps")
        )
        already_started = storage.exists(spark, progress_dir) or storage.exists(
            spark, staging_dir
        )
        previous_steps = storage.list_partition_numbers(
            spark, self._folder("steps", batch_id - 1), "step"
        )
        first_step = previous_steps[-1] + 1 if previous_steps else batch_id
        newly_staged = not already_started and self._stage(
            batch, staging_dir, first_step
        )
        storage.make_folder(spark, progress_dir)

        staged_steps = storage.list_partition_numbers(spark, staging_dir, "step")
        completed_steps = storage.list_partition_numbers(spark, progress_dir, "step")
        for step in staged_steps or completed_steps or [first_step]:
            if step not in completed_steps:
                step_df = (
                    spark.read.schema(batch.schema).parquet(
                        f"{staging_dir}/step={step}"
                    )
                    if staged_steps
                    else batch
                )
                with scratch_scope(spark):
                    self.handle(step_df, step)
                storage.make_folder(spark, f"{progress_dir}/step={step}")
        if newly_staged:
            storage.remove_own_folder(spark, staging_dir)

    def _folder(self, name: str, batch_id: int) -> str:
        return self.workspace.state(self.job, f"{name}/batch={batch_id}")

    def _stage(self, batch: DataFrame, staging_dir: str, first_step: int) -> bool:
        max_files = self.workspace.files_per_batch
        if (
            max_files is None
            or (num_files := batch.select(input_file_name()).distinct().count())
            <= max_files
        ):
            return False
        step = first_step + floor(spark_partition_id() / max_files)
        partitioned_df = batch.repartitionByRange(num_files, "log_offset").withColumn(
            "step", step
        )
        storage.write_rows(partitioned_df, staging_dir, partition_by=["step"])
        return True


def require_rising_offsets(
    batch: DataFrame, workspace: Workspace, job: str, batch_id: int
) -> None:
    """Raise before anything is written if a batch has an offset below its partition's high-water mark."""
    offset_store = BatchMetadataStore(
        batch.sparkSession, workspace.state(job, "offsets")
    )
    high_water_marks = dict(offset_store.before(batch_id, []))
    offset_ranges = batch.groupBy("log_partition").agg(
        F.min("log_offset"), F.max("log_offset")
    )
    for partition, min_offset, max_offset in collect_metadata(
        offset_ranges, "log partitions"
    ):
        if partition in high_water_marks and min_offset < high_water_marks[partition]:
            raise ValueError(
                f"{OUT_OF_ORDER_MESSAGE}: offset {min_offset} of partition {partition} came too late"
            )
        high_water_marks[partition] = max_offset
    offset_store.save(list(high_water_marks.items()), batch_id)
