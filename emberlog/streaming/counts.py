"""Track the records that streaming jobs read and match, without an extra scan."""

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from emberlog import storage
from emberlog.functions import zero_if_null
from emberlog.operators.records import observe_metrics
from emberlog.sinks.folders import empty_dataframe
from emberlog.streaming.runner import BatchHandler
from emberlog.workspace import Workspace

logger = logging.getLogger(__name__)

_SCHEMA = "records_read bigint, records_matched bigint"


class BatchCounts(NamedTuple):
    """The number of records read and matched in a micro-batch."""

    records_read: int
    records_matched: int


def write_matching_records(
    records: DataFrame, condition: Column, write: Callable[[DataFrame], object]
) -> BatchCounts:
    """Write the records that satisfy `condition`, counting total and matched records in the same pass."""
    observation = Observation()
    write(
        observe_metrics(records, observation, matched=count_if(condition)).filter(
            condition
        )
    )
    return BatchCounts(observation.get["records"], observation.get["matched"])


def with_count_tracking(
    workspace: Workspace, job: str, handler: Callable[[DataFrame, int], BatchCounts]
) -> BatchHandler:
    """Wrap `handler` to save each batch's counts as a JSON file in the output `counts/<job>`.

    Spark's progress reports are not a substitute because they are lost on restart.
    """

    def handle_and_count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = handler(batch, batch_id)
        counts_path = workspace.output(f"counts/{job}/batch-{batch_id}.json")
        if not storage.exists(spark, counts_path):
            storage.write_text(spark, counts_path, json.dumps(counts._asdict()))
        logger.info("%s, batch %d: %d records in, %d out", job, batch_id, *counts)

    return handle_and_count


def read_job_counts(spark: SparkSession, workspace: Workspace, job: str) -> DataFrame:
    """Return one row with a job's total `records_read` and `records_matched` across all runs."""
    counts_dir = workspace.output(f"counts/{job}")
    counts = (
        spark.read.json(counts_dir, _SCHEMA)
        if storage.exists(spark, counts_dir)
        else empty_dataframe(spark, _SCHEMA)
    )
    return counts.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in counts.columns]
    )
