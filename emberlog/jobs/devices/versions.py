"""Keep the full device version history in sync with a running job."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberlog.operators.joins import lookup_join, null_safe_semi_join
from emberlog.operators.records import drop_null_keys
from emberlog.plans.lineage import materialize
from emberlog.sources.tables import stream_table
from emberlog.streaming.runner import BatchHandler, run_batches
from emberlog.workspace import Workspace

CHANGE_COLUMNS = ("record_key", "record_time", "log_offset", "temperature_threshold")
VERSION_SCHEMA = "record_key string, record_time timestamp, log_offset bigint, temperature_threshold int"
VERSION_KEYS = ("log_offset", "record_key")


def process_pending_device_changes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    job: str,
    handler: BatchHandler,
) -> None:
    """Pass all pending device changes to `handler`, using a stream with its own checkpoint.

    Jobs call this after a batch of readings has been determined. Regardless of the two logs' relative
    rates, a change delivered before a reading is then always applied before that reading is evaluated.
    """
    run_once_workspace = replace(workspace, run_seconds=None, side_streams=[])
    run_batches(
        stream_table(spark, data_dir, "device_log", run_once_workspace).select(
            *CHANGE_COLUMNS
        ),
        run_once_workspace,
        job,
        handler,
    )


def find_alert_candidates(
    readings: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return readings above the threshold of any version of their device, and those devices' versions.

    Only this small subset needs to be sorted by time.
    """
    min_thresholds = (
        drop_null_keys(versions)
        .groupBy("record_key")
        .agg(F.min("temperature_threshold").alias("lowest"))
    )
    joined = lookup_join(readings, min_thresholds, ["record_key"])
    candidates = materialize(
        joined.filter(col("temperature") > col("lowest")).drop("lowest")
    )
    return candidates, null_safe_semi_join(
        versions, candidates.select("record_key").distinct(), ["record_key"]
    )
