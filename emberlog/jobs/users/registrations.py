"""Jobs that convert user registration times from epoch milliseconds to readable formats."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from emberlog.functions.time import format_epoch
from emberlog.operators.ranking import top_k
from emberlog.operators.records import POSITION_COLUMNS, transform_fields
from emberlog.sources.tables import read_table, stream_table
from emberlog.streaming.runner import run_to_folder
from emberlog.workspace import Workspace

_USER_FIELDS = ("registertime", "userid", "regionid", "gender")
_TIME_AS_TIMESTAMP = (
    {"transform": "convert_time", "field": "registertime", "to": "timestamp"},
)


def users_convert_time(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    transforms: Sequence[Mapping[str, Any]] = _TIME_AS_TIMESTAMP,
) -> DataFrame:
    """Apply field transforms to the users topic. By default, convert `registertime` to a timestamp."""
    workspace = workspace or Workspace.scratch(spark)
    user_log = stream_table(spark, data_dir, "user_log", workspace)
    records = transform_fields(
        user_log.select(*POSITION_COLUMNS, "record_key", *_USER_FIELDS), transforms
    )
    return run_to_folder(records, workspace, "users_convert_time", "users_converted")


def get_latest_registrations(users: DataFrame, places: int) -> DataFrame:
    """Return the latest `places` registrations with no null fields, adding the time as a UTC string."""
    sort_order = [desc("registertime"), asc("userid"), asc("regionid"), asc("gender")]
    latest_df = top_k(users.select(*_USER_FIELDS).dropna(), sort_order, places)
    return latest_df.withColumn("registered_text", format_epoch("registertime"))


def latest_registrations(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most recent registrations (ten by default) with a formatted registration time."""
    return get_latest_registrations(read_table(spark, data_dir, "user_log"), places)
