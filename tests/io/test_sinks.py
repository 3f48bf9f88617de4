"""Tests for folder sinks, keyed tables and scratch storage."""

import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    raise_error,
    timestamp_seconds,
    udf,
    when,
)

from emberlog import storage
from emberlog.operators.hours import Hours
from emberlog.operators.sessions import Sessions
from emberlog.plans import lineage
from emberlog.plans.sizing import collect_metadata
from emberlog.sinks.folders import BatchFolder, publish
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sinks.periods import HourlyIndex
from emberlog.streaming.state import merge_sessions
from tests.support.tables import timestamp_at, collect_dicts, collect_tuples


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(20).select(
        when(col("id") < 19, col("id")).otherwise(raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        folder.append(failing_df.toDF("id"), 0)
    assert folder.batch_ids() == [] and folder.read().isEmpty()

    for batch_id in (0, 10, 0, 2):
        folder.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (0, 0),
        (2, 2),
        (10, 10),
    ]
    assert collect_tuples(folder.read(before=10)) == [(0,), (2,)]
    assert collect_tuples(folder.read_newest()) == [(10,)]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text(spark, f"{tmp_path}/mark", "first é")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{tmp_path}/mark", "second")
    assert storage.read_text(spark, f"{tmp_path}/mark") == "first é"


def test_write_rows_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    storage.write_rows(session.range(1), f"{tmp_path}/rows")
    assert session.conf.getAll == original_conf


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )
    table.initialize(
        spark.createDataFrame([("old", 0), ("a", 0)], "key string, value int")
    )
    rng = random.Random(4)
    expected_states = [{"old": 0, "a": 0}]
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.4)
            for key in rng.sample(["a", "b", "", None], 2)
        ]
        table.merge(
            spark.createDataFrame(changes, "key string, value int, is_deleted boolean"),
            batch_id,
        )
        merged = expected_states[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )

    assert [
        dict(collect_tuples(table.read(before=batch_id))) for batch_id in range(9)
    ] == expected_states
    assert set(re.findall(r"batch=\d", str(table.read().inputFiles()))) == {
        "batch=5",
        "batch=6",
        "batch=7",
    }


def test_files_read_per_batch_do_not_grow_with_history(spark, tmp_path):
    schema = "time timestamp, number int"
    history = HourlyIndex(
        BatchFolder(spark, f"{tmp_path}/log", schema),
        "time",
        f"{tmp_path}/hours",
        fold_every=2,
    )
    table = KeyedTable(
        spark, f"{tmp_path}/table", schema, ["time"], snapshot_every=2, time="time"
    )
    file_counts = []
    for day in range(8):
        # Each batch has one row for the current day and one late row for the previous day.
        df = spark.sql(
            "VALUES (?, ?), (?, ?)",
            [timestamp_at(day * 86_400), day, timestamp_at((day - 1) * 86_400), day],
        )
        df = df.toDF("time", "number").coalesce(1)
        history.append(df, day)
        table.merge(df, day)
        hours = Hours.of(df, "time")
        file_counts.append(
            [
                len(pruned_df.inputFiles())
                for pruned_df in (history.within(hours), table.read(hours=hours))
            ]
        )
    assert file_counts[7] == file_counts[3] and file_counts[6] == file_counts[2]
    assert collect_tuples(history.within(hours), "number") == [(6,), (7,), (7,)]
    assert collect_tuples(table.read(), "number") == [
        (number,) for number in (*range(8), 7)
    ]
    assert len(table.snapshots.periods(7)) == 3


def test_sessions_merge_across_days_and_older_partitions_are_pruned(spark, tmp_path):
    schema = "key string, first_time timestamp, last_time timestamp"
    day = 86_400
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key", "last_time"],
        snapshot_every=1,
        time="last_time",
    )
    # Late events merge two sessions across the first midnight, then extend the result further into the previous day.
    for batch_id, seconds in enumerate(
        [(day - 50, day + 50, 3 * day), (day,), (day - 100,), (5 * day + 7200,)]
    ):
        events = spark.createDataFrame(
            [("a", timestamp_at(second)) for second in seconds],
            "key string, time timestamp",
        )
        merge_sessions(
            table, Sessions("key", timedelta(minutes=1)), events, "time", batch_id
        )
    durations = table.read().selectExpr(
        "unix_seconds(last_time) - unix_seconds(first_time) AS seconds"
    )
    assert collect_tuples(durations) == [(0,), (0,), (150,)]
    assert (
        len(
            table.read_overlapping(
                None, Hours.of(events, "time"), "first_time"
            ).inputFiles()
        )
        == 1
    )
    assert len(table.snapshots.periods(3)) == 1


def test_removes_superseded_snapshots_from_current_run_only(spark, tmp_path):
    for batch_ids in (range(1), range(1, 5)):
        table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1)
        for batch_id in batch_ids:
            table.merge(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        table.snapshots.batch_ids() == [0, 3, 4] and table.read(before=4).count() == 4
    )


def test_sparse_hours_are_covered_by_bounded_number_of_spans(spark):
    timestamps = spark.range(100).select(
        timestamp_seconds(col("id") * col("id") * 3600 - 1).alias("time")
    )
    hours = Hours.of(timestamps, "time")
    assert (
        len(hours.spans) == 32 and timestamps.filter(hours.hold("time")).count() == 100
    )
    assert timestamps.filter(
        Hours.of(timestamps.limit(0), "time").hold("time")
    ).isEmpty()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = lineage.materialize(spark.range(3))
    with lineage.scratch_scope(spark):
        files = lineage.materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        storage.exists(spark, file) for file in files
    )


def test_snapshot_is_sorted_by_last_key_column(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, time bigint",
        ["key", "time"],
        snapshot_every=1,
    )
    table.merge(
        spark.range(50).select(col("id").alias("key"), (-col("id")).alias("time")), 0
    )
    assert [row["time"] for row in collect_dicts(table.read())] == list(range(-49, 1))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = lineage.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.scratch_path(session)


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_metadata(spark.range(4), "things", limit=3)


def test_partitioned_write_streams_rows_without_sorting(spark, tmp_path):
    def count_open_files(_):
        return len(list(tmp_path.rglob("*.parquet")))

    # A task that sorted its rows first would not open any files until it had read the last row.
    last_row_df = spark.range(1).select(
        "id", udf(count_open_files, "int")("id").alias("open_files")
    )
    df = spark.range(30).withColumn("open_files", lit(0)).union(last_row_df).coalesce(1)
    output_df = publish(df.withColumn("part", col("id") % 3), str(tmp_path), ["part"])
    assert collect_tuples(output_df.agg(count("*"), F.max("open_files"))) == [(31, 3)]


def test_writes_one_file_per_partition_above_open_file_limit(spark, tmp_path):
    df = spark.range(200, numPartitions=1).withColumn("part", col("id") % 20)
    assert collect_tuples(publish(df, str(tmp_path), ["part"])) == [
        (number, number % 20) for number in range(200)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 20


def test_presorted_write_preserves_row_order_in_every_partition(spark, tmp_path):
    df = spark.range(200, numPartitions=1).withColumn("part", col("id") % 20)
    publish(
        df.sortWithinPartitions("part", desc("id")),
        str(tmp_path),
        ["part"],
        presorted=True,
    )
    for part in range(20):
        (file,) = tmp_path.glob(f"version=1/part={part}/*.parquet")
        assert pq.read_table(file)["id"].to_pylist() == [*range(part, 200, 20)][::-1]
