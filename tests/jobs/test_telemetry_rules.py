"""Edge case tests for the telemetry jobs, using inputs small enough to verify by hand."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from emberlog import jobs, storage
from emberlog.jobs.control import job_report, start_job
from emberlog.jobs.maxima.stream import MAX_TOPIC
from emberlog.streaming.runner import stop_gracefully
from tests.support.tables import (
    timestamp_at,
    make_device_log,
    read_rows,
    make_telemetry_log,
    collect_tuples,
    write_tables,
)


def test_low_temperature_stream_and_table_semantics(spark, tmp_path):
    log = make_telemetry_log(
        ("1", 0, 25),
        ("1", 1, 30),
        ("2", 2, 31),
        ("2", 3, 29),
        ("3", 4, 20),
        ("3", 5, None),
    )
    data_dir = write_tables(tmp_path, telemetry_log=log)

    def get_temperatures_by_key(job):
        return dict(collect_tuples(job(spark, data_dir), "record_key", "temperature"))

    assert collect_tuples(jobs.high_temperature(spark, data_dir), "log_offset") == [
        (1,),
        (2,),
    ]
    assert collect_tuples(jobs.low_temperature(spark, data_dir), "log_offset") == [
        (0,),
        (3,),
        (4,),
    ]
    assert get_temperatures_by_key(jobs.latest_reading_by_key) == {"1": 30, "2": 29}
    assert get_temperatures_by_key(jobs.cool_devices_now) == {"2": 29}
    assert get_temperatures_by_key(jobs.last_cool_reading) == {
        "1": 25,
        "2": 29,
        "3": 20,
    }


def test_window_end_is_exclusive_and_max_is_floored_at_zero(spark, tmp_path):
    log = make_telemetry_log(
        ("1", 10, 20), ("2", 20, -5), ("1", 59.999, 18), ("1", 60, 15)
    )
    data_dir = write_tables(tmp_path, telemetry_log=log)
    maxima_df = jobs.window_max_backfill(spark, data_dir)
    assert collect_tuples(
        maxima_df, "record_key", "window_start", "max_temperature", "true_max"
    ) == [
        ("1", timestamp_at(0), 20, 20),
        ("1", timestamp_at(60), 15, 15),
        ("2", timestamp_at(0), 0, -5),
    ]
    for floor, expected in ((0, [20, 0, 20, 15]), (None, [20, -5, 20, 15])):
        updates_df = jobs.window_max_updates(spark, data_dir, floor)
        assert collect_tuples(updates_df, "log_offset", "running_max") == list(
            enumerate(expected)
        )


def test_window_closes_exactly_one_day_after_start(spark, tmp_path):
    log = make_telemetry_log(
        ("1", 10, 20),
        ("1", 86_399, 21),
        ("1", 30, 35),
        ("1", 86_400, 22),
        ("1", 40, 50),
    )
    data_dir = write_tables(tmp_path, telemetry_log=log)
    assert collect_tuples(
        jobs.late_records(spark, data_dir), "log_offset", "stream_time"
    ) == [(4, timestamp_at(86_400))]
    assert collect_tuples(jobs.max_temperature(spark, data_dir))[0] == (
        "1",
        timestamp_at(0),
        "35",
    )


def test_max_is_republished_only_when_it_increases(spark, tmp_path, workspace):
    for record in make_telemetry_log(("1", 0, 9), ("1", 1, 8), ("1", 2, 10)):
        data_dir = write_tables(tmp_path, telemetry_log=[record])
    jobs.max_temperature(spark, data_dir, replace(workspace, files_per_batch=1))
    published_df = spark.read.parquet(workspace.output(MAX_TOPIC))
    assert collect_tuples(published_df, "batch", "max_text") == [(0, "9"), (2, "10")]


def test_alert_levels_and_timestamp_from_injected_clock(spark, tmp_path):
    log = make_telemetry_log(
        *[("1", 0, degrees) for degrees in (35, 36, 39, 40)],
        ("01", 0, 50),
        (None, 0, 50),
    )
    data_dir = write_tables(
        tmp_path, telemetry_log=log, device_log=make_device_log(("1", 0, 35))
    )
    alerts_df = jobs.critical_alerts(
        spark, data_dir, clock=expr("TIMESTAMP_NTZ '2030-01-01 12:00:00'")
    )
    assert collect_tuples(alerts_df, "excess", "alert_level") == [
        (1, "WARNING"),
        (4, "WARNING"),
        (5, "HIGH"),
    ]
    assert set(collect_tuples(alerts_df, "alert_timestamp")) == {
        (datetime(2030, 1, 1, 12),)
    }


def test_asof_join_uses_device_version_at_event_time_across_restarts(
    spark, tmp_path, workspace
):
    changes = make_device_log(("1", 10, 35), ("1", 30, 39), ("1", 50, None))
    log = make_telemetry_log(*[("1", seconds, 40) for seconds in (5, 20, 30, 60, 25)])
    data_dir = write_tables(tmp_path, telemetry_log=log[:2], device_log=changes[:1])
    jobs.critical_alerts_asof(spark, data_dir, workspace)
    write_tables(tmp_path, telemetry_log=log[2:], device_log=changes[1:])

    alerts_df = jobs.critical_alerts_asof(spark, data_dir, workspace)
    assert collect_tuples(alerts_df, "log_offset", "alert_level") == [
        (1, "HIGH"),
        (2, "WARNING"),
        (4, "HIGH"),
    ]
    assert jobs.critical_alerts(spark, data_dir).isEmpty()
    unmatched_df = jobs.unmatched_readings(spark, data_dir)
    assert collect_tuples(unmatched_df, "log_offset", "reason") == [
        (0, "not_yet_registered"),
        (3, "deleted"),
    ]


def test_late_device_change_corrects_alert_without_new_reading(
    spark, tmp_path, workspace
):
    changes = make_device_log(("1", 0, 35), ("2", 90, 35), ("1", 15, 45))
    data_dir = write_tables(
        tmp_path,
        telemetry_log=make_telemetry_log(("1", 10, 40), ("1", 20, 40)),
        device_log=changes[:2],
    )
    assert jobs.stream_alert_corrections(spark, data_dir, workspace).isEmpty()
    corrections_df = jobs.stream_alert_corrections(
        spark, write_tables(tmp_path, device_log=changes[2:]), workspace
    )
    assert collect_tuples(
        corrections_df, "log_offset", "first_level", "final_level"
    ) == [(1, "HIGH", "NONE")]
    assert spark.read.parquet(workspace.output("first_alerts")).count() == 2


def test_device_changes_update_and_clear_alarm_without_new_reading(
    spark, tmp_path, workspace
):
    data_dir = write_tables(tmp_path, telemetry_log=make_telemetry_log(("1", 0, 40)))
    for change in make_device_log(
        ("1", 0, 35), ("1", 1, 35), ("1", 2, 38), ("1", 3, 40)
    ):
        write_tables(tmp_path, device_log=[change])
    assert jobs.stream_active_alarms(
        spark, data_dir, replace(workspace, files_per_batch=1)
    ).isEmpty()
    published = collect_tuples(
        spark.read.parquet(workspace.output("active_alarms")),
        "batch",
        "alert_level",
        "is_deleted",
    )
    assert published == [(0, "HIGH", False), (2, "WARNING", False), (3, None, True)]


def test_throttle_rejects_out_of_order_offsets_after_suppressed_reading(
    spark, tmp_path, workspace
):
    first, second, third = make_telemetry_log(
        ("1", 0, 35), ("1", 700, 35), ("1", 60, 35)
    )
    jobs.stream_alert_throttle(
        spark, write_tables(tmp_path, telemetry_log=[first, third]), workspace
    )
    with pytest.raises(StreamingQueryException, match="offset order"):
        jobs.stream_alert_throttle(
            spark, write_tables(tmp_path, telemetry_log=[second]), workspace
        )


@pytest.mark.parametrize("name", ["high", "low", "max", "critical"])
def test_job_reads_input_once(spark, small_dir, workspace, name):
    query = start_job(spark, name, small_dir, workspace)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(
        read_rows(small_dir, "telemetry_log")
    )


def test_micro_batches_clean_up_temporary_tables(spark, tmp_path, workspace):
    for record, change in zip(
        make_telemetry_log(("1", 1, 40), ("1", 2, 40)),
        make_device_log(("1", 0, 35), ("1", 1, 36)),
    ):
        data_dir = write_tables(tmp_path, telemetry_log=[record], device_log=[change])
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(storage.list_names(spark, checkpoint_dir))
    for job in (jobs.critical_alerts_asof, jobs.stream_readings_after_update):
        assert job(spark, data_dir, replace(workspace, files_per_batch=1)).count() == 2
    assert set(storage.list_names(spark, checkpoint_dir)) == initial_entries


def test_late_reading_merges_two_stored_sessions(spark, tmp_path, workspace):
    log = make_telemetry_log(
        ("1", 0, -3), ("1", 600, -2), ("1", 900.001, 5), ("1", 300, -9)
    )
    data_dir = write_tables(tmp_path, telemetry_log=log[:3])
    assert jobs.stream_device_sessions(spark, data_dir, workspace).count() == 3
    write_tables(tmp_path, telemetry_log=log[3:])
    assert collect_tuples(jobs.stream_device_sessions(spark, data_dir, workspace)) == [
        ("1", timestamp_at(0), timestamp_at(600), 3, -2),
        ("1", timestamp_at(900.001), timestamp_at(900.001), 1, 5),
    ]


def test_job_stopped_with_backlog_resumes_from_checkpoint(spark, tmp_path, workspace):
    for record in make_telemetry_log(
        *[("1", second, 28 + second) for second in range(5)]
    ):
        data_dir = write_tables(tmp_path, telemetry_log=[record])
    service_workspace = replace(workspace, files_per_batch=1, run_seconds=math.inf)
    stop_gracefully(start_job(spark, "high", data_dir, service_workspace))
    assert 0 < job_report(spark, workspace, ["high"]).first().records_read < 5

    assert collect_tuples(
        jobs.run_telemetry_jobs(spark, data_dir, workspace, ["high"])
    ) == [("high", 5, 3)]
    assert collect_tuples(job_report(spark, workspace, ["low"])) == [("low", 0, 0)]


def test_unknown_job_name_leaves_no_active_streams(spark, small_dir, workspace):
    with pytest.raises(ValueError, match="unknown job"):
        jobs.run_telemetry_jobs(
            spark, small_dir, replace(workspace, run_seconds=60), ["high", "hot"]
        )
    assert not spark.streams.active
