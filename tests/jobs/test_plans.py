"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from emberlog import jobs
from emberlog.jobs.telemetry import read_readings
from emberlog.jobs.topics.consumers import is_unread
from emberlog.jobs.topics.copies import compact
from emberlog.operators.ordering import nearest, sampled_order, with_running_aggregates
from emberlog.operators.windows import with_stream_time
from emberlog.sinks.folders import BatchFolder, schema_ddl
from emberlog.sinks.keyed_table import KeyedTable
from emberlog.sources.tables import read_table
from emberlog.streaming.polling import TimestampPoller


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(splitting):
    """Return a session that disables automatic broadcast joins and prints untruncated plans."""
    splitting.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    splitting.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return splitting


@pytest.mark.parametrize(
    "job",
    [
        jobs.alert_episodes,
        jobs.archive_audit,
        jobs.grace_what_if,
        jobs.temperature_map,
        jobs.unmatched_readings,
    ],
)
def test_window_functions_are_partitioned_by_slice(large, rough_dir, plan_of, job):
    plan = plan_of(job(large, rough_dir))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_slice_no" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        jobs.alert_rates_by_model,
        jobs.consumer_backlog,
        jobs.silent_devices,
        jobs.threshold_what_if,
    ],
)
def test_reports_avoid_forced_broadcasts_and_cartesian_products(
    large, rough_dir, plan_of, job
):
    assert not re.search("Broadcast|CartesianProduct", plan_of(job(large, rough_dir)))


def test_stream_time_shuffles_records_once(large, rough_dir, plan_of):
    records_plan = plan_of(with_stream_time(read_readings(large, rough_dir))).partition(
        "FileScan"
    )[0]
    assert records_plan.count("Exchange") == 1


def test_running_aggregate_without_skew_uses_single_shuffle_and_scan(
    spark, small_dir, plan_of
):
    readings_df = read_readings(spark, small_dir)
    ordering = sampled_order(readings_df, ["record_key"], ["record_time"])
    plan = plan_of(
        with_running_aggregates(readings_df, ordering, previous=nearest("temperature"))
    )
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)


def test_compaction_never_shuffles_by_value(large, small_dir, plan_of):
    exchanges = re.findall(
        r"Exchange .*", plan_of(compact(read_table(large, small_dir, "wire_records")))
    )
    assert exchanges and not re.search("record_value|headers", str(exchanges))


def test_top_n_limits_are_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(jobs.hottest_devices_daily(spark, small_dir)),
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(jobs.top_products(spark, small_dir))
    )
    assert "TakeOrderedAndProject" in plan_of(
        jobs.latest_registrations(spark, small_dir)
    )


def test_frames_and_json_are_parsed_once(spark, small_dir, plan_of):
    assert plan_of(jobs.contract_impact(spark, small_dir)).count("ArrowEvalPython") == 1
    assert plan_of(jobs.json_decode(spark, small_dir)).count("from_json") == 1


def test_offset_and_watermark_filters_are_pushed_down(
    large, small_dir, tmp_path, plan_of
):
    unread_df = read_table(large, small_dir, "telemetry_log").filter(
        is_unread({0: 500, 1: None})
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(log_offset,500\)", plan_of(unread_df)
    )

    sales_df = read_table(large, small_dir, "sales_transactions")
    topic = BatchFolder(large, f"{tmp_path}/topic", schema_ddl(sales_df))
    poller = TimestampPoller(topic, f"{tmp_path}/marks", "inserted_at")
    poller.poll(sales_df)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(inserted_at", plan_of(poller.unread(sales_df))
    )


def test_single_batch_keyed_table_is_read_without_shuffle(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.merge(spark.range(3), 0)
    assert "Exchange" not in plan_of(table.read())
