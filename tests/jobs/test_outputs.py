"""Test job side effects: output directory layouts, rejected records and committed offsets."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, udf

from emberlog import jobs, storage
from emberlog.jobs.topics.consumers import Reader
from emberlog.jobs.topics.copies import compact
from emberlog.sinks.folders import current_version_path
from tests.support import expected
from tests.support.rough_data import generate_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    read_rows,
    collect_dicts,
    make_telemetry_log,
    collect_tuples,
    write_tables,
)


def read_published(spark, path):
    return spark.read.parquet(current_version_path(spark, path))


def partitions_by_key(df, key_col):
    partitions = defaultdict(set)
    for record_key, partition in collect_tuples(df, key_col, "target_partition"):
        partitions[record_key].add(partition)
    return partitions


def test_keyed_lines_ingest_splits_on_first_comma_and_resumes(
    spark, tmp_path, workspace
):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text(
        '1,{"id": 1, "temperature": 15}\nno comma\n\n,\n', encoding="utf-8"
    )
    jobs.keyed_lines_ingest(spark, str(input_dir), workspace)
    (input_dir / "second.txt").write_text(' é ,"a",b\n,\n', encoding="utf-8")

    assert collect_tuples(
        jobs.keyed_lines_ingest(spark, str(input_dir), workspace)
    ) == [
        ("", ""),
        ("", ""),
        (" é ", '"a",b'),
        ("1", '{"id": 1, "temperature": 15}'),
    ]
    rejects_df = spark.read.parquet(workspace.rejects("keyed_lines_ingest"))
    assert collect_tuples(rejects_df, "line_text") == [("",), ("no comma",)]


def test_publish_json_balances_partitions_with_single_key(spark, tmp_path):
    (record,) = make_telemetry_log(("7", 0, 1))
    log = [record | {"device_id": 7, "log_offset": 3 * i} for i in range(999)]
    published_df = jobs.publish_json(spark, write_tables(tmp_path, telemetry_log=log))
    assert Counter(collect_tuples(published_df, "target_partition")) == {
        (0,): 333,
        (1,): 333,
        (2,): 333,
    }


@pytest.mark.parametrize("partitions", [12, 128])
@pytest.mark.parametrize("job", [jobs.publish_json, jobs.publish_avro])
def test_publish_writes_many_partitions_without_sorting(
    spark, tmp_path, workspace, monkeypatch, job, partitions
):
    write_rows = storage.write_rows

    def write_with_file_count(df, target, **options):
        # Append a sentinel row that counts the files opened so far. A sorting task would still be buffering its rows.
        if options["partition_by"]:
            count_files = udf(
                lambda: len(list(Path(target).parent.rglob("*.parquet"))), "bigint"
            )
            sentinel_df = spark.range(1).select(
                count_files().alias("log_offset"), lit(0).alias("target_partition")
            )
            df = df.unionByName(sentinel_df, allowMissingColumns=True).coalesce(1)
        write_rows(df, target, **options)

    monkeypatch.setattr(storage, "write_rows", write_with_file_count)
    (record,) = make_telemetry_log(("7", 0, 1))
    log = [
        record | {"device_id": i, "log_offset": i, "schema_version": 1}
        for i in range(2000)
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry_log=log,
        schema_versions=generate_edge_case_tables()["schema_versions"],
    )
    published_df = job(spark, data_dir, workspace, partitions)
    assert collect_tuples(
        published_df.filter(col("record_key").isNull()), "log_offset"
    ) == [(partitions,)]
    assert collect_tuples(published_df.dropna(), "log_offset") == [
        (i,) for i in range(2000)
    ]


def test_publish_avro_partitions_by_key_and_rejects_invalid_records(
    spark, rough_dir, workspace
):
    published_df = jobs.publish_avro(spark, rough_dir, workspace)
    assert all(
        partitions in ({0}, {1}, {2})
        for partitions in partitions_by_key(published_df, "record_key").values()
    )
    headers_df = (
        read_published(spark, workspace.output("telemetry_avro"))
        .select("headers")
        .distinct()
    )
    assert collect_dicts(headers_df) == [
        {"headers": [{"key": "client", "value": b"java"}]}
    ]

    reasons = Counter(
        collect_tuples(
            read_published(spark, workspace.rejects("publish_avro")), "reason"
        )
    )
    readings = [
        row
        for row in read_rows(rough_dir, "telemetry_log")
        if row["temperature"] is not None
    ]
    assert set(reasons) == {("unregistered_schema",), ("does_not_fit_schema",)}
    assert reasons.total() + published_df.count() == len(readings)


def test_rekeyed_records_are_partitioned_by_key_and_sorted(
    spark, medium_dir, workspace
):
    partitions = partitions_by_key(
        jobs.rekey_by_device(spark, medium_dir, workspace), "new_key"
    )
    assert sorted({tuple(partition_ids) for partition_ids in partitions.values()}) == [
        (i,) for i in range(6)
    ]
    for partition_dir in Path(
        current_version_path(spark, workspace.output("telemetry_by_device"))
    ).glob("target_*"):
        files = sorted(partition_dir.glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [(row["new_key"], row["key_seq"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
    rejects_df = read_published(spark, workspace.rejects("rekey_by_device"))
    assert set(collect_tuples(rejects_df, "record_key", "device_id")) == {(None, None)}


def test_record_log_is_written_in_offset_order(spark, rough_dir, workspace):
    rows = collect_tuples(jobs.record_log(spark, rough_dir, workspace))
    files = sorted(
        Path(current_version_path(spark, workspace.output("record_log"))).glob(
            "*/part-*"
        )
    )
    written_lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert written_lines == [line for _, _, line in rows]


def test_scan_resumes_from_consumer_group_committed_offsets(spark, tmp_path, workspace):
    log = make_telemetry_log(*[("1", second, 20) for second in range(4)])
    commit = {"commit_no": 1, "group_name": "a/b", "log_partition": 0, "next_offset": 1}
    data_dir = write_tables(tmp_path, telemetry_log=log[:3], consumer_commits=[commit])

    def scan(group="a/b"):
        return collect_tuples(
            jobs.resume_scan(spark, data_dir, workspace, group), "log_offset"
        )

    assert scan() == [(1,), (2,)]
    assert scan() == []
    write_tables(tmp_path, telemetry_log=log[3:])
    assert scan() == [(3,)]
    assert len(scan("A/B")) == 4


def test_timed_scan_commits_offsets(spark, tmp_path, workspace):
    log = make_telemetry_log(("1", 0, 20), ("1", 1, 21), ("1", 2, 22))
    assert (
        jobs.timed_scan(
            spark, write_tables(tmp_path, telemetry_log=log[:2]), workspace, 0
        ).count()
        == 2
    )
    assert collect_tuples(Reader(spark, workspace, "timed_scan").positions()) == [
        (0, 2)
    ]
    assert jobs.timed_scan(spark, str(tmp_path), workspace, 0.5).isEmpty()
    resumed_df = jobs.timed_scan(
        spark, write_tables(tmp_path, telemetry_log=log[2:]), workspace, 0
    )
    assert collect_tuples(resumed_df, "log_offset") == [(2,)]


def test_short_timed_scans_consume_backlog_incrementally(spark, tmp_path, workspace):
    for record in make_telemetry_log(*[("1", second, 20) for second in range(4)]):
        data_dir = write_tables(tmp_path, telemetry_log=[record])
    runs = [
        collect_tuples(jobs.timed_scan(spark, data_dir, workspace, 0), "log_offset")
        for _ in range(4)
    ]
    assert 0 < len(runs[0]) < 4 and sum(runs, []) == [(offset,) for offset in range(4)]


def test_stream_producer_writes_json_and_records_reject_reasons(
    spark, tmp_path, workspace
):
    raw_lines = ['x,{"temperature": 3, "id": -0}', 'x,{"id": "7"}', "7"]
    lines = [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines)
    ]
    jobs.stream_producer(
        spark, write_tables(tmp_path, console_lines=lines), workspace, "json"
    )
    produced_df = spark.read.parquet(workspace.output("produced_telemetry"))
    assert collect_tuples(produced_df, "record_key", "record_value", "headers") == [
        ("0", b'{"id":0,"temperature":3}', [{"key": "client", "value": b"java"}])
    ]
    rejects_df = spark.read.parquet(workspace.rejects("stream_producer"))
    assert collect_tuples(rejects_df, "line_no", "reason") == [
        (1, "type:id,missing:temperature"),
        (2, "no_separator"),
    ]


def test_compaction_is_idempotent(spark, small_dir, workspace):
    compacted_df = jobs.compact_topics(spark, small_dir, workspace)
    recompacted_df = compact(
        read_published(spark, workspace.output("compacted")).drop("superseded")
    )
    assert Counter(collect_tuples(recompacted_df, "superseded")) == {
        (0,): compacted_df.count()
    }


@pytest.mark.parametrize(
    ("job", "output"), [(jobs.lake_sink, "lake"), (jobs.mirror_topics, "mirror")]
)
def test_copy_jobs_preserve_headers(spark, small_dir, workspace, job, output):
    def index_headers_by_position(rows):
        return {
            (row["topic"], row["log_partition"], row["log_offset"]): row["headers"]
            for row in rows
        }

    job(spark, small_dir, workspace)
    copied_rows = collect_dicts(spark.read.parquet(workspace.output(output)))
    assert index_headers_by_position(copied_rows) == index_headers_by_position(
        read_rows(small_dir, "wire_records")
    )


def test_consumer_quarantines_invalid_frames_with_raw_bytes(
    spark, rough_dir, workspace
):
    jobs.consume_avro_v1(spark, rough_dir, workspace)
    dead_letters = [
        row
        for row in expected.frame_dead_letters(rough_dir)
        if row["topic"] == expected.TELEMETRY_TOPIC
    ]
    assert_same_rows(
        collect_dicts(spark.read.parquet(workspace.rejects("consume_avro_v1"))),
        dead_letters,
        ["batch"],
    )


def test_every_transaction_is_inserted_or_rejected_with_a_reason(
    spark, rough_dir, workspace
):
    stored_count = jobs.sales_to_table(spark, rough_dir, workspace).count()
    reasons = [
        row["reason"]
        for row in collect_dicts(
            spark.read.parquet(workspace.rejects("sales_to_table"))
        )
    ]
    input_rows = [
        row
        for row in read_rows(rough_dir, "transaction_log")
        if row["transaction_id"] is not None
    ]
    assert stored_count - len(read_rows(rough_dir, "sales_transactions")) + len(
        reasons
    ) == len(input_rows)
    assert {
        "duplicate_key",
        "type:price",
        "missing:quantity",
        "too_long:product_id",
    } <= set(reasons)


def test_sensor_alerts_are_json_documents_with_stable_ids(spark, rough_dir, workspace):
    ids = collect_tuples(jobs.sensor_alerts(spark, rough_dir, workspace), "document_id")
    assert len(set(ids)) == len(ids)
    assert collect_tuples(jobs.sensor_alerts(spark, rough_dir), "document_id") == ids
    files = Path(workspace.output("sensor_alerts")).glob("batch=*/part-*")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted((document["_id"],) for document in documents) == ids


@pytest.mark.parametrize("distinct_times", [1, 2, 3, 50])
def test_export_uses_up_to_three_polls_in_timestamp_order(
    spark, rough_dir, tmp_path, workspace, distinct_times
):
    sales = read_rows(rough_dir, "sales_transactions")
    timestamps = sorted({sale["inserted_at"] for sale in sales})[:distinct_times]
    data_dir = write_tables(
        tmp_path,
        sales_transactions=[s for s in sales if s["inserted_at"] in timestamps],
    )
    exported_rows = collect_tuples(
        jobs.sales_incremental_export(spark, data_dir, workspace),
        "inserted_at",
        "poll_no",
    )

    polls = [poll for _, poll in sorted(set(exported_rows))]
    assert len(polls) == distinct_times and polls == sorted(polls)
    assert set(polls) == set(range(1, min(distinct_times, 3) + 1))
    assert jobs.sales_incremental_export(spark, data_dir, workspace).count() == len(
        exported_rows
    )


def test_crash_between_export_and_watermark_commit_creates_no_duplicates(
    spark, rough_dir, workspace, monkeypatch
):
    def fail(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "write_text", fail)
        jobs.sales_incremental_export(spark, rough_dir, workspace)
    exported_df = jobs.sales_incremental_export(spark, rough_dir, workspace, polls=2)
    expected.assert_expected_result(
        collect_dicts(exported_df), "sales_incremental_export", rough_dir
    )


def test_export_skips_rows_within_settle_delay(spark, rough_dir):
    century_seconds = 100 * 365 * 86_400
    assert jobs.sales_incremental_export(
        spark, rough_dir, settle_seconds=century_seconds
    ).isEmpty()


@pytest.mark.parametrize("slices", [1, 13])
def test_export_totals_are_independent_of_slice_count(spark, rough_dir, slices):
    totals = collect_dicts(jobs.sales_table_export(spark, rough_dir, slices=slices))
    assert_same_rows(totals, expected.expected_rows("sales_table_export", rough_dir))


def test_backfill_replaces_previous_output(spark, tmp_path, workspace):
    for record in make_telemetry_log(("1", 0, 20), ("1", 1, 25)):
        jobs.window_max_backfill(
            spark, write_tables(tmp_path, telemetry_log=[record]), workspace
        )
    assert collect_tuples(
        read_published(spark, workspace.output("window_maxima")), "readings", "true_max"
    ) == [(2, 25)]


def test_logs_round_trip_through_encoding_and_decoding(
    spark, small_dir, tmp_path, workspace
):
    frames = collect_dicts(jobs.encode_logs(spark, small_dir, workspace))
    schemas = read_rows(small_dir, "schema_versions")
    archive_dir = write_tables(tmp_path, wire_records=frames, schema_versions=schemas)
    jobs.decode_archive(spark, archive_dir, workspace)
    decoded_dir = current_version_path(spark, workspace.output("decoded_archive"))
    for table in ("device_log", "user_log", "transaction_log"):
        rejects = collect_dicts(
            read_published(spark, workspace.rejects(f"encode_logs-{table}"))
        )
        assert_same_rows(
            read_rows(decoded_dir, table) + rejects, read_rows(small_dir, table)
        )


def test_sales_summary_drops_late_records_after_grace_period(
    spark, tmp_path, workspace
):
    sale = {
        "transaction_id": "t",
        "category": "seed",
        "quantity": 1,
        "price": Decimal(2),
    }
    for seconds in (0, 3600, 3601, 1, 3540):
        data_dir = write_tables(
            tmp_path, sales_transactions=[sale | {"inserted_at": timestamp_at(seconds)}]
        )
    summary_df = jobs.sales_summary(
        spark, data_dir, replace(workspace, files_per_batch=1), grace_minutes=10
    )
    assert collect_tuples(summary_df, "window_start", "sale_count") == [
        (timestamp_at(0), 1),
        (timestamp_at(3540), 1),
        (timestamp_at(3600), 2),
    ]
