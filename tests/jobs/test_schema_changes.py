"""Test that schema evolution and extreme values do not cause records to be lost or altered."""

import math
from dataclasses import replace

from emberlog import jobs
from emberlog.jobs.frames import reading
from emberlog.sinks.folders import current_version_path
from emberlog.streaming.runner import start_foreach_batch
from tests.support.expected import read_decoded_archive
from tests.support.plain_avro import frame
from tests.support.rough_data import REGISTERED_SCHEMAS, registry_rows
from tests.support.tables import timestamp_at, read_rows, collect_tuples, write_tables


def make_record(offset, schema_id, *values, schemas=REGISTERED_SCHEMAS):
    topic, _, fields = schemas[schema_id]
    metadata = {
        "topic": topic,
        "log_partition": 0,
        "log_offset": offset,
        "record_time": timestamp_at(offset),
    }
    return metadata | {"record_value": frame(schema_id, fields, values)}


def make_schema_rows(*schema_ids):
    return registry_rows(
        {schema_id: REGISTERED_SCHEMAS[schema_id] for schema_id in schema_ids}
    )


def test_decode_archive_decodes_or_rejects_every_record_and_preserves_timestamps(
    spark, rough_dir, workspace
):
    num_decoded = sum(
        count
        for (count,) in collect_tuples(
            jobs.decode_archive(spark, rough_dir, workspace), "records"
        )
    )
    rejects_df = spark.read.parquet(workspace.rejects("decode_archive-*/version=1"))
    assert num_decoded + rejects_df.count() == len(
        list(read_decoded_archive(rough_dir))
    )

    def read_field(topic, field):
        return [
            row["payload"].get(field)
            for row in read_decoded_archive(rough_dir, topic)
            if "payload" in row
        ]

    users = read_rows(
        current_version_path(spark, workspace.output("decoded_archive")), "user_log"
    )
    stored_times = [row["registertime"] for row in users if row["userid"] is not None]
    assert sorted(stored_times) == sorted(read_field("users", "registertime"))
    out_of_range_df = spark.read.parquet(
        workspace.output("far_times/decode_archive-telemetry_log")
    )
    expected = sorted(
        (millis,)
        for millis in read_field("temperature-telemetry", "read_at")
        if abs(millis or 0) > 2**62
    )
    assert expected and collect_tuples(out_of_range_df, "millis") == expected


def test_schema_registered_mid_run_is_used_without_restart(
    spark, tmp_path, workspace, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        schema_versions=make_schema_rows(1),
        wire_records=[make_record(0, 1, 7, 20)],
    )

    def run_with_schema_registration(*args):
        query = start_foreach_batch(*args)
        query.processAllAvailable()
        write_tables(
            tmp_path,
            schema_versions=make_schema_rows(2),
            wire_records=[make_record(1, 2, 7, 21, 50)],
        )
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(reading, "run_batches", run_with_schema_registration)
    consumed_df = jobs.consume_avro_v1(
        spark, data_dir, replace(workspace, run_seconds=math.inf, poll_seconds=0.2)
    )
    assert collect_tuples(consumed_df, "temperature") == [(20,), (21,)]


def test_schema_registration_recovers_pending_frame_without_new_records(
    spark, tmp_path, workspace
):
    frames = [make_record(0, 1, 7, 20), make_record(1, 2, 7, 21, 50)]
    data_dir = write_tables(
        tmp_path, schema_versions=make_schema_rows(1), wire_records=frames * 2
    )
    assert jobs.stream_schema_rollout(spark, data_dir, workspace).count() == 1
    report_df = jobs.stream_schema_rollout(
        spark, write_tables(tmp_path, schema_versions=make_schema_rows(2)), workspace
    )
    assert collect_tuples(report_df, "schema_version", "on_arrival", "recovered") == [
        (1, 1, 0),
        (2, 0, 1),
    ]
    decoded_df = spark.read.parquet(
        workspace.output("decoded/temperature-telemetry/version-2")
    )
    assert collect_tuples(decoded_df, "log_offset", "payload.*") == [(1, 7, 21, 50)]


def test_json_parsing_has_no_number_length_or_nesting_depth_limit(spark, tmp_path):
    digits = "9" * 6000
    nested = '[{"a":' * 2500 + '"]"' + "}]" * 2500
    valid = [
        f'{{"id":1,"temperature":2,"{name}":{value}}}'
        for name in ("x", "humidity")
        for value in (digits, nested)
    ]
    # Synthetic test lines, intentionally malformed.
    malformed = [
        valid[0] + "}",
        f"[{valid[0]}]",
        valid[0].replace(":9", ":09"),
        valid[1].replace('"]"', "NaN"),
        valid[1][:-1],
    ]
    lines = [
        {"line_no": line_no, "line_text": f"k,{text}"}
        for line_no, text in enumerate(valid + malformed)
    ]
    data_dir = write_tables(tmp_path, console_lines=lines)
    errors = [
        errors
        for _, errors in collect_tuples(
            jobs.enforce_contract(spark, data_dir), "line_no", "errors"
        )
    ]
    assert errors == ["", "", "type:humidity", "type:humidity", *["not_object"] * 5]
    decoded_df = jobs.json_decode(spark, data_dir).filter("corrupt_text IS NULL")
    assert (
        collect_tuples(decoded_df, "device_id", "temperature", "humidity")
        == [(1, 2, None)] * 4
    )
