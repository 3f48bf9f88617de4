"""Test replacement of duplicate sales, and the sales jobs running as polling services."""

from dataclasses import replace
from decimal import Decimal

from emberlog import jobs
from emberlog.jobs.sales import exports, flow
from emberlog.streaming import runner
from tests.support.plain_avro import frame
from tests.support.rough_data import REGISTERED_SCHEMAS, registry_rows
from tests.support.tables import timestamp_at, collect_tuples, write_tables


def make_sale(partition, offset, category, quantity):
    metadata = {
        "topic": "_transactions",
        "log_partition": partition,
        "log_offset": offset,
        "record_time": timestamp_at(5),
    }
    return metadata | {
        "record_value": frame(
            0, REGISTERED_SCHEMAS[0][2], ["t", "p", category, quantity, 10.0]
        )
    }


def patch_delivery_between_polls(monkeypatch, module, write_input):
    def poll_twice(workspace, step):
        assert workspace.run_seconds == 60
        step()
        write_input()
        step()

    monkeypatch.setattr(module, "repeat", poll_twice)


def test_sale_with_lower_offset_replaces_already_aggregated_sale(
    spark, tmp_path, workspace, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        schema_versions=registry_rows(),
        wire_records=[make_sale(0, 9, "old", 1)],
    )
    late_sales = [make_sale(1, 2, "new", 7), make_sale(1, 3, "other", 3)]
    patch_delivery_between_polls(
        monkeypatch, flow, lambda: write_tables(tmp_path, wire_records=late_sales)
    )

    summary_df = jobs.sales_end_to_end(
        spark, data_dir, replace(workspace, run_seconds=60)
    )
    assert collect_tuples(summary_df) == [("new", timestamp_at(0), 1, 7, Decimal(70))]
    exported_df = spark.read.parquet(workspace.output("decoded_sales_export"))
    assert collect_tuples(exported_df, "poll_no", "category") == [
        (1, "old"),
        (2, "new"),
    ]
    rejects_df = spark.read.parquet(workspace.rejects("sales_end_to_end_sales"))
    assert collect_tuples(rejects_df, "log_offset", "reason") == [
        (3, "duplicate_key"),
        (9, "duplicate_key"),
    ]


def test_export_includes_rows_inserted_between_polls(
    spark, tmp_path, workspace, monkeypatch
):
    def insert_sale(second):
        return write_tables(
            tmp_path,
            sales_transactions=[
                {"transaction_id": "t", "inserted_at": timestamp_at(second)}
            ],
        )

    patch_delivery_between_polls(monkeypatch, exports, lambda: insert_sale(2))
    exported_df = jobs.sales_incremental_export(
        spark, insert_sale(1), replace(workspace, run_seconds=60)
    )
    assert collect_tuples(exported_df, "inserted_at", "poll_no") == [
        (timestamp_at(1), 1),
        (timestamp_at(2), 2),
    ]


def test_polling_loop_repeats_only_until_deadline(workspace):
    calls = []
    runner.repeat(workspace, lambda: calls.append("once"))
    runner.repeat(
        replace(workspace, run_seconds=0.5, poll_seconds=0.01),
        lambda: calls.append("again"),
    )
    assert calls.count("once") == 1 and calls.count("again") > 1
