"""Small end-to-end examples with known results."""

import random

from pyspark.sql.functions import day

from emberlog import jobs
from emberlog.jobs.users.registrations import get_latest_registrations
from emberlog.operators.changelog import latest_by_key
from emberlog.sources.logs import TELEMETRY_TOPIC
from tests.support.plain_avro import frame
from tests.support.rough_data import REGISTERED_SCHEMAS, registry_rows
from tests.support.tables import timestamp_at, collect_tuples, write_tables

# Registrations, newest first, each with its formatted timestamp.
REGISTRATIONS = [
    (1519269649108, "User_5", "Region_4", "FEMALE", "2018-02-22 03:20:49.1080"),
    (1519261872179, "User_1", "Region_2", "MALE", "2018-02-22 01:11:12.1790"),
    (1519180613818, "User_8", "Region_7", "OTHER", "2018-02-21 02:36:53.8180"),
    (1519176407977, "User_7", "Region_1", "MALE", "2018-02-21 01:26:47.9770"),
    (1519160704236, "User_6", "Region_5", "MALE", "2018-02-20 21:05:04.2360"),
]


def test_console_lines_yield_latest_reading_per_device(spark, tmp_path):
    readings = [(1, 15), (2, 20), (1, 16), (3, 18), (4, 18), (5, 17), (4, 21)]
    lines = [
        {
            "line_no": line_no,
            "line_text": f'{device_id},{{"id": {device_id}, "temperature": {temperature}}}',
        }
        for line_no, (device_id, temperature) in enumerate(readings)
    ]
    readings_df = jobs.json_decode(spark, write_tables(tmp_path, console_lines=lines))
    latest_df = latest_by_key(readings_df, ["record_key"], ["line_no"])
    assert dict(collect_tuples(latest_df, "device_id", "temperature")) == {
        1: 16,
        2: 20,
        3: 18,
        4: 21,
        5: 17,
    }


def test_v1_and_v2_consumers_read_topic_with_mixed_schema_versions(
    spark, tmp_path, workspace
):
    messages = [(1, [10, 23]), (1, [9, 4]), (2, [3, 20, 79]), (2, [1, 11, 16])]
    records = [
        {
            "topic": TELEMETRY_TOPIC,
            "log_partition": 0,
            "log_offset": offset,
            "record_time": timestamp_at(offset),
        }
        | {"record_value": frame(schema_id, REGISTERED_SCHEMAS[schema_id][2], values)}
        for offset, (schema_id, values) in enumerate(messages)
    ]
    data_dir = write_tables(
        tmp_path, wire_records=records, schema_versions=registry_rows()
    )

    def consume(job):
        return [row[3:] for row in collect_tuples(job(spark, data_dir, workspace))]

    assert consume(jobs.consume_avro_v1) == [(10, 23), (9, 4), (3, 20), (1, 11)]
    assert consume(jobs.consume_avro_v2) == [
        (10, 23, None),
        (9, 4, None),
        (3, 20, 79),
        (1, 11, 16),
    ]


def test_returns_latest_registrations_from_loaded_table(spark, tmp_path):
    fields = ("registertime", "userid", "regionid", "gender")
    log = [
        dict(zip(fields, row[:4], strict=True))
        for row in random.Random(0).sample(REGISTRATIONS, 5)
    ]
    users_df = jobs.users_to_table(spark, write_tables(tmp_path, user_log=log))
    assert collect_tuples(get_latest_registrations(users_df, 4)) == [
        (rank, *row) for rank, row in enumerate(REGISTRATIONS[:4], 1)
    ]


def test_cdc_update_moves_revenue_to_new_sale_date(spark, tmp_path):
    sale = {
        "transaction_id": "t",
        "inserted_at": timestamp_at(0),
        "category": "seed",
        "quantity": 2,
        "price": 5,
    }
    updated_sale = sale | {"inserted_at": timestamp_at(86_400), "quantity": 3}
    update = {
        "log_position": 1,
        "op": "u",
        "old_row": sale | {"quantity": 99},
        "new_row": updated_sale,
    }
    data_dir = write_tables(
        tmp_path, sales_transactions=[sale], sales_changes=[update, update]
    )
    revenue_df = jobs.stream_cdc_revenue(spark, data_dir).withColumn(
        "day", day("sale_date")
    )
    assert collect_tuples(revenue_df, "day", "sale_count", "revenue") == [(3, 1, 15)]
