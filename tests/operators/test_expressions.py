"""Tests for column functions and per-record transforms."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros

from emberlog.functions.money import float_to_decimal
from emberlog.functions.time import (
    DAY,
    HOUR,
    ntz_to_micros,
    floor_time,
    format_epoch,
    shift_time,
    to_utc_ntz,
    utc_date,
)
from emberlog.operators.json_text import integer_member, with_json_members
from emberlog.operators.records import (
    split_keyed_lines,
    observe_metrics,
    transform_fields,
)
from tests.support.expected import is_int32, parse_json_object
from tests.support.tables import collect_dicts, collect_tuples

JSON_PIECES = [*'{}[],: "\\1-', '"id"', '"id":', '"a:"', ".5", "e2", "null"]


def test_time_arithmetic_ignores_session_time_zone(spark):
    just_before_epoch = -1
    before_dst_transition = 1_741_487_400_000_000
    df = spark.createDataFrame(
        [(just_before_epoch,), (before_dst_transition,)], "micros bigint"
    )
    timestamp = timestamp_micros("micros")
    hour_next_day = shift_time(floor_time(timestamp, HOUR), DAY)
    result_df = df.select(
        ntz_to_micros(to_utc_ntz(timestamp)), utc_date(timestamp), hour_next_day
    )
    assert collect_tuples(result_df) == [
        (just_before_epoch, date(1969, 12, 31), datetime(1970, 1, 1, 23, tzinfo=UTC)),
        (before_dst_transition, date(2025, 3, 9), datetime(2025, 3, 10, 2, tzinfo=UTC)),
    ]


def test_format_epoch_uses_four_fractional_digits(spark):
    expected = {
        -(2**63): None,
        -30_610_224_000_000: "1000-01-01 00:00:00.0000",
        -1: "1969-12-31 23:59:59.9990",
        1_519_269_649_108: "2018-02-22 03:20:49.1080",
        253_402_300_800_000: None,
    }
    df = spark.createDataFrame([(millis,) for millis in expected], "millis bigint")
    assert dict(collect_tuples(df.select("millis", format_epoch("millis")))) == expected


def test_float_to_decimal_rounds_exact_float_value(spark):
    prices = [
        float(np.float32(thousandths / 1000))
        for thousandths in range(-2005, 20_000, 10)
    ]
    invalid_prices = [1e8, -1e8, float("inf"), float("nan")]
    df = spark.createDataFrame(
        list(enumerate(prices + invalid_prices)), "place int, price float"
    )
    expected = [
        Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) for price in prices
    ]
    assert collect_tuples(df.select("place", float_to_decimal("price"))) == list(
        enumerate(expected + [None] * 4)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rng=st.randoms(use_true_random=True))
def test_json_parsing_is_as_strict_as_standard_parser(spark, rng):
    def generate_fuzzed_json():
        text = rng.choice(
            [
                '{"id":12}',
                '{"id": "12", "x": [{"id": 3}]}',
                '{"a:":"-", "id":1, "id":-2}',
            ]
        )
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(JSON_PIECES)
                + text[position + rng.randrange(2) :]
            )
        return text

    texts = sorted({generate_fuzzed_json() for _ in range(3000)})
    df = with_json_members(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        ["id"],
    )
    members = col("members")
    result_df = df.withColumns(
        {"valid": members.isNotNull(), "id": integer_member(members["id"])}
    )
    for text, is_valid, actual_id in collect_tuples(result_df, "text", "valid", "id"):
        parsed = parse_json_object(text)
        member = (parsed or {}).get("id")
        assert (is_valid, actual_id) == (
            parsed is not None,
            member if is_int32(member) else None,
        ), text


def test_configured_transforms_apply_in_order(spark):
    records_df = spark.createDataFrame([(7, 1500), (8, None)], "id int, seen bigint")
    steps = [
        {"transform": "drop_tombstones", "field": "seen"},
        {"transform": "convert_time", "field": "seen"},
        {"transform": "convert_time", "field": "seen", "to": "text"},
        {"transform": "rename_field", "field": "seen", "to": "seen_text"},
        {"transform": "key_by_field", "field": "id"},
        {"transform": "add_header", "name": "client", "text": "one"},
        {"transform": "add_header", "name": "client", "text": "two"},
        {"transform": "stamp_time", "field": "handled_at"},
    ]
    start_time = datetime.now(UTC)
    (record,) = collect_dicts(transform_fields(records_df, steps))
    assert start_time <= record.pop("handled_at") <= datetime.now(UTC)
    assert record == {
        "id": 7,
        "seen_text": "1970-01-01 00:00:01.5000",
        "record_key": "7",
        "headers": [
            {"key": "client", "value": b"one"},
            {"key": "client", "value": b"two"},
        ],
    }
    with pytest.raises(ValueError, match="unknown transform"):
        transform_fields(records_df, [{"transform": "explode"}])


def test_lines_split_on_first_literal_separator(spark):
    lines_df = spark.createDataFrame([("a|.b|.c",), ("a,b",)], "line_text string")
    result_df = split_keyed_lines(lines_df, "|.")
    assert collect_tuples(result_df, "record_key", "record_value") == [
        (None, None),
        ("a", "b|.c"),
    ]


def test_observe_metrics_collects_metrics_without_changing_rows(spark):
    observation = Observation()
    assert collect_tuples(
        observe_metrics(spark.range(3), observation, highest=F.max("id"))
    ) == [(0,), (1,), (2,)]
    assert observation.get == {"records": 3, "highest": 2}
