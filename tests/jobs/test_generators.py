"""Test that generated data follows its rules, is uniformly distributed, and depends only on the seed."""

from collections import Counter
from itertools import product
from string import ascii_uppercase, digits

import pytest

from emberlog import jobs
from emberlog.jobs.generators import (
    CATEGORIES,
    FIRMWARES,
    LATITUDES,
    LONGITUDES,
    MODELS,
    PRESETS,
    YEAR_2018,
)
from emberlog.sources.generator import (
    generate_table,
    integers,
    pattern_rule,
    reals,
    rules_from_schema,
)
from tests.support.tables import read_rows, collect_tuples

ROWS = 20_000


def assert_uniform(values, outcomes):
    """Assert that each outcome's count is within six standard deviations of its expected count.

    Outcomes listed more than once are weighted accordingly.
    """
    observed = Counter(values)
    weights = Counter(outcomes)
    assert set(observed) <= set(weights)
    for outcome, weight in weights.items():
        expected = observed.total() * weight / weights.total()
        assert abs(observed[outcome] - expected) <= 6 * expected**0.5, outcome


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.generate_devices, "device_log"),
        (jobs.generate_telemetry, "telemetry_log"),
        (jobs.generate_transactions, "transaction_log"),
        (jobs.generate_users, "user_log"),
        (jobs.generate_sensor_readings, "sensor_readings"),
    ],
)
def test_generated_data_matches_table_row_count_and_has_no_nulls(
    spark, small_dir, empty_dir, job, table
):
    assert job(spark, small_dir).dropna().count() == len(read_rows(small_dir, table))
    assert job(spark, empty_dir).isEmpty()


def test_generate_devices(spark, small_dir):
    pdf = jobs.generate_devices(spark, small_dir, rows=ROWS).toPandas()
    assert sorted(pdf.device_id) == list(range(1, ROWS + 1))
    assert (pdf.record_key == pdf.device_id.astype(str)).all()
    assert pdf.serial.str.fullmatch("SN[A-Z0-9]{8}").all()
    for position in range(2, 9):
        char_pairs = map(tuple, pdf.serial.str[position : position + 2])
        assert_uniform(char_pairs, product(ascii_uppercase + digits, repeat=2))
    assert_uniform(
        zip(pdf.firmware, pdf.model, pdf.temperature_threshold, strict=True),
        product(FIRMWARES, MODELS, range(35, 40)),
    )
    assert_uniform(
        zip(pdf.latitude, pdf.longitude, strict=True), product(LATITUDES, LONGITUDES)
    )


def test_generate_telemetry(spark, small_dir):
    pdf = (
        jobs.generate_telemetry(spark, small_dir, rows=ROWS)
        .toPandas()
        .sort_values("row_no")
    )
    assert list(pdf.row_no) == list(range(ROWS))
    assert (pdf.device_id == pdf.row_no % 100 + 1).all()
    consecutive_pairs = zip(pdf.temperature[:-1], pdf.temperature[1:], strict=True)
    assert_uniform(consecutive_pairs, product(range(10, 45), repeat=2))


def test_generate_transactions(spark, small_dir):
    pdf = jobs.generate_transactions(spark, small_dir, rows=ROWS).toPandas()
    assert (pdf.record_key == pdf.transaction_id).all()
    assert pdf.transaction_id.str.fullmatch("tx[1-9]{5}").all()
    assert pdf.product_id.str.fullmatch("prod_[1-9]{3}").all()
    assert_uniform(
        zip(pdf.category, pdf.quantity, (pdf.price - 10) // 19, strict=True),
        product(CATEGORIES, range(1, 10), range(10)),
    )


@pytest.mark.parametrize("registered_millis", [None, (-50, 50)])
def test_generate_users(spark, small_dir, registered_millis):
    pdf = jobs.generate_users(
        spark, small_dir, rows=ROWS, registered_millis=registered_millis
    ).toPandas()
    start, end = registered_millis or YEAR_2018
    assert_uniform((pdf.registertime - start) * 10 // (end - start), range(10))
    users, regions = (
        [f"{prefix}_{digit}" for digit in range(1, 10)] for prefix in ("User", "Region")
    )
    assert_uniform(
        zip(pdf.userid, pdf.regionid, pdf.gender, strict=True),
        product(users, regions, ["MALE", "FEMALE", "OTHER"]),
    )


def test_generator_applies_rules_from_schema(spark, small_dir):
    def make_field(name, primitive_type, **rule):
        return {
            "name": name,
            "type": ["null", {"type": primitive_type, "arg.properties": rule}],
        }

    fields = [
        make_field("plot", "int", iteration={"start": 10, "step": 5, "max": 22}),
        make_field("crop", "string", options=["oats"]),
        make_field("tag", "string", regex="t-[x]{2}"),
        make_field("depth", "long", range={"min": 3, "max": 4}),
    ]
    schema = {"type": "record", "name": "Plot", "fields": fields}
    df = jobs.generate_sensor_readings(
        spark, small_dir, rows=4, key_field="plot", schema=schema
    )
    assert collect_tuples(df) == [
        (row_no, str(plot), plot, "oats", "t-xx", 3)
        for row_no, plot in enumerate([10, 15, 20, 10])
    ]


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def generate(seed, parallelism):
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", str(parallelism))
        return collect_tuples(
            generate_table(session, 200, PRESETS["transactions"], seed)
        )

    assert (
        generate(seed=1, parallelism=1)
        == generate(seed=1, parallelism=7)
        != generate(seed=2, parallelism=7)
    )


def test_floats_never_round_up_to_exclusive_upper_bound(spark):
    df = generate_table(
        spark, 1000, {"value": reals(2**24 - 2, 2**24, "float")}, seed=0
    )
    assert max(collect_tuples(df, "value")) == (2**24 - 1,)


def test_invalid_rules_raise_value_error():
    with pytest.raises(ValueError, match="not of the form"):
        pattern_rule("(a|b)+")
    with pytest.raises(ValueError, match="nothing to draw"):
        integers(3, 3)
    with pytest.raises(ValueError, match="no value rule"):
        rules_from_schema({"fields": [{"name": "bare", "type": "int"}]})
