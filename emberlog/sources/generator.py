"""Synthetic data generation for bulk loads, with one value rule per field.

Random values are derived from a hash of the seed, field name and row number. The same seed
therefore produces the same rows on any cluster, regardless of partitioning or task retries.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from emberlog.avro.schema import SPARK_TYPES
from emberlog.operators.records import key_by_field

# A rule computes a field's value from the row number and 64 pseudorandom bits.
Rule = Callable[[Column, Column], Column]

_SIMPLE_PATTERN = re.compile(
    r"(?P<prefix>[\w -]*)\[(?P<characters>[\w-]+)\](\{(?P<length>\d+)\})?"
)


def generate_table(
    spark: SparkSession,
    num_rows: int,
    rules: Mapping[str, Rule],
    seed: int,
    key_field: str | None = None,
) -> DataFrame:
    """Generate `num_rows` rows with `row_no` and one column per rule, keyed by `key_field` if given."""
    row_no = col("row_no")
    columns = [
        rule(row_no, xxhash64(row_no, lit(f"{seed}/{name}"))).alias(name)
        for name, rule in rules.items()
    ]
    df = spark.range(num_rows).toDF("row_no").select(row_no, *columns)
    if key_field is None:
        return df
    return key_by_field(df, key_field).select(row_no, "record_key", *rules)


def counter_rule(
    start: int = 1, step: int = 1, last: int | None = None, dtype: str = "bigint"
) -> Rule:
    """Return a rule that counts from `start` by `step`, wrapping around after `last` if given."""

    def rule(row_no: Column, _: Column) -> Column:
        steps = row_no if last is None else row_no % ((last - start) // step + 1)
        return (start + steps * step).cast(dtype)

    return rule


def integers(low: int, high: int, dtype: str = "int") -> Rule:
    """Return a rule that generates random integers in the range [`low`, `high`)."""
    _check_range(low, high)
    return lambda _, bits: (low + pmod(bits, lit(high - low))).cast(dtype)


def reals(low: float, high: float, dtype: str = "double") -> Rule:
    """Return a rule that generates random "float" or "double" values in the range [`low`, `high`)."""
    _check_range(low, high)
    numpy_type = np.float32 if dtype == "float" else np.float64
    max_value = float(np.nextafter(numpy_type(high), numpy_type(low)))

    def rule(_: Column, bits: Column) -> Column:
        fraction = shiftrightunsigned(bits, 11) / 2.0**53
        return least(low + fraction * (high - low), lit(max_value)).cast(dtype)

    return rule


def choice(options: Sequence[Any], dtype: str = "string") -> Rule:
    """Return a rule that selects a random element of `options`."""
    index_rule = integers(0, len(options))
    return lambda row_no, bits: get(lit(list(options)), index_rule(row_no, bits)).cast(
        dtype
    )


def pattern_rule(pattern: str) -> Rule:
    """Return a rule that generates random strings matching `pattern`.

    Only a literal prefix followed by a repeated character class is supported, e.g. `id-[a-f0-9]{4}`.
    """
    parts = _SIMPLE_PATTERN.fullmatch(pattern)
    if parts is None:
        raise ValueError(f"{pattern!r} is not of the form prefix[characters]{{length}}")
    char_rule = choice(
        re.findall(f"[{parts['characters']}]", "".join(map(chr, range(128))))
    )

    def rule(row_no: Column, bits: Column) -> Column:
        positions = range(int(parts["length"] or 1))
        chars = [
            char_rule(row_no, xxhash64(bits, lit(position))) for position in positions
        ]
        return concat(lit(parts["prefix"]), *chars)

    return rule


def rules_from_schema(schema: Mapping[str, Any]) -> dict[str, Rule]:
    """Read the rules that an Avro schema carries in the "arg.properties" of its fields' types."""
    rules = {}
    for field in schema["fields"]:
        field_types = (
            field["type"] if isinstance(field["type"], list) else [field["type"]]
        )
        annotated_types = [
            t for t in field_types if isinstance(t, dict) and "arg.properties" in t
        ]
        if not annotated_types:
            raise ValueError(f"field {field['name']!r} has no value rule")
        rules[field["name"]] = _parse_rule(
            annotated_types[0]["arg.properties"],
            SPARK_TYPES[annotated_types[0]["type"]],
        )
    return rules


def _parse_rule(properties: Mapping[str, Any], dtype: str) -> Rule:
    match properties:
        case {"iteration": {"start": start, **more}}:
            return counter_rule(start, more.get("step", 1), more.get("max"), dtype)
        case {"range": {"min": low, "max": high}}:
            return (reals if dtype in ("float", "double") else integers)(
                low, high, dtype
            )
        case {"options": options}:
            return choice(options, dtype)
        case {"regex": expression}:
            return pattern_rule(expression)
    raise ValueError(f"unknown value rule {properties}")


def _check_range(low: float, high: float) -> None:
    if low >= high:
        raise ValueError(f"there is nothing to draw from {low} up to {high}")
