"""Strict parsing of schemaless JSON text."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from emberlog.plans.shipping import ship_library

_END_MARKER = "_end_of_text"
_CORRUPT_RECORD_COLUMN = "_corrupt_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches the opening quote of a string value that could be mistaken for a number once unquoted.
_QUOTE_BEFORE_DIGITS = r'(:\s*+")(?=[-0-9\\])'
# Spark's parser fails at 1,000 digits or nesting levels; shorter texts cannot hit either limit.
_MIN_FALLBACK_LENGTH = 990
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[][{}])', re.DOTALL)


def with_json_members(df: DataFrame, json_col: str, names: Sequence[str]) -> DataFrame:
    """Extract the top-level `names` from `json_col` into a `members` struct, to cast with `integer_member`.

    The struct is null unless the text is exactly one well-formed object. A member is null if it is
    missing or JSON null. For duplicate keys, the last value is used.

    `from_json` alone is too permissive. It ignores anything after the first value, so the text is
    parsed as the first element of an array whose second is a checksum of the text. It does not
    distinguish 21 from "21", so such strings are prefixed with a space. It also continues after some
    errors, which show up only in the corrupt record column. Conversely, it rejects very long numbers
    and deep nesting, so long texts that fail to parse fall back to a Python parser.
    """
    checksum = xxhash64(json_col).cast("string")
    marked = regexp_replace(json_col, _QUOTE_BEFORE_DIGITS, "$1 ")
    wrapped = concat(
        lit('{"values":['), marked, lit(f',{{"{_END_MARKER}":"'), checksum, lit('"}]}')
    )
    members_schema = StructType(
        [StructField(name, StringType()) for name in [*names, _END_MARKER]]
    )
    schema = (
        StructType()
        .add("values", ArrayType(members_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    # Explode a single-element array so the optimizer does not repeat the parse for each downstream filter.
    parsed = df.withColumn(
        "_parsed", explode(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )
    values = col("_parsed.values")
    has_end_marker = (array_size(values) == 2) & (
        get(values, 1)[_END_MARKER] == checksum
    )
    is_valid = has_end_marker & col("_parsed")[_CORRUPT_RECORD_COLUMN].isNull()
    parsed = parsed.withColumn(
        "members", when(is_valid, get(values, 0).dropFields(_END_MARKER))
    ).drop("_parsed")
    fallback_text = when(
        col("members").isNull() & (octet_length(json_col) >= _MIN_FALLBACK_LENGTH),
        col(json_col),
    )
    return parsed.withColumn(
        "members", coalesce("members", _parse_members_with_udf(fallback_text, names))
    )


def _parse_members_with_udf(json_col: Column, names: Sequence[str]) -> Column:
    arrow_type = pa.struct(dict.fromkeys(names, pa.string()))

    def parse(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(
            [
                text and _parse_top_level_members(text, names)
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    ship_library()
    members_schema = StructType([StructField(name, StringType()) for name in names])
    return arrow_udf(parse, members_schema).asNondeterministic()(json_col)


def _parse_top_level_members(
    text: str, names: Sequence[str]
) -> dict[str, str | None] | None:
    """Strictly parse a JSON object, returning integer members as literals and other non-null ones as "?".

    Nested arrays and objects are validated as they close, then replaced with `[]` to avoid recursion.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_tokens(tokens: list[str]):
        return json.loads(
            "".join(tokens), parse_int=str.encode, parse_constant=reject_constant
        )

    stack: list[list[str]] = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                parse_tokens(stack.pop())
                stack[-1].append("[]")
        parsed = (
            parse_tokens([token for level in stack for token in level])
            if len(stack) == 2
            else None
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    members = {name: parsed[name] for name in names if parsed.get(name) is not None}
    return {
        name: member.decode() if isinstance(member, bytes) else "?"
        for name, member in members.items()
    }


def integer_member(member: Column) -> Column:
    """Cast a member to int if it is a signed 32-bit integer literal; otherwise return null."""
    return when(member.rlike(r"\A-?[0-9]+\z"), member.try_cast("int"))
