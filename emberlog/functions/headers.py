"""Helpers for record headers: a nullable array of (key, value) pairs that allows duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    lit,
    struct,
    try_element_at,
    try_validate_utf8,
)

from emberlog.functions import ColumnOrName, zero_if_null

HEADERS_TYPE = "array<struct<key:string,value:binary>>"


def with_header(name: str, value: str, headers: ColumnOrName | None = None) -> Column:
    """Append a header to `headers`, creating the array if it is null or omitted."""
    new_header = array(
        struct(lit(name).alias("key"), lit(value.encode()).alias("value"))
    )
    return (
        new_header
        if headers is None
        else coalesce(concat(headers, new_header), new_header)
    )


def header_count(headers: ColumnOrName = "headers") -> Column:
    """Return the number of headers, or 0 if the array is null."""
    return zero_if_null(array_size(headers))


def header_text(name: str, headers: ColumnOrName = "headers") -> Column:
    """Return the value of the last header with key `name`; null if it is missing, null or invalid UTF-8."""
    matches = F.filter(headers, lambda header: header["key"] == name)
    return try_validate_utf8(try_element_at(matches, lit(-1))["value"].cast("string"))
