"""Type conversions between the record, log and table representations of a field."""

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_micros, unix_millis
from pyspark.sql.types import DataType

from emberlog.functions.money import float_to_decimal
from emberlog.functions.time import ntz_to_micros, millis_to_timestamp


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert `value` to `target_type`, returning null if it cannot be converted.

    Unlike a plain cast, numeric timestamps are epoch milliseconds, timestamps without a time zone
    are treated as UTC, and floats are rounded from their exact binary value.
    """
    match source_type, target_type:
        case "timestamp", "bigint":
            return unix_millis(value)
        case "bigint", "timestamp":
            return millis_to_timestamp(value)
        case "timestamp_ntz", "timestamp":
            return timestamp_micros(ntz_to_micros(value))
        case "float", _ if target_type.startswith("decimal"):
            return float_to_decimal(value, DataType.fromDDL(target_type))
    return value.try_cast(target_type)
