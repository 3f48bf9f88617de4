"""Column expression helpers. All use built-in Spark functions and run in the JVM."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def map_lookup(entries: Mapping, key: ColumnOrName, map_type: str) -> Column:
    """Look up `key` in a small dictionary cast to the Spark type `map_type`; null if the key is missing."""
    literal_map = map_from_arrays(lit(list(entries)), lit(list(entries.values())))
    return try_element_at(literal_map.cast(map_type), key)


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a sum over no rows."""
    return coalesce(number, lit(0))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above all other numbers."""
    return F.abs(number) < float("inf")
