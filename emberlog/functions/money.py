"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, when
from pyspark.sql.types import DecimalType

from emberlog.functions import ColumnOrName, as_column, zero_if_null

PRICE = DecimalType(10, 2)
REVENUE = DecimalType(38, 2)


def float_to_decimal(number: ColumnOrName, target_type: DecimalType = PRICE) -> Column:
    """Convert a float to the decimal `target_type`, rounding half away from zero.

    Returns null for non-finite values or on overflow. Rounding uses the exact binary value, not its
    shortest string representation: the float nearest 1.005 is slightly below it and rounds to 1.00.
    A double has enough extra precision to scale a float without error.
    """
    scaled = as_column(number).cast("double") * 10**target_type.scale
    rounded = scaled + signum(scaled) / 2
    minor_units = when(
        F.abs(rounded) < 10.0**target_type.precision, rounded
    ).try_cast("bigint")
    return (minor_units * lit(Decimal(1).scaleb(-target_type.scale))).cast(target_type)


def sale_amount() -> Column:
    """Return the sale amount: quantity times unit price."""
    return col("quantity") * col("price")


def total_revenue(amount: ColumnOrName | None = None) -> Column:
    """Return the exact sum of `amount` (default: `sale_amount`), or 0 if there are no values."""
    return zero_if_null(F.sum(sale_amount() if amount is None else amount)).cast(
        REVENUE
    )
