"""Decimal expressions for exact monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_VALID_AMOUNT = 1e12


def total(amount: Column | str) -> Column:
    """Sum the amounts as a decimal, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def to_decimal_amount(column: str) -> Column:
    """Cast a float column to two decimal places, rounding half up. NaN, infinite and out-of-range values become null."""
    return F.when(F.abs(column) < _MAX_VALID_AMOUNT, F.col(column)).cast(
        "decimal(15,2)"
    )
