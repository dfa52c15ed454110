"""Monetary aggregations that are independent of task completion order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

# A scale of 8 covers the smallest unit of every supported currency.
EXACT_DECIMAL_TYPE = "decimal(38,8)"

# Leave 14 digits of headroom so that sums over any realistic row count cannot overflow.
_ADDEND_DECIMAL_TYPE = "decimal(24,8)"


def exact(amount: Column) -> Column:
    """Cast the amount to a decimal rounded to eight places, for ledgers and rankings."""
    return amount.cast(EXACT_DECIMAL_TYPE)


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into a decimal part and a floating-point remainder to sum separately.

    The remainder is 0 for typical amounts, so their sums are exact. It prevents amounts outside
    the decimal's scale or range from being lost to rounding or failing the job.
    """
    decimal = amount.try_cast(_ADDEND_DECIMAL_TYPE)
    return decimal.cast(EXACT_DECIMAL_TYPE), amount - coalesce(
        decimal.cast("double"), lit(0.0)
    )


def combine_amount(decimal: Column, remainder: Column) -> Column:
    """Recombine the parts returned by `split_amount`, or their sums, into a double."""
    return coalesce(decimal.cast("double"), lit(0.0)) + remainder


def total(amount: Column) -> Column:
    """Aggregate function: return the sum of non-null amounts, or null if there are none."""
    decimal, remainder = split_amount(amount)
    return combine_amount(F.sum(decimal), F.sum(remainder))


def mean(amount: Column) -> Column:
    """Aggregate function: return the mean of non-null amounts, or null if there are none."""
    return try_divide(total(amount), count(amount))
