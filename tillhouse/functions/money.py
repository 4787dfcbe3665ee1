"""Exact arithmetic on monetary amounts. Decimals make every total independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import DOUBLE, MONEY, MONEY_TOTAL


def order_amount() -> Column:
    """Return ``price * quantity``, or null if either is null or the result overflows ``MONEY``."""
    return (F.col("price") * F.col("quantity")).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(_column(amount).cast(MONEY_TOTAL))


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with a zero of type ``MONEY_TOTAL``."""
    return F.coalesce(_column(amount), F.lit(0).cast(MONEY_TOTAL))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division rounds. Return null unless ``denominator`` is positive."""
    divisor = _column(denominator)
    return F.when(divisor > 0, _column(numerator).cast(DOUBLE) / divisor.cast(DOUBLE))


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
