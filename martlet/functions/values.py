"""Column helpers for reported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cents(value: Column) -> Column:
    """Round half up to 2 decimal places and report as a double.

    Inputs are exact decimals wherever the library computes them, so the
    rounding happens on the exact value and only the result becomes a double.
    """
    return F.round(value, 2).cast("double")


def percent_change(current: Column, previous: Column) -> Column:
    """The change from ``previous`` to ``current`` in percent, to 2 places; null if ``previous`` is 0.

    Both are rounded to cents already.  Cents in a narrow type, times 100 first: the
    quotient keeps enough decimals to be rounded once.
    """
    money = T.DecimalType(18, 2)
    change = (current - previous).cast(money) * 100 / previous.cast(money)
    return F.when(previous != 0, F.round(change, 2)).cast("double")


def whole(value: Column) -> Column:
    """A count reported as a whole number."""
    return value.cast("bigint")
