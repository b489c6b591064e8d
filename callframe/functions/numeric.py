"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL (never an error, never NaN)."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))
