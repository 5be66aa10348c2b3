"""Ratio and rounding helpers with explicit zero-denominator policies.

Three policies are in use: row metrics give 0 on a zero denominator, views
give null, and dashboard measures give 0 (null only for the month-over-month
change).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0 or null."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def positive_ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den when den > 0, else 0.0 (the row-metric policy)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, as a double.

    The value goes through an exact decimal first, so that a double such as
    1.005 rounds the way its shortest printed form suggests. A value too large
    for that has no such decimals and stays as it is.
    """
    return F.coalesce(F.round(c.try_cast("decimal(38,10)"), digits).cast("double"), c.cast("double"))
