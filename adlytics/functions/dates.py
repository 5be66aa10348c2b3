"""Report-day parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.sqltext import col, ident, literal

DAY_FIRST_FORMAT = "d-M-yyyy"

# Shape of a day-first date; the parser alone would also take five-digit years.
_DAY_FIRST_SHAPE = r"^\d{1,2}-\d{1,2}-\d{4}$"


def parse_day_first(name: str) -> Column:
    """Date of a ``D-M-YYYY`` cell (zero padding optional), else null.

    Impossible days (``31-02-2026``), ISO or slashed dates, trailing times and
    surrounding spaces all give null.
    """
    e = ident(name)
    return col(f"CASE WHEN {e} RLIKE {literal(_DAY_FIRST_SHAPE)} THEN try_to_date({e}, {literal(DAY_FIRST_FORMAT)}) END")


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def monday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Monday; days before the year's
    first Monday are week 0 (2026-01-01 is week 0, 2026-01-05 week 1)."""
    monday_based = F.weekday(d)  # 0 = Monday .. 6 = Sunday
    return F.floor((F.dayofyear(d) + 6 - monday_based) / 7).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(d, "MMMM")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar attributes of the date dimension, keyed by column name."""
    return {
        "day_of_week": day_of_week(d),
        "week": monday_week(d),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def shift_back_one_month(d: Column) -> Column:
    """Same day number one calendar month earlier, clipped to that month's
    length; a month's last day maps to the previous month's last day."""
    moved = F.add_months(d, -1)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)
