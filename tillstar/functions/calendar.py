"""Calendar expressions for the date dimension and the cohort columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer, e.g. 2011-05-31 -> 20110531."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def week_of_year(d: Column) -> Column:
    """Monday-started week number, 0 before the year's first Monday (0-53)."""
    # weekday(): Monday 0 .. Sunday 6
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def fiscal_year(d: Column, start_month: int = 7) -> Column:
    """Fiscal year: the next calendar year from ``start_month`` on."""
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(d: Column, start_month: int = 7) -> Column:
    """Quarter 1-4 of the fiscal year that starts in ``start_month``."""
    return (F.floor(F.pmod(F.month(d) - start_month, F.lit(12)) / 3) + 1).cast("int")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` with a two-digit month."""
    return F.date_format(d, "yyyy-MM")


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, days ignored."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
