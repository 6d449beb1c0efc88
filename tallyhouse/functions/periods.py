"""Helpers for accounting periods, stored as ``YYYY-MM`` strings that sort chronologically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import column
from tallyhouse.settings import Calendar


def year_of(period: Column | str) -> Column:
    return F.substring(period, 1, 4).try_cast("int")


def month_of(period: Column | str) -> Column:
    return F.substring(period, 6, 2).try_cast("int")


def date_key(period: Column | str) -> Column:
    """Convert the period to a ``YYYYMM`` integer."""
    return year_of(period) * 100 + month_of(period)


def month_index(period: Column | str) -> Column:
    """Return the number of months since January of year 0, so periods can be subtracted."""
    return year_of(period) * 12 + month_of(period) - 1


def month_start(period: Column | str) -> Column:
    return F.concat(period, F.lit("-01")).try_cast("date")


def period_of(date: Column | str) -> Column:
    return F.substring(column(date).cast("string"), 1, 7)


def add_periods(period: Column | str, months: Column | int) -> Column:
    return period_of(F.add_months(month_start(period), months))


def in_calendar(period: str, calendar: Calendar) -> Column:
    """Check whether the column exactly matches a calendar period. Returns false for null."""
    period_literals = ", ".join(f"'{name}'" for name in calendar.periods)
    return F.expr(f"{period} IS NOT NULL AND {period} IN ({period_literals})")


def in_years(period: str, years: Sequence[int]) -> Column:
    """Check whether a period is in the span of ``years``. Supports Parquet predicate pushdown."""
    return (
        F.col(period).between(f"{min(years)}-01", f"{max(years)}-12")
        if years
        else F.lit(True)
    )


def date_in_calendar(date_col: str, calendar: Calendar) -> Column:
    """Check whether the date falls within the calendar. Supports Parquet predicate pushdown."""
    start_date = f"DATE '{calendar.first}-01'"
    end_date = f"last_day(DATE '{calendar.last}-01')"
    return F.expr(
        f"{date_col} IS NOT NULL AND {date_col} BETWEEN {start_date} AND {end_date}"
    )


def period_partition(period: Column | str = "period") -> Column:
    """Return a path-safe monthly partition value; invalid periods map to ``other``."""
    is_valid = column(period).rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
    return F.when(is_valid, column(period)).otherwise("other")


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by period.

    Expects one row per key and period, so the calendar bounds the partition size.
    """
    return Window.partitionBy(*keys).orderBy("period")


def yearly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by year.

    Expects one row per key and year.
    """
    return Window.partitionBy(*keys).orderBy("year")


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Limit the frame to the last ``num_rows`` rows, including the current row; ignores gaps."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)
