"""Monthly customer histories, each bounded by the calendar length regardless of customer size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.periods import month_index
from tallyhouse.operators.ledger import Ledger
from tallyhouse.settings import Calendar, month_number


def monthly_revenue(
    ledger: Ledger, *attributes: str, posted_only: bool = True
) -> DataFrame:
    """Return ledger totals for revenue accounts, per listed customer and month."""
    group_cols = ("period", "account_category", *attributes)
    totals = ledger.customer_totals(*group_cols, posted_only=posted_only)
    return totals.filter(F.col("account_category") == "Revenue")


def collect_monthly_map(*measures: Column | str) -> Column:
    """Aggregate a customer's monthly rows into a map from month index to ``measures``."""
    return F.map_from_entries(
        F.collect_list(F.struct(month_index("period"), F.struct(*measures)))
    )


def expand_to_calendar_months(
    histories: DataFrame, map_cols: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Expand :func:`collect_monthly_map` columns to one row per customer and ``month`` index."""
    month_range = F.sequence(
        F.lit(month_number(calendar.first)), F.lit(month_number(calendar.last))
    )
    months = histories.withColumn("month", F.explode(month_range))
    months = months.withColumns(
        {name: F.try_element_at(name, "month") for name in map_cols}
    )
    return months.select("*", *(f"{name}.*" for name in map_cols)).drop(*map_cols)


def month_window(start: int, end: int = 0) -> WindowSpec:
    """Return a window over :func:`expand_to_calendar_months` rows, relative to the current month."""
    return Window.partitionBy("customer_id").orderBy("month").rowsBetween(start, end)
