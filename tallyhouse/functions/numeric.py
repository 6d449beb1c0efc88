"""Money and ratio arithmetic.

Monetary amounts are decimals, so sums are exact regardless of row order. Only ratios are
doubles, and division by zero returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
WEIGHTED_MONEY = "decimal(38,6)"
BASIS_POINTS = 10_000
MONEY_TOLERANCE = Decimal("0.01")


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def decimal_literal(number: float) -> Column:
    """Convert a config value to a decimal literal, so money comparisons at a threshold are exact."""
    return F.lit(Decimal(str(number)))


def sum_or_zero(amount: Column | str, data_type: str = MONEY) -> Column:
    """Sum the amounts, treating nulls as zero."""
    return F.zeroifnull(F.sum(amount)).cast(data_type)


def totals(*names: str) -> list[Column]:
    """Return the :func:`sum_or_zero` of each money column, aliased to its original name."""
    return [_money_column(f"sum({name})", name) for name in names]


def fast_money_sums(*names: str) -> list[Column]:
    """Compute :func:`totals` about four times faster on ledger-sized input, with no precision loss.

    Spark sums high-precision decimals as objects, but longs and low-precision decimals as
    primitives. Dollars and cents are therefore summed separately, which supports up to
    9 * 10^18 dollars per group. The dollars are cast to scale 2 first, because decimals of
    different scales are also added as objects.
    """
    cents_sql = "cast({0} - cast(bigint({0}) AS decimal(21,2)) AS decimal(8,2))"
    sum_sql = "cast(sum(bigint({0})) AS decimal(21,2)) + sum(" + cents_sql + ")"
    return [_money_column(sum_sql.format(name), name) for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; decimal division would limit the result to six decimal places."""
    return F.try_divide(column(numerator).cast("double"), denominator)


def growth_rate(current: Column | str, prior: Column | str) -> Column:
    return ratio(current, prior) - 1


def change_bps(current: Column | str, prior: Column | str) -> Column:
    """Return the change in a ratio, in basis points."""
    return (column(current) - column(prior)) * BASIS_POINTS


def variance_pct(actual: Column | str, plan: Column | str) -> Column:
    """Return ``(actual - plan) / abs(plan)``. Negative is unfavourable, including for costs."""
    return ratio(column(actual) - column(plan), F.abs(plan))


def accuracy(actual: Column | str, forecast: Column | str) -> Column:
    """Return one minus the absolute relative error, floored at 0; null without a forecast."""
    error = F.abs(variance_pct(actual, forecast))
    return F.when(error > 1, 0.0).otherwise(1 - error)


def gross_margin() -> dict[str, Column]:
    """Derive ``gross_profit`` and ``gross_margin_pct`` from ``revenue`` and ``cogs``."""
    profit = F.col("revenue") + F.col("cogs")
    return {"gross_profit": profit, "gross_margin_pct": ratio(profit, "revenue")}


def plan_variances() -> dict[str, Column]:
    """Return variances of ``actual_amount`` against ``budget_amount`` and ``forecast_amount``."""
    actual, budget, forecast = map(
        F.col, ("actual_amount", "budget_amount", "forecast_amount")
    )
    return {
        "budget_variance": actual - budget,
        "forecast_variance": actual - forecast,
        "budget_variance_pct": variance_pct(actual, budget),
        "forecast_variance_pct": variance_pct(actual, forecast),
    }


def totals_reconcile(*amounts: Column | str) -> Column:
    """Check whether all amounts are within one cent of each other."""
    return F.greatest(*amounts) - F.least(*amounts) <= MONEY_TOLERANCE


def _money_column(expression: str, name: str) -> Column:
    return F.expr(f"cast(coalesce({expression}, 0) AS {MONEY}) AS {name}")
