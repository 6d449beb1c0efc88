"""Company profit and loss: by month, against plan, by product, and under what-if scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    BASIS_POINTS,
    change_bps,
    decimal_literal,
    gross_margin,
    growth_rate,
    ratio,
    sum_or_zero,
    totals,
    variance_pct,
)
from tallyhouse.functions.periods import (
    monthly_window,
    trailing_window,
    year_of,
    yearly_window,
)
from tallyhouse.operators.ledger import GRAIN_KEYS, Ledger
from tallyhouse.settings import Scenario, Thresholds


def monthly_pnl(company_months: DataFrame) -> DataFrame:
    """Build the monthly income statement. Contribution includes postings of every category."""
    return company_months.withColumns(gross_margin()).select(
        "period",
        year_of("period").alias("year"),
        "revenue",
        "cogs",
        "gross_profit",
        "gross_margin_pct",
        "operating_expense",
        F.col("actual_amount").alias("operating_contribution"),
    )


def pnl_trend(pnl: DataFrame, first_period: str) -> DataFrame:
    """Add rolling average revenue and year-over-year changes based on a twelve-row lag.

    Months before ``first_period`` are used as window lookback and excluded from the output.
    """
    window = monthly_window()
    revenue = F.col("revenue")
    margin = F.col("gross_margin_pct")
    prior_revenue = F.lag(revenue, 12).over(window)
    prior_margin = F.lag(margin, 12).over(window)
    trend_cols = {
        "revenue_3m_average": F.avg(revenue.cast("double")).over(
            trailing_window(window, 3)
        ),
        "prior_year_revenue": prior_revenue,
        "prior_year_gross_margin_pct": prior_margin,
        "revenue_yoy_change": revenue - prior_revenue,
        "revenue_yoy_pct": growth_rate(revenue, prior_revenue),
        "gross_margin_yoy_change": margin - prior_margin,
    }
    return (
        pnl.drop("year").withColumns(trend_cols).filter(F.col("period") >= first_period)
    )


def statement_lines(ledger: Ledger) -> DataFrame:
    """Aggregate by month and statement line, with each plan's size as a sum of absolute amounts.

    Plan lines are netted only within the ledger grain, so opposite signs across grain keys
    cannot shrink the denominator of the variance percentage.
    """
    return (
        ledger.totals(*GRAIN_KEYS, "statement_line")
        .groupBy("period", "statement_line")
        .agg(
            *totals("actual_amount", "budget_amount", "forecast_amount"),
            sum_or_zero(F.abs("budget_amount")).alias("budget_size"),
            sum_or_zero(F.abs("forecast_amount")).alias("forecast_size"),
        )
    )


def actual_vs_plan(line_totals: DataFrame, plan: str) -> DataFrame:
    """Compute the variance of :func:`statement_lines` against ``plan`` (``budget`` or ``forecast``)."""
    variance = F.col("actual_amount") - F.col(f"{plan}_amount")
    return line_totals.select(
        "period",
        "statement_line",
        "actual_amount",
        f"{plan}_amount",
        variance.alias("variance_amount"),
        ratio(variance, f"{plan}_size").alias("variance_pct"),
    )


def revenue_variance_flags(
    company_months: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compare monthly revenue with budget and forecast, and flag material variances.

    The threshold applies in both directions. Any revenue in a month with no plan is material.
    """
    unpivot_expr = "stack(2, 'Budget', budget_revenue, 'Forecast', forecast_revenue)"
    actual = F.col("revenue")
    planned = F.col("planned_revenue")
    excess = F.abs(actual - planned) - F.abs(planned) * decimal_literal(
        thresholds.revenue_variance_pct
    )
    return company_months.selectExpr(
        "*", f"{unpivot_expr} AS (scenario_version, planned_revenue)"
    ).select(
        "period",
        "scenario_version",
        actual.alias("actual_revenue"),
        planned,
        (actual - planned).alias("variance_amount"),
        variance_pct(actual, planned).alias("variance_pct"),
        ((actual != planned) & (excess >= 0)).alias("material"),
    )


def product_revenue_mix(ledger: Ledger) -> DataFrame:
    """Compute each catalog product's yearly revenue, share and change since its previous year with sales."""
    product_cols = ("product_name", "revenue_stream")
    sales = ledger.totals(
        "year", *product_cols, "has_product", "account_category", posted_only=True
    )
    revenue = F.col("revenue")
    return sales.filter("has_product AND account_category = 'Revenue'").select(
        "year",
        *product_cols,
        revenue,
        ratio(revenue, F.sum(revenue).over(Window.partitionBy("year"))).alias(
            "revenue_mix_pct"
        ),
        (revenue - F.lag(revenue).over(yearly_window(*product_cols))).alias(
            "revenue_yoy_change"
        ),
    )


def margin_bridge(ledger: Ledger) -> DataFrame:
    """Split the yearly gross margin change into mix and rate effects by product, region and segment.

    The mix effect is a member's change in revenue share times its prior margin, and the rate
    effect is its change in margin times its current share. With unchanged members, a dimension's
    effects add up to its total margin change.
    """
    attributes = ("product_name", "region", "segment", "has_product", "has_customer")
    member_totals = (
        ledger.totals("year", *attributes, posted_only=True)
        .selectExpr(
            "year",
            "revenue",
            "cogs",
            """stack(3,
                'Product', product_name, has_product,
                'Region', region, has_customer,
                'Customer Segment', segment, has_customer
            ) AS (dimension_type, member_name, is_member)""",
        )
        .filter("is_member")
        .groupBy("year", "dimension_type", "member_name")
        .agg(*totals("revenue", "cogs"))
    )
    dimension_revenue = F.sum("revenue").over(
        Window.partitionBy("year", "dimension_type")
    )
    member_shares = member_totals.withColumns(
        {**gross_margin(), "revenue_mix_pct": ratio("revenue", dimension_revenue)}
    )

    window = yearly_window("dimension_type", "member_name")
    mix = F.col("revenue_mix_pct")
    prior_margin = F.lag("gross_margin_pct").over(window)
    mix_change = mix - F.lag(mix).over(window)
    margin_change = change_bps("gross_margin_pct", prior_margin)
    return member_shares.drop("cogs").withColumns(
        {
            "margin_change_bps": margin_change,
            "mix_change": mix_change,
            "mix_effect_bps": mix_change * prior_margin * BASIS_POINTS,
            "rate_effect_bps": mix * margin_change,
        }
    )


def scenario_analysis(pnl: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Apply each scenario to the latest year's actuals, whether or not that year is complete."""
    baseline = (
        pnl.groupBy("year")
        .agg(*totals("revenue", "gross_profit", "operating_expense"))
        .orderBy(F.desc("year"))
        .limit(1)
    )
    assumptions = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(scenario).items())
        )
        for scenario in scenarios
    ]
    baseline_margin = ratio("gross_profit", "revenue")
    revenue = F.col("revenue").cast("double") * (1 + F.col("revenue_growth"))
    margin = baseline_margin + F.col("margin_change")
    expense = F.col("operating_expense").cast("double") * (1 + F.col("expense_growth"))
    return baseline.select("*", F.inline(F.array(*assumptions))).select(
        "scenario_name",
        "display_order",
        F.col("year").alias("baseline_year"),
        F.col("revenue").alias("baseline_revenue"),
        baseline_margin.alias("baseline_margin_pct"),
        F.col("operating_expense").alias("baseline_operating_expense"),
        revenue.alias("revenue"),
        margin.alias("gross_margin_pct"),
        expense.alias("operating_expense"),
        (revenue * margin).alias("gross_profit"),
        (revenue * margin + expense).alias("operating_contribution"),
    )
