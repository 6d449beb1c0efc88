"""Metrics by customer master data region. Customers with no region are grouped together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    accuracy,
    change_bps,
    gross_margin,
    growth_rate,
    ratio,
    sum_or_zero,
    totals,
)
from tallyhouse.functions.periods import monthly_window, trailing_window
from tallyhouse.operators.ledger import Ledger


def region_months(ledger: Ledger) -> DataFrame:
    """Return actual and forecast revenue for each month and region with a posting or plan line."""
    return (
        ledger.totals("period", "region", "has_customer")
        .filter("has_customer")
        .select("period", "region", "revenue", "forecast_revenue")
    )


def region_forecast_errors(ledger: Ledger) -> DataFrame:
    """Compute regional revenue and its weighted absolute forecast error.

    The absolute error is computed per ledger cell, so over- and under-forecasts do not cancel out.
    """
    cells_df = ledger.customer_totals(
        "period", "account", "department", "product_id", "region", posted_only=False
    )
    total_abs_error = sum_or_zero(F.abs(F.col("revenue") - F.col("forecast_revenue")))
    return cells_df.groupBy("period", "region").agg(
        sum_or_zero("revenue").alias("actual_revenue"),
        *totals("budget_revenue", "forecast_revenue"),
        ratio(total_abs_error, sum_or_zero(F.abs("forecast_revenue"))).alias(
            "error_pct"
        ),
    )


def regional_performance(errors_df: DataFrame) -> DataFrame:
    """Compare revenue to plan, with each region's monthly share and three-row rolling sum."""
    revenue = F.col("actual_revenue")
    return errors_df.select(
        "period",
        "region",
        revenue,
        "budget_revenue",
        "forecast_revenue",
        (revenue - F.col("forecast_revenue")).alias("forecast_variance"),
        "error_pct",
        ratio(revenue, F.sum(revenue).over(Window.partitionBy("period"))).alias(
            "revenue_share"
        ),
        F.sum(revenue)
        .over(trailing_window(monthly_window("region"), 3))
        .alias("rolling_3m_revenue"),
    )


def forecast_error_trend(errors_df: DataFrame) -> DataFrame:
    """Add the three-row rolling mean and three-row change of each region's forecast error."""
    region_window = monthly_window("region")
    error = F.col("error_pct")
    return errors_df.drop("budget_revenue").withColumns(
        {
            "rolling_3m_error_pct": F.avg(error).over(
                trailing_window(region_window, 3)
            ),
            "error_change_3m": error - F.lag(error, 3).over(region_window),
        }
    )


def regional_scorecard(
    customer_months_df: DataFrame, region_opportunities_df: DataFrame
) -> DataFrame:
    """Compare the regions that have both postings and opportunities in a month."""
    revenue = sum_or_zero("revenue")
    actuals_df = customer_months_df.groupBy("period", "region").agg(
        F.count("*").alias("customer_count"),
        *totals("revenue", "cogs"),
        # When the total is negative, the minimum amount has the largest share.
        F.greatest(
            ratio(F.max("revenue"), revenue), ratio(F.min("revenue"), revenue)
        ).alias("top_1_share"),
    )
    metrics_df = actuals_df.join(
        region_opportunities_df.drop("revenue"), ["period", "region"]
    ).withColumns(
        {
            **gross_margin(),
            "forecast_accuracy_pct": F.zeroifnull(
                accuracy("revenue", "forecast_revenue")
            ),
        }
    )

    def lag_one_year(col_name: str) -> Column:
        return F.lag(col_name, 12).over(monthly_window("region"))

    def rank_by(col_name: str) -> Column:
        rank_window = Window.partitionBy("period").orderBy(F.desc(col_name))
        return F.dense_rank().over(rank_window).cast("bigint")

    return metrics_df.select(
        "period",
        "region",
        "customer_count",
        "revenue",
        "gross_profit",
        "gross_margin_pct",
        "top_1_share",
        "forecast_revenue",
        "forecast_accuracy_pct",
        "gross_amount",
        "weighted_amount",
        ratio("weighted_amount", "forecast_revenue").alias("coverage"),
        growth_rate("revenue", lag_one_year("revenue")).alias("revenue_yoy_pct"),
        change_bps("gross_margin_pct", lag_one_year("gross_margin_pct")).alias(
            "gross_margin_yoy_bps"
        ),
        rank_by("revenue").alias("revenue_rank"),
        rank_by("forecast_accuracy_pct").alias("accuracy_rank"),
    )
