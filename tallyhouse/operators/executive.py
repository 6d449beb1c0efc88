"""Company-wide scorecards built from several subject-area marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    accuracy,
    change_bps,
    gross_margin,
    growth_rate,
    plan_variances,
    ratio,
    variance_pct,
)
from tallyhouse.functions.periods import monthly_window, trailing_window
from tallyhouse.operators import opportunities
from tallyhouse.operators.expenses import expense_line_name
from tallyhouse.session import union_all

COMPANY_NAME = "Company Total"

# Mart DataFrames keyed by mart name.
Marts = Mapping[str, DataFrame]


def executive_kpis(
    company_monthly: DataFrame,
    concentration: DataFrame,
    region_opportunities: DataFrame,
) -> DataFrame:
    """Compute KPIs for each month with both customer postings and opportunities due to close.

    Plan variances use operating contribution; accuracy and coverage use forecast revenue.
    """
    monthly_pipeline = region_opportunities.groupBy("period").agg(
        *opportunities.amount_aggregates()
    )
    monthly_metrics = (
        company_monthly.join(concentration, "period")
        .join(monthly_pipeline, "period")
        .withColumns(gross_margin() | plan_variances())
    )

    def prior_year(name: str) -> Column:
        return F.lag(name, 12).over(monthly_window())

    return monthly_metrics.select(
        "period",
        "revenue",
        growth_rate("revenue", prior_year("revenue")).alias("revenue_yoy_pct"),
        "cogs",
        "gross_profit",
        "gross_margin_pct",
        change_bps("gross_margin_pct", prior_year("gross_margin_pct")).alias(
            "gross_margin_yoy_bps"
        ),
        "operating_expense",
        F.col("actual_amount").alias("operating_contribution"),
        ratio("actual_amount", "revenue").alias("contribution_margin_pct"),
        "budget_variance",
        "budget_variance_pct",
        "forecast_variance",
        "forecast_variance_pct",
        "customer_count",
        "top_10_share",
        accuracy("revenue", "forecast_revenue").alias("forecast_accuracy_pct"),
        "gross_amount",
        "weighted_amount",
        ratio("weighted_amount", "forecast_revenue").alias("coverage"),
    )


def company_forecasts(company_monthly: DataFrame) -> DataFrame:
    return _select_entity_forecasts(
        company_monthly, "Company", F.lit(COMPANY_NAME), "revenue", "forecast_revenue"
    )


def region_forecasts(region_monthly: DataFrame) -> DataFrame:
    return _select_entity_forecasts(
        region_monthly, "Region", F.col("region"), "revenue", "forecast_revenue"
    )


def expense_forecasts(expenses: DataFrame) -> DataFrame:
    entity_name = expense_line_name()
    return _select_entity_forecasts(
        expenses,
        "Department / Account",
        entity_name,
        "actual_amount",
        "forecast_amount",
    )


def forecast_accuracy(*forecasts: DataFrame) -> DataFrame:
    """Compute error, bias and accuracy per month and entity, with 3- and 6-row rolling averages.

    A month without a forecast has a null error percentage and an accuracy of zero.
    """
    bias = variance_pct("actual_amount", "forecast_amount")
    metrics = union_all(forecasts).withColumns(
        {
            "forecast_error": F.col("actual_amount") - F.col("forecast_amount"),
            "bias_pct": bias,
            "error_pct": F.abs(bias),
            "accuracy_pct": F.zeroifnull(accuracy("actual_amount", "forecast_amount")),
        }
    )
    entity_window = monthly_window("entity_type", "entity_name")
    return metrics.withColumns(
        {
            f"{name}_{window_size}m": F.avg(source_col).over(
                trailing_window(entity_window, window_size)
            )
            for name, source_col in (
                ("mape", "error_pct"),
                ("accuracy", "accuracy_pct"),
            )
            for window_size in (3, 6)
        }
    )


def _select_entity_forecasts(
    df: DataFrame,
    entity_type: str,
    entity_name: Column,
    actual_col: str,
    forecast_col: str,
) -> DataFrame:
    return df.select(
        "period",
        F.lit(entity_type).alias("entity_type"),
        entity_name.alias("entity_name"),
        F.col(actual_col).alias("actual_amount"),
        F.col(forecast_col).alias("forecast_amount"),
    )
