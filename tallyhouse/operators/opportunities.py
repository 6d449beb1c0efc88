"""Sales pipeline metrics: opportunity amounts expected to close and their coverage of revenue.

An opportunity is attributed to its expected closing month and its own region, which may differ
from its customer's. Invalid amounts and probabilities are included as is; controls report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    WEIGHTED_MONEY,
    growth_rate,
    ratio,
    sum_or_zero,
    totals,
)
from tallyhouse.functions.periods import monthly_window, trailing_window
from tallyhouse.settings import Calendar


def prepare_weighted_opportunities(
    opportunities: DataFrame, created_period: Column, closing_period: Column
) -> DataFrame:
    """Project deduplicated, loaded opportunities with both periods and a probability-weighted amount."""
    return opportunities.select(
        closing_period.alias("period"),
        created_period.alias("created_period"),
        "customer_id",
        "product_id",
        "region",
        "stage",
        F.col("pipeline_amount").alias("gross_amount"),
        (F.col("pipeline_amount") * F.col("probability")).alias("weighted_amount"),
    )


def amount_aggregates() -> list[Column]:
    """Return the sum expressions for ``gross_amount`` and ``weighted_amount``."""
    return [
        *totals("gross_amount"),
        sum_or_zero("weighted_amount", WEIGHTED_MONEY).alias("weighted_amount"),
    ]


def region_opportunities(
    opportunities: DataFrame, region_months: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate amounts by closing month, region and ``group_cols``, then join regional revenue.

    The inner join drops a region whose customers have neither postings nor plans that month.
    """
    opportunity_totals = opportunities.groupBy("period", "region", *group_cols).agg(
        *amount_aggregates()
    )
    revenue = region_months.select("period", "region", "revenue", "forecast_revenue")
    return opportunity_totals.join(revenue, ["period", "region"])


def opportunity_coverage(regional_totals: DataFrame) -> DataFrame:
    """Compute the ratio of weighted opportunity amount to actual revenue by month and region."""
    return regional_totals.select(
        "period",
        "region",
        "gross_amount",
        "weighted_amount",
        F.col("revenue").alias("actual_revenue"),
        ratio("weighted_amount", "revenue").alias("coverage"),
    )


def coverage_trend(coverage_by_region: DataFrame) -> DataFrame:
    """Compute monthly company coverage with its rolling average and change over three rows."""
    monthly_coverage = (
        coverage_by_region.groupBy("period")
        .agg(*amount_aggregates(), *totals("actual_revenue"))
        .withColumn("coverage", ratio("weighted_amount", "actual_revenue"))
    )
    window = monthly_window()
    coverage = F.col("coverage")
    return monthly_coverage.withColumns(
        {
            "rolling_3m_coverage": F.avg(coverage).over(trailing_window(window, 3)),
            "coverage_change_3m": coverage - F.lag(coverage, 3).over(window),
        }
    )


def opportunity_stages(opportunities: DataFrame, region_months: DataFrame) -> DataFrame:
    """Compute stage mix, growth and coverage of forecast revenue by closing month and region."""
    region_window = Window.partitionBy("period", "region")
    stage_window = monthly_window("region", "stage")
    gross = F.col("gross_amount")
    weighted = F.col("weighted_amount")
    regional_gross = F.sum(gross).over(region_window)
    regional_weighted = F.sum(weighted).over(region_window)
    return region_opportunities(opportunities, region_months, "stage").select(
        "period",
        "region",
        "stage",
        gross,
        weighted,
        regional_gross.alias("regional_gross"),
        regional_weighted.alias("regional_weighted"),
        ratio(gross, regional_gross).alias("stage_mix_pct"),
        F.col("forecast_revenue").alias("revenue_requirement"),
        ratio(regional_weighted, "forecast_revenue").alias("coverage"),
        growth_rate(gross, F.lag(gross).over(stage_window)).alias("gross_growth_pct"),
        growth_rate(weighted, F.lag(weighted).over(stage_window)).alias(
            "weighted_growth_pct"
        ),
    )


def opportunity_flow(opportunities: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarise created, closing and open opportunities by product and calendar month.

    Opportunities are pre-aggregated by created and closing month, so only that small result
    is exploded across the calendar.
    """
    interval_totals = opportunities.groupBy(
        "product_id", "created_period", F.col("period").alias("closing_period")
    ).agg(F.count("*").alias("opportunities"), *amount_aggregates())

    def build_aggregates(event: str) -> list[Column]:
        in_period = F.col(f"{event}_period") == F.col("period")
        return [
            sum_or_zero(F.when(in_period, F.col("opportunities")), "bigint").alias(
                f"{event}_count"
            ),
            sum_or_zero(F.when(in_period, F.col("gross_amount"))).alias(
                f"{event}_gross"
            ),
            sum_or_zero(
                F.when(in_period, F.col("weighted_amount")), WEIGHTED_MONEY
            ).alias(f"{event}_weighted"),
        ]

    is_open = F.expr("created_period <= period AND period < closing_period")
    open_weighted = sum_or_zero(
        F.when(is_open, F.col("weighted_amount")), WEIGHTED_MONEY
    )
    return (
        interval_totals.withColumn("period", F.explode(F.lit(calendar.periods)))
        .groupBy("period", "product_id")
        .agg(
            *build_aggregates("created"),
            *build_aggregates("closing"),
            open_weighted.alias("open_weighted"),
        )
    )
