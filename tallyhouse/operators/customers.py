"""Customer profitability, ranking and concentration.

The customer count is unbounded, so no operation shuffles all customers for a period or year
into one partition. Customer-level windows are partitioned by customer and contain few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    BASIS_POINTS,
    MONEY,
    change_bps,
    gross_margin,
    growth_rate,
    ratio,
    sum_or_zero,
    totals,
)
from tallyhouse.functions.periods import (
    monthly_window,
    trailing_window,
    year_of,
    yearly_window,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ledger import Ledger
from tallyhouse.operators.ranking import top_n_per_group, with_group_ranks
from tallyhouse.settings import Thresholds

PROFILE_COLUMNS = ("customer_name", "segment", "region")
ACTIVITY_COLUMNS = ("support_tickets", "implementation_hours", "active_users")

TOP_CUSTOMERS = 10
LARGE_CUSTOMER_FRACTION = 0.25


def customer_activity(kpis_df: DataFrame) -> DataFrame:
    """Sum support and usage per customer-month from deduplicated KPIs; all-null sums stay null."""
    return (
        kpis_df.filter(F.col("record_type") == "Customer")
        .groupBy("period", "customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ACTIVITY_COLUMNS),
            F.sum("usage_metric").cast(MONEY).alias("usage_metric"),
        )
    )


def customer_profitability(ledger: Ledger, grain: str) -> DataFrame:
    """Return revenue, cost and margin per known customer and ``period`` or ``year`` with postings."""
    columns = (grain, "customer_id", *PROFILE_COLUMNS, "revenue", "cogs")
    return (
        ledger.customer_totals(grain, *PROFILE_COLUMNS)
        .select(*columns)
        .withColumns(gross_margin())
    )


def customer_profitability_monthly(
    monthly_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Left join monthly profitability with each customer's support and usage metrics."""
    joined_df = monthly_df.join(activity_df, ["period", "customer_id"], "left")
    return joined_df.select(
        "period", year_of("period").alias("year"), *joined_df.columns[1:]
    )


def customer_margin_trend(monthly_df: DataFrame) -> DataFrame:
    """Return each customer's monthly margin, its 3-row moving average and its change over 12 rows."""
    window = monthly_window("customer_id")
    margin = F.col("gross_margin_pct")
    return monthly_df.select(
        "period",
        "customer_id",
        "customer_name",
        "revenue",
        "gross_profit",
        margin,
        F.avg(margin).over(trailing_window(window, 3)).alias("gross_margin_3m_average"),
        (margin - F.lag(margin, 12).over(window)).alias("gross_margin_yoy_change"),
    )


def customer_revenue_growth(yearly_df: DataFrame) -> DataFrame:
    """Compare each customer's yearly revenue with its previous active year."""
    prior_revenue = _previous_year("revenue")
    return yearly_df.select(
        "year",
        "customer_id",
        *PROFILE_COLUMNS,
        "revenue",
        prior_revenue.alias("prior_year_revenue"),
        (F.col("revenue") - prior_revenue).alias("revenue_growth"),
        growth_rate("revenue", prior_revenue).alias("revenue_growth_pct"),
    )


def customer_profit_ranking(monthly_df: DataFrame) -> DataFrame:
    """Rank all customers by yearly gross profit and include their service metrics."""
    yearly_df = _aggregate_yearly_with_activity(monthly_df).drop("active_users")
    ranked_df = with_group_ranks(yearly_df, ["year"], "gross_profit", "customer_id")
    return ranked_df.select(
        *yearly_df.columns, F.col("dense_rank").alias("gross_profit_rank")
    )


def operational_drivers(monthly_df: DataFrame) -> DataFrame:
    """Compute tickets and implementation hours per million of revenue, by customer and year."""
    revenue_millions = F.col("revenue").cast("double") / 1_000_000
    return _aggregate_yearly_with_activity(monthly_df).select(
        "year",
        "customer_id",
        *PROFILE_COLUMNS,
        "revenue",
        "gross_profit",
        "gross_margin_pct",
        "active_users",
        "support_tickets",
        "implementation_hours",
        ratio("support_tickets", revenue_millions).alias("tickets_per_million"),
        ratio("implementation_hours", revenue_millions).alias("hours_per_million"),
    )


def customer_pareto(yearly_df: DataFrame) -> DataFrame:
    """Return the yearly Pareto curve: each customer's revenue rank, share and cumulative share."""
    revenue_df = yearly_df.select("year", "customer_id", "customer_name", "revenue")
    return with_group_ranks(revenue_df, ["year"], "revenue", "customer_id").select(
        *revenue_df.columns,
        F.col("dense_rank").alias("revenue_rank"),
        ratio("revenue", "group_total").alias("revenue_share"),
        ratio("running_total", "group_total").alias("cumulative_revenue_share"),
    )


def profitability_movers(yearly_df: DataFrame, focus_year: int) -> DataFrame:
    """Rank customers active in both ``focus_year`` and the prior year by change in gross profit."""

    def value_for_year(year: int, name: str) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(name)))

    pivoted_df = (
        yearly_df.filter(F.col("year").between(focus_year - 1, focus_year))
        .groupBy("customer_id", "customer_name")
        .agg(
            value_for_year(focus_year - 1, "gross_profit").alias("prior_gross_profit"),
            value_for_year(focus_year, "gross_profit").alias("current_gross_profit"),
            value_for_year(focus_year - 1, "gross_margin_pct").alias(
                "prior_margin_pct"
            ),
            value_for_year(focus_year, "gross_margin_pct").alias("current_margin_pct"),
        )
    )
    changes_df = pivoted_df.selectExpr(
        "customer_id",
        "customer_name",
        "prior_gross_profit",
        "current_gross_profit",
        "current_gross_profit - prior_gross_profit AS gross_profit_change",
        "prior_margin_pct",
        "current_margin_pct",
        "current_margin_pct - prior_margin_pct AS margin_change",
    ).filter(F.col("gross_profit_change").isNotNull())
    return with_group_ranks(
        changes_df, [], "gross_profit_change", "customer_id"
    ).select(
        *changes_df.columns,
        F.col("dense_rank").alias("improvement_rank"),
        (F.col("group_ranks") - F.col("dense_rank") + 1).alias("deterioration_rank"),
    )


def customer_movements(yearly_df: DataFrame) -> DataFrame:
    """Add changes since the previous active year and the revenue rank to each customer-year."""
    changes_df = yearly_df.withColumns(
        {
            "revenue_growth_pct": growth_rate("revenue", _previous_year("revenue")),
            "gross_profit_growth_pct": growth_rate(
                "gross_profit", _previous_year("gross_profit")
            ),
            "margin_change_bps": change_bps(
                "gross_margin_pct", _previous_year("gross_margin_pct")
            ),
        }
    )
    return with_group_ranks(changes_df, ["year"], "revenue", "customer_id").select(
        *changes_df.columns,
        F.col("dense_rank").alias("revenue_rank"),
        F.col("group_total").alias("year_revenue"),
    )


def customer_portfolio(movements_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Assign each customer-year to the first of five profitability segments that it matches."""
    ranked_df = with_group_ranks(movements_df, ["year"], "gross_profit", "customer_id")
    margin = F.col("gross_margin_pct")
    margin_change = F.col("margin_change_bps")
    company_margin = ratio("group_total", "year_revenue")
    is_large = F.col("revenue_rank") <= F.greatest(
        F.lit(TOP_CUSTOMERS), F.ceil(F.col("group_rows") * LARGE_CUSTOMER_FRACTION)
    )
    is_improving = margin_change > thresholds.customer_trend_bps
    is_eroding = margin_change <= -thresholds.customer_margin_drop_bps
    is_low_growth = F.col("revenue_growth_pct") < thresholds.customer_low_growth_pct
    trend = (
        F.when(is_improving, "Improving")
        .when(margin_change < -thresholds.customer_trend_bps, "Deteriorating")
        .otherwise("Stable")
    )
    segment = (
        F.when(is_large & (margin >= company_margin), "High Revenue / High Margin")
        .when(is_large & is_eroding, "High Revenue / Deteriorating Margin")
        .when(
            is_improving & (F.col("gross_profit_growth_pct") > 0),
            "Improving Profitability",
        )
        .when(is_low_growth & (margin < company_margin), "Low Growth / Low Margin")
        .otherwise("Core / Monitor")
    )
    return ranked_df.select(
        "year",
        "customer_id",
        *PROFILE_COLUMNS,
        "revenue",
        "gross_profit",
        margin,
        "revenue_growth_pct",
        "gross_profit_growth_pct",
        margin_change,
        ratio("revenue", "year_revenue").alias("revenue_share"),
        "revenue_rank",
        F.col("dense_rank").alias("gross_profit_rank"),
        company_margin.alias("company_margin_pct"),
        trend.alias("profitability_trend"),
        segment.alias("profitability_segment"),
    )


def threshold_sensitivity(
    movements_df: DataFrame,
    drops_bps: Sequence[int] = (250, 500, 1_000),
    rank_limits: Sequence[int] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """Evaluate the margin-erosion rule for each pair of candidate thresholds.

    Customers are pre-aggregated by the strictest thresholds they meet, so the candidate grid is
    exploded over a few rows per year rather than over every customer.
    """
    rank = F.col("revenue_rank")
    change = F.col("margin_change_bps")
    null = F.lit(None)
    max_drop = F.greatest(null, *(F.when(change < -drop, drop) for drop in drops_bps))
    min_rank_limit = F.least(
        null, *(F.when(rank <= limit, limit) for limit in rank_limits)
    )
    buckets_df = movements_df.groupBy(
        "year", max_drop.alias("widest_drop"), min_rank_limit.alias("least_limit")
    ).agg(F.count("*").alias("customers"), *totals("revenue"))

    candidates = [
        F.struct(F.lit(drop).alias("drop_bps"), F.lit(limit).alias("rank_limit"))
        for drop, limit in product(drops_bps, rank_limits)
    ]
    is_flagged = F.expr("drop_bps <= widest_drop AND rank_limit >= least_limit")
    flagged_revenue = sum_or_zero(F.when(is_flagged, F.col("revenue")))
    return (
        buckets_df.select("*", F.inline(F.array(*candidates)))
        .groupBy("year", "drop_bps", "rank_limit")
        .agg(
            sum_or_zero(F.when(is_flagged, F.col("customers")), "bigint").alias(
                "flagged_customers"
            ),
            flagged_revenue.alias("flagged_revenue"),
            ratio(flagged_revenue, sum_or_zero("revenue")).alias("flagged_share"),
        )
    )


def customer_concentration(monthly_df: DataFrame) -> DataFrame:
    """Compute monthly revenue shares of the top 1, 5 and 10 customers, and the Herfindahl index."""
    rank_limits = (1, 5, TOP_CUSTOMERS)
    revenue_df = monthly_df.select("period", "revenue")
    # Sum the squares as decimals unless they would overflow, so the index is deterministic.
    double_sum = F.sum(F.pow("revenue", 2))
    decimal_sum = F.try_sum(F.try_multiply("revenue", "revenue"))
    totals_df = revenue_df.groupBy("period").agg(
        F.count("*").alias("customer_count"),
        sum_or_zero("revenue").cast("double").alias("revenue"),
        F.when(double_sum < 1e33, decimal_sum).otherwise(double_sum).alias("squares"),
    )
    top_customers_df = top_n_per_group(
        revenue_df, ["period"], [F.desc("revenue")], max(rank_limits)
    )
    top_totals_df = top_customers_df.groupBy("period").agg(
        *(
            sum_or_zero(F.when(F.col("position") <= n, F.col("revenue"))).alias(
                f"top_{n}"
            )
            for n in rank_limits
        )
    )
    shares_df = totals_df.join(top_totals_df, "period").select(
        "period",
        *(ratio(f"top_{n}", "revenue").alias(f"top_{n}_share") for n in rank_limits),
        (ratio("squares", F.pow("revenue", 2)) * BASIS_POINTS).alias("hhi"),
        "customer_count",
    )
    window = monthly_window()
    return shares_df.withColumns(
        {
            "top_10_yoy_change": F.col("top_10_share")
            - F.lag("top_10_share", 12).over(window),
            "hhi_yoy_change": F.col("hhi") - F.lag("hhi", 12).over(window),
        }
    )


def variance_drivers(ledger: Ledger, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the customers with the largest revenue shortfall to forecast per month and region."""
    group_cols = ["period", "region"]
    shortfalls_df = (
        ledger.within(category="Revenue")
        .customer_totals(*group_cols, posted_only=False)
        .filter("forecast_revenue > revenue")
        .withColumn("shortfall", F.col("forecast_revenue") - F.col("revenue"))
    )
    top_df = top_n_per_group(
        shortfalls_df, group_cols, [F.desc("shortfall"), "customer_id"], top_n
    )
    totals_df = shortfalls_df.groupBy(*group_cols).agg(
        sum_or_zero("shortfall").alias("all_shortfalls")
    )
    return join_null_safe(top_df, totals_df, group_cols).select(
        *group_cols,
        F.col("position").alias("driver_rank"),
        "customer_id",
        F.col("revenue").alias("actual_revenue"),
        "forecast_revenue",
        "shortfall",
        ratio("shortfall", "all_shortfalls").alias("shortfall_share"),
    )


def _previous_year(name: str) -> Column:
    return F.lag(name).over(yearly_window("customer_id"))


def _aggregate_yearly_with_activity(monthly_df: DataFrame) -> DataFrame:
    """Aggregate by customer and year, counting activity only in months with customer postings."""
    return (
        monthly_df.groupBy("year", "customer_id", *PROFILE_COLUMNS)
        .agg(
            *totals("revenue", "cogs"),
            *(F.sum(name).alias(name) for name in ACTIVITY_COLUMNS),
        )
        .withColumns(gross_margin())
        .select(
            "year",
            "customer_id",
            *PROFILE_COLUMNS,
            "revenue",
            "cogs",
            *gross_margin(),
            *ACTIVITY_COLUMNS,
        )
    )
