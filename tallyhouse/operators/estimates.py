"""Approximate aggregations over the full ledger using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import decimal_literal, ratio, sum_or_zero
from tallyhouse.functions.periods import add_periods, in_calendar, year_of
from tallyhouse.settings import Calendar

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
# Maximum quantile rank error, as a fraction of the group's row count.
QUANTILE_RANK_ERROR = 0.0005
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_customer_sketches(postings_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Build a HyperLogLog sketch of paying customers per month and product, ignoring duplicates."""
    sales_df = postings_df.filter(
        in_calendar("period", calendar)
        & (F.col("account_category") == "Revenue")
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_LOG_SIZE)
    return sales_df.groupBy("period", "product_id").agg(sketch.alias("sketch"))


def estimate_active_customers(sketches_df: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers per month and over the trailing ``months`` from sketches only."""
    monthly_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(add_periods("period", F.col("age")).alias("period"), "product_id")
        .agg(
            F.max(monthly_estimate).alias("month_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"trailing_{months}_customers"
            ),
        )
        .filter(F.col("month_customers").isNotNull())
    )


def estimate_posting_quantiles(postings_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate quantiles of absolute amounts per month and account, with exact count and maximum."""
    amounts_df = (
        postings_df.filter(
            in_calendar("period", calendar) & F.col("amount").isNotNull()
        )
        .select("transaction_id", "period", "account", F.abs("amount").alias("size"))
        .distinct()
    )
    # percentile_approx uses doubles, so rounding can add a digit to the largest amounts.
    widened_amount = F.col("size").cast("decimal(19,2)")
    estimates = F.percentile_approx(
        widened_amount, list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    summary_df = amounts_df.groupBy("period", "account").agg(
        F.count("*").alias("posting_count"),
        estimates.alias("estimates"),
        F.max("size").alias("max_size"),
    )
    quantiles = [
        F.least(F.col("estimates")[index], "max_size").cast("decimal(18,2)").alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return summary_df.select(
        "period", "account", "posting_count", *quantiles, "max_size"
    )


def top_counterparties(
    postings_df: DataFrame, calendar: Calendar, min_share: float = 0.01
) -> DataFrame:
    """Return customers and vendors with at least ``min_share`` of a year's billing or spending.

    The shares are exact. Deduplicating postings already requires a shuffle, after which there
    are too few partial sums per counterparty to justify a sketch's approximation error.
    """
    is_sale = F.expr(
        "account_category = 'Revenue' AND amount > 0 AND customer_id IS NOT NULL"
    )
    is_expense = F.expr(
        "account_category = 'OpEx' AND amount < 0 AND vendor IS NOT NULL"
    )
    volumes_df = (
        postings_df.filter(in_calendar("period", calendar) & (is_sale | is_expense))
        .select(
            "transaction_id",
            year_of("period").alias("year"),
            F.when(is_sale, "customer").otherwise("vendor").alias("side"),
            F.when(is_sale, F.col("customer_id"))
            .otherwise(F.col("vendor"))
            .alias("counterparty"),
            "amount",
        )
        .distinct()
        .groupBy("year", "side", "counterparty")
        .agg(sum_or_zero(F.abs("amount")).alias("volume"))
    )
    totals_df = volumes_df.groupBy("year", "side").agg(
        sum_or_zero("volume").alias("side_total")
    )
    # The totals are safe to broadcast: at most two rows per calendar year.
    return (
        volumes_df.join(F.broadcast(totals_df), ["year", "side"])
        .filter(F.col("volume") - F.col("side_total") * decimal_literal(min_share) >= 0)
        .select(
            "year",
            "side",
            "counterparty",
            ratio("volume", "side_total").alias("estimated_share"),
            "side_total",
        )
    )
