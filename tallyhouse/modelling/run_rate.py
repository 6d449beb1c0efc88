"""Next-quarter run rate per customer, using Holt's linear (double exponential) smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import month_index
from tallyhouse.modelling.history import collect_monthly_map, monthly_revenue
from tallyhouse.plans.model import FinanceModel
from tallyhouse.settings import month_number
from tallyhouse.sources.extracts import Extracts


def compute_run_rates(
    revenue: DataFrame,
    last_period: str,
    level_weight: float = 0.4,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Smooth each customer's revenue from its first month to ``last_period``; gaps count as 0."""

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return make_state(level, trend)

    history_df = revenue.groupBy("customer_id").agg(
        F.min("period").alias("first_period"),
        collect_monthly_map("revenue").alias("history"),
    )
    series = F.transform(
        F.sequence(month_index("first_period"), F.lit(month_number(last_period))),
        lambda month: F.zeroifnull(
            F.try_element_at("history", month)["revenue"].cast("double")
        ),
    )
    month_count = F.size("series")
    initial_state = make_state(F.col("series")[0], F.lit(0.0))
    smoothed_df = history_df.withColumn("series", series).withColumn(
        "end",
        F.aggregate(F.slice("series", 2, month_count), initial_state, update_state),
    )
    level = F.col("end.level")
    trend = F.col("end.trend")
    next_quarter = sum(
        F.greatest(F.lit(0.0), level + horizon * trend) for horizon in (1, 2, 3)
    )
    return smoothed_df.select(
        "customer_id",
        "first_period",
        month_count.alias("month_count"),
        level.alias("final_level"),
        next_quarter.alias("next_quarter_revenue"),
    )


def revenue_run_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paying customer's revenue level and run rate as of the last calendar period."""
    model = FinanceModel(Extracts(spark, folder))
    return compute_run_rates(
        monthly_revenue(model.ledger), model.settings.calendar.last
    )
