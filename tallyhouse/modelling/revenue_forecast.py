"""Customer revenue forecast model, backtested against the plan on the last quarter.

A single linear model covers all customers. It predicts monthly revenue as a multiple of the
customer's typical revenue, using recent revenue history, seasonality, segment and region.
Training minimizes absolute error, also the evaluation metric, using reweighted least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY
from tallyhouse.functions.periods import add_periods
from tallyhouse.modelling.history import (
    collect_monthly_map,
    expand_to_calendar_months,
    monthly_revenue,
    month_window,
)
from tallyhouse.modelling.linear import LinearModel, absolute_loss
from tallyhouse.operators.ledger import Ledger
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import materialize, run_concurrently, scratch_path
from tallyhouse.settings import Calendar, month_number, shift_period
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

HORIZON_MONTHS = 3
CONVERGENCE_TOLERANCE = 1e-5
# Lower bound on the error used for reweighting, as a fraction of the customer's typical revenue.
MIN_WEIGHTED_ERROR = 0.02
RIDGE_PENALTY = 1e-4

# Customer features as of month end, for a forecast horizon of ``ahead`` months.
_FEATURES = {
    "last_month": "latest / size",
    "last_quarter": "if(latest IS NULL, 0, quarter_mean / size)",
    "last_quarter_if_paused": "if(latest IS NULL, quarter_mean / size, 0)",
    "best_recent_month": "if(latest IS NULL, 0, quarter_best / size)",
    "quarter_before": "if(latest IS NULL, 0, coalesce(earlier_mean, quarter_mean) / size)",
    "last_year": "if(latest IS NULL, 0, year_mean / size)",
    "drift": "ahead - 1",
    "momentum": "(ahead - 1) * (quarter_mean - year_mean) / size",
    "season_sine": "sin(pi() * (month + ahead) / 6) - sin(pi() * (month - 1) / 6)",
    "season_cosine": "cos(pi() * (month + ahead) / 6) - cos(pi() * (month - 1) / 6)",
}


def backtest(ledger: Ledger, calendar: Calendar, store: SnapshotStore) -> Snapshot:
    """Hold out the calendar's last quarter and forecast it for recently billed customers.

    Publishes the ``forecasts``, the ``model`` and the total absolute ``errors`` of the model,
    the plan and a baseline that repeats the preceding quarter's mean. Neither the plan nor
    postings from the holdout quarter leak into the model.
    """
    cutoff = shift_period(calendar.last, -HORIZON_MONTHS)
    cutoff_month = month_number(cutoff)
    examples_df = _build_examples(
        materialize(
            _build_forecast_origins(ledger, calendar, cutoff_month), "forecast-origins"
        )
    )
    model = _fit_model(examples_df.filter(f"month + ahead <= {cutoff_month}"))

    forecasts_df = examples_df.filter(f"month = {cutoff_month}").select(
        "customer_id",
        add_periods(F.lit(cutoff), F.col("ahead")).alias("period"),
        F.zeroifnull("outcome.billed").cast(MONEY).alias("actual_revenue"),
        F.zeroifnull("outcome.planned").cast(MONEY).alias("planned_revenue"),
        (F.col("quarter_total").cast("double") / 3).alias("baseline_revenue"),
        F.greatest(F.lit(0.0), model.score() * F.col("size")).alias(
            "predicted_revenue"
        ),
    )
    writer = store.rebuild()
    forecasts_df = writer.write("forecasts", forecasts_df)
    forecast_prefixes = {
        "model": "predicted",
        "baseline": "baseline",
        "plan": "planned",
    }
    errors_df = forecasts_df.selectExpr(
        *(
            f"double(sum(abs({prefix}_revenue - actual_revenue))) AS {name}_error"
            for name, prefix in forecast_prefixes.items()
        )
    )
    run_concurrently(
        store.spark,
        lambda: writer.write("errors", errors_df),
        lambda: writer.write("model", model.to_table(store.spark)),
    )
    return writer.publish(trained_through=cutoff)


def revenue_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last quarter's actual, planned, baseline and predicted revenue per customer."""
    model = FinanceModel(Extracts(spark, folder))
    store = SnapshotStore(spark, scratch_path(spark, "revenue-forecast"))
    return backtest(model.ledger, model.settings.calendar, store).read("forecasts")


def _build_forecast_origins(
    ledger: Ledger, calendar: Calendar, cutoff_month: int
) -> DataFrame:
    """Build trailing statistics and outcomes per recently billed customer and training month."""
    billed = F.when(F.col("revenue_posting_count") > 0, F.col("revenue")).alias(
        "billed"
    )
    history_df = (
        monthly_revenue(ledger, "segment", "region", posted_only=False)
        .groupBy("customer_id", "segment", "region")
        .agg(
            collect_monthly_map(
                billed, F.col("forecast_revenue").alias("planned")
            ).alias("history")
        )
    )
    # Unbilled months stay null so they don't lower the averages; credits are clipped to 0.
    amount = F.when(F.col("billed") < 0, 0.0).otherwise(F.col("billed"))
    quarter_window = month_window(-2)
    origins_df = expand_to_calendar_months(history_df, ["history"], calendar).select(
        "customer_id",
        "segment",
        "region",
        "month",
        amount.alias("latest"),
        F.sum("billed").over(quarter_window).alias("quarter_total"),
        F.avg(amount).over(quarter_window).alias("quarter_mean"),
        F.max(amount).over(quarter_window).alias("quarter_best"),
        F.avg(amount).over(month_window(-5, -3)).alias("earlier_mean"),
        F.avg(amount).over(month_window(-11)).alias("year_mean"),
        F.collect_list(F.struct("billed", "planned"))
        .over(month_window(1, HORIZON_MONTHS))
        .alias("outcomes"),
    )
    return origins_df.filter(
        (F.col("month") <= cutoff_month) & F.col("quarter_total").isNotNull()
    )


def _build_examples(origins_df: DataFrame) -> DataFrame:
    return (
        origins_df.selectExpr(
            "*",
            "1 + greatest(quarter_mean, year_mean) AS size",
            "posexplode(outcomes) AS (step, outcome)",
        )
        .selectExpr(
            "*", "step + 1 AS ahead", "coalesce(outcome.billed, 0) / size AS label"
        )
        .selectExpr(
            "*", *(f"coalesce({expr}, 0) AS {name}" for name, expr in _FEATURES.items())
        )
    )


def _fit_model(training_df: DataFrame) -> LinearModel:
    if training_df.isEmpty():
        return LinearModel({"last_quarter": 1.0})
    df = training_df.withColumn("weight", F.col("size"))
    loss = absolute_loss(MIN_WEIGHTED_ERROR)
    return LinearModel.fit(
        df,
        list(_FEATURES),
        ["segment", "region"],
        loss,
        RIDGE_PENALTY,
        CONVERGENCE_TOLERANCE,
    )
