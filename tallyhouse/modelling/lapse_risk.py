"""Predict lapse (churn) risk for paying customers from billing, usage and support data.

At a cutoff month, a customer is active if its trailing three-month revenue is positive, and has
lapsed if it is not billed in months four to six after the cutoff. The logistic regression features
compare each signal's recent level with the customer's own historical baseline.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY
from tallyhouse.modelling.history import (
    collect_monthly_map,
    expand_to_calendar_months,
    monthly_revenue,
    month_window,
)
from tallyhouse.modelling.linear import INTERCEPT, LinearModel, logistic_loss
from tallyhouse.operators.customers import customer_activity
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import (
    literal_table,
    materialize,
    run_concurrently,
    scratch_path,
)
from tallyhouse.settings import Calendar, month_number, shift_period
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

OUTCOME_MONTHS = (4, 6)
RIDGE_PENALTY = 1e-3
CONVERGENCE_TOLERANCE = 1e-8

_ACTIVITY_COLUMNS = ("active_users", "support_tickets", "usage_metric")
_SIGNAL_COLUMNS = ("revenue", *_ACTIVITY_COLUMNS)
# Signals are log-transformed, so their differences are relative changes. Outliers are clipped.
_FEATURES = {
    "unbilled_month": "int(revenue_now IS NULL)",
    "unbilled_two_months": "int(billed_of_two = 0)",
    "months_billed": "billed_of_six",
    "size": "revenue_quarter",
    "usage_per_user": "usage_metric_quarter - active_users_quarter",
    "tickets_per_user": "support_tickets_quarter - active_users_quarter",
    "usage_unreported": "int(usage_metric_quarter + active_users_quarter IS NULL)",
    **{
        f"{signal}_{span}_change": (
            f"greatest(-2, least(2, coalesce({signal}_{span} - {signal}_usual, 0)))"
        )
        for signal in _SIGNAL_COLUMNS
        for span in ("now", "quarter")
    },
}


def score_lapse_risk(
    revenue: DataFrame, activity: DataFrame, calendar: Calendar, store: SnapshotStore
) -> Snapshot:
    """Score customers active at the latest cutoff whose outcome window fits in the calendar.

    Training uses all cutoffs whose outcomes were known by then, so the stored ROC AUC is a holdout
    metric with no label leakage. Publishes the ``risks``, ``model`` and ``metrics`` tables.
    """
    spark = store.spark
    outcome_delay = OUTCOME_MONTHS[1]
    cutoff = shift_period(calendar.last, -outcome_delay)
    scoring_month = month_number(cutoff)
    last_training_month = month_number(cutoff) - outcome_delay
    month = F.col("month")
    is_training = month <= last_training_month
    examples = _build_examples(revenue, activity, calendar).filter(
        is_training | (month == scoring_month)
    )
    examples = materialize(examples, "lapse-examples")
    model = _fit_model(
        examples.filter(is_training).withColumn("label", F.col("lapsed").cast("double"))
    )

    attempt = store.rebuild()
    risk = (1 / (1 + F.exp(-model.score()))).alias("risk")
    holdout = examples.filter(month == scoring_month)
    risks = attempt.write(
        "risks", holdout.select("customer_id", "recent_revenue", "lapsed", risk)
    )
    run_concurrently(
        spark,
        lambda: attempt.write("metrics", _compute_metrics(risks)),
        lambda: attempt.write("model", model.to_table(spark)),
    )
    return attempt.publish(cutoff=cutoff)


def customer_lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's recent revenue, lapse probability and actual outcome."""
    model = FinanceModel(Extracts(spark, folder))
    snapshot = score_lapse_risk(
        monthly_revenue(model.ledger, "segment", "region"),
        customer_activity(model.operational_kpis),
        model.settings.calendar,
        SnapshotStore(spark, scratch_path(spark, "lapse-risk")),
    )
    return snapshot.read("risks")


def _build_examples(
    revenue: DataFrame, activity: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one example per active customer and cutoff month. Features use no future data."""
    billing = revenue.groupBy("customer_id", "segment", "region").agg(
        collect_monthly_map("revenue").alias("billing")
    )
    usage = activity.groupBy("customer_id").agg(
        collect_monthly_map(*_ACTIVITY_COLUMNS).alias("usage")
    )
    customer_months = expand_to_calendar_months(
        billing.join(usage, "customer_id", "left"), ["billing", "usage"], calendar
    )

    derived_cols = {
        "recent_revenue": F.sum("revenue").over(month_window(-2)).cast(MONEY),
        "lapsed": F.count("revenue").over(month_window(*OUTCOME_MONTHS)) == 0,
        "billed_of_two": F.count("revenue").over(month_window(-1)),
        "billed_of_six": F.count("revenue").over(month_window(-5)),
    }
    for signal in _SIGNAL_COLUMNS:
        value = F.expr(f"if({signal} >= 0, double({signal}), null)")
        derived_cols[f"{signal}_now"] = F.log1p(value)
        derived_cols[f"{signal}_quarter"] = F.log1p(F.avg(value).over(month_window(-2)))
        derived_cols[f"{signal}_usual"] = F.log1p(
            F.avg(value).over(month_window(-11, -3))
        )
    passthrough_cols = (
        "customer_id",
        "segment",
        "region",
        "month",
        "recent_revenue",
        "lapsed",
    )
    feature_exprs = (
        f"coalesce({value}, 0) AS {name}" for name, value in _FEATURES.items()
    )
    return (
        customer_months.withColumns(derived_cols)
        .filter("recent_revenue > 0")
        .selectExpr(*passthrough_cols, *feature_exprs)
    )


def _fit_model(train_df: DataFrame) -> LinearModel:
    n_lapsed, n_retained = train_df.selectExpr(
        "count_if(lapsed)", "count_if(NOT lapsed)"
    ).first()
    if not (n_lapsed and n_retained):
        # Fitting needs both classes, so fall back to an intercept at the smoothed base rate.
        return LinearModel({INTERCEPT: math.log((n_lapsed + 1) / (n_retained + 1))})
    weighted_df = train_df.withColumn("weight", F.lit(1))
    categorical_cols = ["segment", "region"]
    return LinearModel.fit(
        weighted_df,
        list(_FEATURES),
        categorical_cols,
        logistic_loss(),
        RIDGE_PENALTY,
        CONVERGENCE_TOLERANCE,
    )


def _compute_metrics(risks: DataFrame) -> DataFrame:
    summary = risks.selectExpr(
        "count(*) AS customers",
        "count_if(lapsed) AS lapsed",
        "sum(risk * recent_revenue) AS revenue_at_risk",
    ).first()
    auc = None
    if 0 < summary.lapsed < summary.customers:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(risks.selectExpr("risk", "double(lapsed) AS label"))
    schema = (
        "customers bigint, lapsed bigint, revenue_at_risk double, area_under_roc double"
    )
    return literal_table(
        risks.sparkSession, [{**summary.asDict(), "area_under_roc": auc}], schema
    )
