"""Intra-month alerts for corporate spending that materially exceeds its forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY, sum_or_zero
from tallyhouse.functions.periods import period_partition
from tallyhouse.operators.expenses import is_material
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import with_running_total
from tallyhouse.session import materialize
from tallyhouse.settings import Thresholds
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Attempt
from tallyhouse.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    create_scratch_folders,
)

SPENDING = "spending"
ALERTS = "alerts"

_EXPENSE_LINE_COLUMNS = ["period", "department", "account"]
_CORPORATE_FILTER = (
    "customer_id IS NULL AND product_id IS NULL AND department IS NOT NULL"
)


class OpexAlertsJob(StreamJob):
    """Maintains one alert per expense line and month, identifying the first breaching posting.

    Postings are ordered by ``recorded_at``, so a late arrival can move or clear a breach. The job
    therefore stores spending history and recomputes the monitored lines affected by each batch.
    """

    inputs = ("erp_transactions",)

    def __init__(
        self,
        plan: DataFrame,
        landing_path: str,
        target_path: str,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(plan.sparkSession, landing_path, target_path)
        self._planned = materialize(planned_spend(plan), "planned-spend")
        self._thresholds = thresholds

    def new_rows(self, postings: DataFrame) -> DataFrame:
        spending = postings.filter(
            f"account_category = 'OpEx' AND {_CORPORATE_FILTER}"
        ).selectExpr(
            *_EXPENSE_LINE_COLUMNS,
            "recorded_at",
            "transaction_id",
            "-coalesce(amount, 0) AS spend",
        )
        return deduplicate_stream(spending, ["transaction_id"])

    def apply(self, batch: DataFrame, pending: Attempt) -> None:
        sorted_batch = batch.sortWithinPartitions(
            period_partition(), *_EXPENSE_LINE_COLUMNS
        )
        pending.append(SPENDING, sorted_batch, period_partition())
        affected_lines = self._planned.join(
            batch.select(_expense_line_key()).distinct(), "line", "semi"
        )
        affected_lines = materialize(affected_lines, "touched-lines")
        affected_months = affected_lines.agg(
            F.collect_set(period_partition("line.period"))
        ).first()[0]

        alerts = find_first_breaches(
            pending.read(SPENDING, affected_months), affected_lines, self._thresholds
        )
        if ALERTS in pending:
            unchanged_alerts = pending.read(ALERTS, affected_months).join(
                affected_lines.select("line.*"), _EXPENSE_LINE_COLUMNS, "anti"
            )
            alerts = alerts.unionByName(unchanged_alerts)
        pending.replace(ALERTS, alerts, period_partition(), affected_months)

    def result(self) -> DataFrame:
        return self.store.current().read(ALERTS)


def planned_spend(plan: DataFrame) -> DataFrame:
    """Return the monitored expense lines: those with positive deduplicated forecast spend."""
    return (
        plan.filter(f"scenario_version = 'Forecast' AND {_CORPORATE_FILTER}")
        .distinct()
        .groupBy(_expense_line_key())
        .agg((-sum_or_zero("forecast_amount")).alias("planned_spend"))
        .filter(F.col("planned_spend") > 0)
    )


def find_first_breaches(
    spending: DataFrame, planned_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the first posting that takes each monitored line materially over plan.

    A later credit does not cancel the alert. The ledger may be heavily skewed toward one expense
    line, so each running total is distributed across tasks.
    """
    order_columns = ["recorded_at", "transaction_id"]
    monitored_df = join_lookup(
        spending.select("*", _expense_line_key()), planned_df, "line", "inner"
    ).drop("line")
    running_total = F.col("running_total")
    planned_amount = F.col("planned_spend")
    first_breach = F.min(F.struct(*order_columns, running_total))
    return (
        with_running_total(monitored_df, _EXPENSE_LINE_COLUMNS, order_columns, "spend")
        .filter(is_material(running_total - planned_amount, planned_amount, thresholds))
        .groupBy(*_EXPENSE_LINE_COLUMNS, planned_amount)
        .agg(
            first_breach["transaction_id"].alias("transaction_id"),
            first_breach["running_total"].cast(MONEY).alias("spend_at_breach"),
            F.max("group_total").cast(MONEY).alias("final_spend"),
        )
    )


def stream_opex_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill :class:`OpexAlertsJob` from the full ledger and return the stored alerts."""
    extracts = Extracts(spark, folder)
    return OpexAlertsJob(extracts["epm_plan"], *create_scratch_folders(spark)).backfill(
        extracts
    )


def _expense_line_key() -> Column:
    return F.struct(*_EXPENSE_LINE_COLUMNS).alias("line")
