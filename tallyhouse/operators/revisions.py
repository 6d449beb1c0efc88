"""Plan revisions. Each revision either replaces a plan cell's amount or withdraws the cell.

The latest submission takes precedence, with ties broken by the highest revision ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY, fast_money_sums, ratio, sum_or_zero
from tallyhouse.functions.periods import in_calendar, month_start
from tallyhouse.operators.joins import fits_broadcast, join_null_safe
from tallyhouse.operators.ledger import GRAIN_KEYS
from tallyhouse.operators.spreading import distinct_rows, repartition_for_grouping
from tallyhouse.session import union_all
from tallyhouse.settings import Calendar

PLAN_KEY = (*GRAIN_KEYS, "scenario_version")

_REVISION_TYPE = "struct<submitted_at:timestamp_ntz,revision_id:bigint,withdrawn:boolean,amount:decimal(18,2)>"


def build_baseline_plan(plan_df: DataFrame) -> DataFrame:
    """Build the unrevised plan by deduplicating its lines and summing them per key."""
    return (
        plan_df.distinct()
        .groupBy(*PLAN_KEY)
        .agg(sum_or_zero("forecast_amount").alias("opening_amount"))
        .withColumn("revision", F.lit(None).cast(_REVISION_TYPE))
    )


def revisions_to_plan_rows(revisions_df: DataFrame) -> DataFrame:
    """Convert revisions to the schema of the stored plan."""
    null_opening_amount = F.lit(None).cast(MONEY).alias("opening_amount")
    return revisions_df.select(
        *PLAN_KEY, null_opening_amount, _revision_struct().alias("revision")
    )


def keep_winners(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the stored plan, keeping each key's opening amount and latest revision.

    Aggregating with max is order-independent and idempotent, so batches may arrive out of order or
    be replayed. Withdrawals are kept as tombstones, so an older submission cannot restore a key.
    If the batch's keys are small enough to broadcast, unaffected stored rows skip the shuffle.
    """
    unaffected_df = stored.limit(0)
    keys_df = changes.select(*PLAN_KEY)
    if fits_broadcast(keys_df):
        broadcast_keys_df = F.broadcast(keys_df.distinct())
        unaffected_df = join_null_safe(stored, broadcast_keys_df, PLAN_KEY, "anti")
        stored = join_null_safe(stored, broadcast_keys_df, PLAN_KEY, "semi")
    grouped = stored.unionByName(changes).groupBy(*PLAN_KEY)
    latest_df = grouped.agg(
        *(F.max(name).alias(name) for name in ("opening_amount", "revision"))
    )
    return unaffected_df.unionByName(latest_df)


def current_plan(stored: DataFrame) -> DataFrame:
    """Return the current amount and change type of each key that has not been withdrawn."""
    is_unrevised = F.col("revision").isNull()
    change_type = (
        F.when(is_unrevised, "kept")
        .when(F.col("opening_amount").isNotNull(), "updated")
        .otherwise("inserted")
    )
    return stored.filter(is_unrevised | ~F.col("revision.withdrawn")).select(
        *PLAN_KEY,
        F.coalesce("revision.amount", "opening_amount").alias("forecast_amount"),
        "revision.revision_id",
        change_type.alias("change"),
    )


def vintage_accuracy(
    revisions_df: DataFrame,
    postings_df: DataFrame,
    calendar: Calendar,
    lead_days: Sequence[int] = (30, 90, 150),
) -> DataFrame:
    """Compute the error and bias of the forecast as of ``lead_days`` before each month's start.

    Cells match on their raw keys, even if missing from the master data, and only cells with a
    forecast at the cutoff are evaluated. Postings and forecasts are unioned rather than joined,
    so no task has to sort its partition of the ledger's cells.
    """
    period_start = month_start("period").cast("timestamp_ntz")

    def get_forecast_as_of(days: int) -> Column:
        submitted_by_cutoff = F.col("submitted_at") <= period_start - timedelta(
            days=days
        )
        latest_revision = F.max(F.when(submitted_by_cutoff, _revision_struct()))
        return F.when(~latest_revision.withdrawn, latest_revision.amount)

    lead_days_by_col = {f"forecast_{i}": days for i, days in enumerate(lead_days)}
    is_in_calendar = in_calendar("period", calendar)
    revised_df = revisions_df.filter(
        is_in_calendar & (F.col("scenario_version") == "Forecast")
    )
    forecasts_df = (
        repartition_for_grouping(revised_df, *GRAIN_KEYS)
        .groupBy(*GRAIN_KEYS)
        .agg(
            *(
                get_forecast_as_of(days).alias(name)
                for name, days in lead_days_by_col.items()
            )
        )
    )
    if fits_broadcast(keys_df := revised_df.select(*GRAIN_KEYS)):
        postings_df = join_null_safe(
            postings_df, F.broadcast(keys_df.distinct()), GRAIN_KEYS, "semi"
        )
    actuals_df = distinct_rows(
        postings_df.filter(is_in_calendar).select(
            "transaction_id", *GRAIN_KEYS, "amount"
        )
    )
    vintages = (
        F.struct(F.lit(days).alias("lead_days"), F.col(name).alias("forecast"))
        for name, days in lead_days_by_col.items()
    )
    actual = F.col("amount")
    forecast = F.col("forecast")
    total_abs_forecast = sum_or_zero(F.abs(forecast))
    return (
        repartition_for_grouping(
            union_all([forecasts_df, actuals_df.drop("transaction_id")]), *GRAIN_KEYS
        )
        .groupBy(*GRAIN_KEYS)
        .agg(
            *fast_money_sums("amount"),
            *(F.max(name).alias(name) for name in lead_days_by_col),
        )
        .filter(F.coalesce(*lead_days_by_col).isNotNull())
        .select("period", "amount", F.inline(F.array(*vintages)))
        .filter(forecast.isNotNull())
        .groupBy("period", "lead_days")
        .agg(
            F.count("*").alias("cell_count"),
            sum_or_zero(forecast).alias("forecast_amount"),
            sum_or_zero(actual).alias("actual_amount"),
            ratio(sum_or_zero(F.abs(actual - forecast)), total_abs_forecast).alias(
                "error_pct"
            ),
            ratio(sum_or_zero(actual - forecast), total_abs_forecast).alias("bias_pct"),
        )
    )


def _revision_struct() -> Column:
    """Build a revision struct whose field order makes it sort by precedence."""
    amount = F.zeroifnull("forecast_amount").alias("amount")
    return F.struct("submitted_at", "revision_id", "withdrawn", amount)
