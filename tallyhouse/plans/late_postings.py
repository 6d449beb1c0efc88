"""Incrementally update stored monthly totals, including late-arriving postings for any period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY, totals
from tallyhouse.functions.periods import period_partition
from tallyhouse.operators.master_data import MasterData
from tallyhouse.session import materialize, passing_scratch, scratch_path, union_all
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

TOTALS_TABLE = "monthly_totals"
APPLIED_POSTINGS_TABLE = "applied_postings"
_TOTALS_KEY = ["period", "account", "department"]


def apply_delivery(postings: DataFrame, store: SnapshotStore) -> Snapshot:
    """Merge a delivery of loadable postings into the stored totals, with no lateness limit.

    Only the monthly partitions in the delivery are read, and only those with new postings are
    rewritten. Applied transaction IDs are partitioned by month and published with the totals, so
    the merge is idempotent across redelivered postings, reruns and interrupted runs.
    """
    pending = store.update()
    new_postings = postings.select("transaction_id", *_TOTALS_KEY, "amount").distinct()
    if TOTALS_TABLE in pending:
        periods = [
            period for (period,) in postings.select("period").distinct().collect()
        ]
        new_postings = new_postings.join(
            pending.read(APPLIED_POSTINGS_TABLE, periods), "transaction_id", "anti"
        )
    with passing_scratch(store.spark):
        new_postings = materialize(new_postings, "new-postings")
        pending.append(
            APPLIED_POSTINGS_TABLE,
            new_postings.select("transaction_id", "period"),
            period_partition(),
        )
        increments = _aggregate_totals(
            new_postings.withColumn("posting_count", F.lit(1))
        )
        pending.merge(
            TOTALS_TABLE,
            increments,
            period_partition(),
            lambda *dfs: _aggregate_totals(union_all(dfs)),
        )
    return pending.publish()


def refresh_totals(
    master: MasterData, store: SnapshotStore, recorded_before: datetime | None = None
) -> Snapshot:
    """Merge an incremental or full ledger extract into the stored totals."""
    postings = master.loadable("erp_transactions")
    if recorded_before:
        postings = postings.filter(_is_before(recorded_before))
    return apply_delivery(postings, store)


def compute_restatements(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare two versions of the stored totals, row by row."""
    rewritten_periods = [
        period
        for period in after.partitions(TOTALS_TABLE)
        if after.paths(TOTALS_TABLE, [period]) != before.paths(TOTALS_TABLE, [period])
    ]
    previous_totals = before.read(TOTALS_TABLE).withColumnsRenamed(
        {"amount": "was", "posting_count": "had"}
    )
    added_count = F.col("posting_count") - F.zeroifnull("had")
    return (
        after.read(TOTALS_TABLE)
        .join(previous_totals, _TOTALS_KEY, "left")
        .select(
            *_TOTALS_KEY,
            F.zeroifnull("was").cast(MONEY).alias("amount_before"),
            F.col("amount").alias("amount_after"),
            added_count.alias("added_postings"),
            F.col("period").isin(rewritten_periods).alias("period_rewritten"),
            (F.col("had").isNotNull() & (added_count > 0)).alias("restated"),
        )
    )


def late_posting_refresh(
    spark: SparkSession, folder: str, closed_at: datetime = datetime(2025, 10, 6)
) -> DataFrame:
    """Store the totals as of ``closed_at``, apply all later postings, and compare the versions."""
    master = MasterData(Extracts(spark, folder), DEFAULTS.calendar)
    store = SnapshotStore(spark, scratch_path(spark, "totals"))
    late_postings = master.loadable("erp_transactions").filter(~_is_before(closed_at))
    return compute_restatements(
        refresh_totals(master, store, closed_at), apply_delivery(late_postings, store)
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_TOTALS_KEY).agg(
        *totals("amount"), F.sum("posting_count").alias("posting_count")
    )


def _is_before(cutoff: datetime) -> Column:
    """Test ``recorded_at < cutoff``, using an NTZ literal so the session time zone is ignored."""
    return F.col("recorded_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
