"""Publish postings and their totals as validated snapshots, and audit them against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import totals, totals_reconcile
from tallyhouse.operators.master_data import MasterData
from tallyhouse.operators.reconciliation import LAYER_TOTALS
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.sources.snapshots import Attempt, Snapshot, SnapshotStore

POSTINGS_TABLE = "postings"
TOTALS_TABLE = "totals"
AUDIT_TABLE = "audit"

_GRAIN = ("period", "account")


class SnapshotValidationError(RuntimeError):
    """A pending snapshot failed validation and was not published."""


def get_valid_postings(master: MasterData) -> DataFrame:
    """Return the distinct loadable postings with a non-null amount."""
    postings = master.loadable("erp_transactions").filter(F.col("amount").isNotNull())
    return postings.distinct()


def publish_ledger(postings: DataFrame, store: SnapshotStore) -> Snapshot:
    """Atomically replace the ledger. On failure or interruption, readers still see the old one."""
    return commit_ledger(stage_ledger(postings, store))


def stage_ledger(postings: DataFrame, store: SnapshotStore) -> Attempt:
    """Write the postings to a pending snapshot, invisible to readers. This is the slow step."""
    pending = store.rebuild()
    pending.write(POSTINGS_TABLE, postings)
    return pending


def commit_ledger(pending: Attempt) -> Snapshot:
    """Write the totals for the staged postings, validate the stored tables, and publish."""
    grouped = pending.read(POSTINGS_TABLE).groupBy(*_GRAIN)
    pending.write(
        TOTALS_TABLE,
        grouped.agg(F.count("*").alias("posting_count"), *totals("amount")),
    )
    if errors := find_validation_errors(pending):
        raise SnapshotValidationError("; ".join(errors))
    return pending.publish(trusted=True)


def find_validation_errors(snapshot: Snapshot) -> list[str]:
    """Check that stored transaction IDs are unique and the totals match the postings exactly."""
    postings = snapshot.read(POSTINGS_TABLE)
    duplicate_ids = postings.groupBy("transaction_id").count().filter("count > 1")
    offsetting_rows = union_all(
        [
            postings.selectExpr(*_GRAIN, "-1L AS posting_count", "-amount AS amount"),
            snapshot.read(TOTALS_TABLE),
        ]
    )
    mismatched_totals = (
        offsetting_rows.groupBy(*_GRAIN)
        .agg(F.sum("posting_count").alias("posting_count"), *totals("amount"))
        .filter("posting_count <> 0 OR amount <> 0")
    )
    counts = run_concurrently(
        snapshot.store.spark, duplicate_ids.count, mismatched_totals.count
    )
    messages = ("repeated transaction ids", "totals that differ from their postings")
    return [f"{message}: {count}" for message, count in zip(messages, counts) if count]


def period_totals(snapshot: Snapshot) -> DataFrame:
    """Return the posting count and total amount per period for downstream consumers."""
    by_period = snapshot.read(TOTALS_TABLE).groupBy("period")
    return by_period.agg(
        F.sum("posting_count").alias("posting_count"), *totals("amount")
    )


def audit_ledger(source: DataFrame, store: SnapshotStore) -> Snapshot:
    """Reconcile the source with the stored postings and totals without rebuilding them.

    The ``audit`` table reports discrepancies by period and account. If there are any, the
    snapshot's ``trusted`` flag is set to false.
    """
    pending = store.update()
    layers = (source, pending.read(POSTINGS_TABLE), pending.read(TOTALS_TABLE))
    amounts = union_all(
        df.selectExpr(*_GRAIN, f"amount AS {name}")
        for df, name in zip(layers, LAYER_TOTALS)
    )
    comparison = amounts.groupBy(*_GRAIN).agg(*totals(*LAYER_TOTALS))
    audit = pending.write(
        AUDIT_TABLE,
        comparison.withColumn("reconciled", totals_reconcile(*LAYER_TOTALS)),
    )
    return pending.publish(trusted=audit.filter("NOT reconciled").isEmpty())
