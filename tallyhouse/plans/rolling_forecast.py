"""Maintain the rolling forecast by merging batches of revisions into a stored plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import period_partition
from tallyhouse.operators import revisions
from tallyhouse.session import scratch_path
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

PLAN_TABLE = "plan"


def store_plan(plan: DataFrame, store: SnapshotStore) -> Snapshot:
    """Publish ``plan`` as the baseline, with no revisions applied."""
    pending = store.rebuild()
    pending.append(PLAN_TABLE, revisions.build_baseline_plan(plan), period_partition())
    return pending.publish()


def merge_revisions(batch: DataFrame, store: SnapshotStore) -> Snapshot:
    """Idempotently merge a batch into the affected month partitions and publish atomically."""
    pending = store.update()
    pending.merge(
        PLAN_TABLE,
        revisions.revisions_to_plan_rows(batch),
        period_partition(),
        revisions.keep_winners,
    )
    return pending.publish()


def read_plan(store: SnapshotStore) -> DataFrame:
    return revisions.current_plan(store.current().read(PLAN_TABLE))


def plan_revision_merge(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Store the plan, merge all revisions in ``batches`` by ascending ID, and return the result."""
    extracts = Extracts(spark, folder)
    store = SnapshotStore(spark, scratch_path(spark, "plan"))
    store_plan(extracts["epm_plan"], store)

    revisions_df = extracts["plan_revisions"]
    revision_id = F.col("revision_id")
    min_id, max_id = revisions_df.agg(F.min(revision_id), F.max(revision_id)).first()
    if min_id is not None:
        step = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, step):
            batch = revisions_df.filter(
                revision_id.between(start, min(start + step - 1, max_id))
            )
            merge_revisions(batch, store)
    return read_plan(store)


def forecast_vintage_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling forecast accuracy as of 30, 90 and 150 days before the start of each month."""
    extracts = Extracts(spark, folder)
    return revisions.vintage_accuracy(
        extracts["plan_revisions"], extracts["erp_transactions"], DEFAULTS.calendar
    )
