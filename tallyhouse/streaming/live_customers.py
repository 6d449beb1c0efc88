"""Streaming job for monthly revenue, margin and support tickets per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import gross_margin, totals
from tallyhouse.functions.periods import in_calendar, period_partition
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.ledger import with_category_measures
from tallyhouse.operators.master_data import MasterData
from tallyhouse.session import estimated_bytes, materialize, union_all
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Attempt
from tallyhouse.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    create_scratch_folders,
)

CUSTOMER_MONTHS = "customer_months"
# By default, each month gets one bucket per this many bytes of customer master data.
CUSTOMER_BYTES_PER_BUCKET = 4 << 20

_KEY_COLUMNS = ("period", "customer_id")


class CustomerProfitabilityJob(StreamJob):
    """Upserts the customer-months affected by incoming postings and KPI rows.

    The two streams are unioned and aggregated rather than joined, so neither waits for the other.
    The table is partitioned by month and customer hash bucket, with the number of ``buckets``
    fixed by the first batch. Each batch rewrites only the affected partitions.
    """

    inputs = ("erp_transactions", "operational_kpis")

    def __init__(
        self,
        master: MasterData,
        landing_path: str,
        target_path: str,
        buckets: int | None = None,
    ):
        super().__init__(master.extracts.spark, landing_path, target_path)
        self._master = master
        customer_bytes = estimated_bytes(master.members("customer_id"))
        self._buckets = buckets or customer_bytes // CUSTOMER_BYTES_PER_BUCKET + 1

    def new_rows(self, postings: DataFrame, kpis: DataFrame) -> DataFrame:
        in_scope = (
            in_calendar("period", self._master.calendar)
            & F.col("customer_id").isNotNull()
        )
        departments = self._master.members("department")
        valid_postings = postings.filter(in_scope).join(
            departments, "department", "semi"
        )
        amounts = valid_postings.select(
            "transaction_id", *_KEY_COLUMNS, "account_category", "amount"
        )
        measures = with_category_measures(
            deduplicate_stream(amounts, ["transaction_id"])
        )
        customer_kpis = kpis.filter(in_scope & (F.col("record_type") == "Customer"))
        tickets = deduplicate_stream(customer_kpis, kpis.columns).select(
            *_KEY_COLUMNS, "support_tickets"
        )
        return union_all([measures.select(*_KEY_COLUMNS, "revenue", "cogs"), tickets])

    def apply(self, batch: DataFrame, pending: Attempt) -> None:
        regions = self._master.members("customer_id").select("customer_id", "region")
        batch_totals = _aggregate_customer_months(
            batch, F.lit(pending.version).alias("as_of")
        )
        changes = materialize(
            batch_totals.join(regions, "customer_id"), "customer-changes"
        )
        # Treat an existing unbucketed table as having a single bucket.
        buckets = pending.notes.setdefault(
            "buckets", 1 if pending.tables else self._buckets
        )
        bucket = F.nullifzero(F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))
        pending.merge(
            CUSTOMER_MONTHS,
            changes,
            F.concat_ws("_", period_partition(), bucket),
            _merge_changes,
        )

    def result(self) -> DataFrame:
        customer_months = (
            self.store.current().read(CUSTOMER_MONTHS).withColumns(gross_margin())
        )
        return customer_months.select(
            *_KEY_COLUMNS, "region", "revenue", *gross_margin(), "support_tickets"
        )


def stream_customer_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill :class:`CustomerProfitabilityJob` from all postings and KPIs and return its table."""
    extracts = Extracts(spark, folder)
    job = CustomerProfitabilityJob(
        MasterData(extracts, DEFAULTS.calendar), *create_scratch_folders(spark)
    )
    return job.backfill(extracts)


def _aggregate_customer_months(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    tickets = F.sum("support_tickets").alias("support_tickets")
    return df.groupBy(*_KEY_COLUMNS).agg(
        *totals("revenue", "cogs"), tickets, *extra_aggs
    )


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``changes`` to the stored totals.

    If the changed keys are small enough to broadcast, unchanged rows avoid a shuffle. A customer
    whose region changed after a month was stored keeps a single row, with the new region.
    """
    unchanged_df = stored.limit(0)
    changed_keys = changes.select(*_KEY_COLUMNS)
    if fits_broadcast(changed_keys):
        unchanged_df = stored.join(
            F.broadcast(changed_keys), list(_KEY_COLUMNS), "anti"
        )
        stored = stored.join(F.broadcast(changed_keys), list(_KEY_COLUMNS), "semi")
    latest_region = F.max_by("region", "as_of").alias("region")
    as_of = F.max("as_of").alias("as_of")
    return _aggregate_customer_months(
        stored.unionByName(changes), latest_region, as_of
    ).unionByName(unchanged_df)
