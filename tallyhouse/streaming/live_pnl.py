"""Streaming job for the monthly profit and loss (P&L)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import gross_margin, totals
from tallyhouse.operators.ledger import with_category_measures
from tallyhouse.operators.master_data import MasterData
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Attempt
from tallyhouse.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    create_scratch_folders,
)

PNL = "monthly_pnl"
QUARANTINE = "quarantine"

_AMOUNT_COLUMNS = ("revenue", "cogs", "operating_expense", "operating_contribution")


class MonthlyPnlJob(StreamJob):
    """Maintains the monthly P&L, deduplicating postings and booking late ones to their own period.

    A stream cannot see an account's full category history, so each posting's own category is used.
    Postings with an invalid period or department go to ``quarantine`` with a rejection reason.
    """

    inputs = ("erp_transactions",)

    def __init__(self, master: MasterData, landing_path: str, target_path: str):
        super().__init__(master.extracts.spark, landing_path, target_path)
        self._master = master

    def new_rows(self, postings: DataFrame) -> DataFrame:
        return deduplicate_stream(postings, ["transaction_id"])

    def apply(self, batch: DataFrame, pending: Attempt) -> None:
        screened_df = self._master.screen("erp_transactions", batch)
        is_valid = F.col("reason").isNull()
        measures = with_category_measures(screened_df.filter(is_valid)).selectExpr(
            "period",
            "1L AS posting_count",
            *_AMOUNT_COLUMNS[:3],
            "amount AS operating_contribution",
        )
        if PNL in pending:
            measures = measures.unionByName(pending.read(PNL))
        monthly_totals = measures.groupBy("period").agg(
            F.sum("posting_count").alias("posting_count"), *totals(*_AMOUNT_COLUMNS)
        )
        run_concurrently(
            self.spark,
            lambda: pending.write(PNL, monthly_totals),
            lambda: pending.append(QUARANTINE, screened_df.filter(~is_valid)),
        )

    def result(self) -> DataFrame:
        return (
            self.store.current()
            .read(PNL)
            .withColumns(gross_margin())
            .drop("gross_profit")
        )


def stream_monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill :class:`MonthlyPnlJob` from the full ledger and return the stored P&L."""
    extracts = Extracts(spark, folder)
    job = MonthlyPnlJob(
        MasterData(extracts, DEFAULTS.calendar), *create_scratch_folders(spark)
    )
    return job.backfill(extracts)
