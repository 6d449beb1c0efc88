"""Streaming job that screens commentary drafts for numeric and causal claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.commentary.guardrails import with_claim_flags
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Attempt
from tallyhouse.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    create_scratch_folders,
)

DAILY_COUNTS = "daily_counts"
QUARANTINE = "quarantine"

_FLAGGED_CONDITION = "(numeric_claim OR causal_claim)"
# Maps each count column to the SQL predicate that selects its drafts.
_COUNT_CONDITIONS = {
    "draft_count": "true",
    "numeric_drafts": "numeric_claim",
    "causal_drafts": "causal_claim",
    "clean_drafts": f"NOT {_FLAGGED_CONDITION}",
}


class CommentaryScreeningJob(StreamJob):
    """Maintains daily claim counts per writer and appends flagged drafts to ``quarantine``."""

    inputs = ("commentary_drafts",)

    def new_rows(self, drafts: DataFrame) -> DataFrame:
        return with_claim_flags(deduplicate_stream(drafts, ["draft_id"]))

    def apply(self, batch: DataFrame, pending: Attempt) -> None:
        counts = batch.selectExpr(
            "date(drafted_at) AS drafted_date",
            "writer",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in _COUNT_CONDITIONS.items()
            ),
        )
        if DAILY_COUNTS in pending:
            counts = counts.unionByName(pending.read(DAILY_COUNTS))
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
        daily_counts = counts.groupBy("drafted_date", "writer").agg(*sum_exprs)
        run_concurrently(
            self.spark,
            lambda: pending.write(DAILY_COUNTS, daily_counts),
            lambda: pending.append(QUARANTINE, batch.filter(_FLAGGED_CONDITION)),
        )

    def result(self) -> DataFrame:
        return self.store.current().read(DAILY_COUNTS)


def stream_commentary_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill :class:`CommentaryScreeningJob` from all drafts and return the stored counts."""
    return CommentaryScreeningJob(spark, *create_scratch_folders(spark)).backfill(
        Extracts(spark, folder)
    )
