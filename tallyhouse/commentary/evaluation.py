"""Evaluate writers' recorded replies with the same checks used to release commentary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.commentary.guardrails import uncited_ids
from tallyhouse.commentary.release import (
    GUARDRAIL_FAILED,
    MALFORMED,
    RELEASED,
    validate_drafts,
)
from tallyhouse.commentary.replies import parse_replies
from tallyhouse.functions.arrays import lookup_by_key, drop_nulls
from tallyhouse.functions.numeric import ratio


def evaluate_writers(replies: DataFrame, packets: DataFrame) -> DataFrame:
    """Aggregate validation results and citation coverage per writer, including a null writer.

    Replies are deduplicated by ``reply_id``. A reply is skipped if its packet is missing, is
    untrusted or has no issues. One reply can fail several guardrails. Issues are counted over
    passing replies only.
    """
    validated = validate_drafts(
        parse_replies(replies.dropDuplicates(["reply_id"]).drop("period")), packets
    )
    status = F.col("status")
    passed = F.col("status") == RELEASED
    is_evaluated = status.isin(MALFORMED, GUARDRAIL_FAILED, RELEASED)

    def is_high_severity(issue_id: Column) -> Column:
        return lookup_by_key("severities", "rated_issue_ids", issue_id) == "High"

    issue_ids_by_metric = {
        "issue_count": F.array_distinct(drop_nulls("packet_issue_ids")),
        "uncited_count": uncited_ids("issue"),
        "uncited_high_count": F.filter(uncited_ids("issue"), is_high_severity),
    }
    outcomes = validated.select(
        "writer",
        status,
        F.when(is_evaluated, F.col("breaches.guardrail")).alias("failed"),
        *(
            F.when(passed, F.size(ids)).otherwise(0).alias(name)
            for name, ids in issue_ids_by_metric.items()
        ),
    )
    return outcomes.groupBy("writer").agg(
        F.count_if(~is_evaluated).alias("skipped_count"),
        F.count_if(is_evaluated).alias("judged_count"),
        F.count_if(status == MALFORMED).alias("unreadable_count"),
        *(
            F.count_if(F.array_contains("failed", guardrail)).alias(
                f"{guardrail}_failures"
            )
            for guardrail in ("reference", "priority", "prose")
        ),
        F.count_if(passed).alias("passed_count"),
        ratio(F.count_if(passed), F.count_if(is_evaluated)).alias("pass_rate"),
        *(F.sum(name).alias(name) for name in issue_ids_by_metric),
        (1 - ratio(F.sum("uncited_count"), F.sum("issue_count"))).alias("cited_share"),
    )
