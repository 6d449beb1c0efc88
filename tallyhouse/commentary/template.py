"""Template-based commentary, built as a column expression over a packet's issues and evidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.commentary.field_rules import LIST_SIZES, PRIORITIES, is_evidence_id
from tallyhouse.functions.arrays import last_per_key, or_empty, drop_nulls

_MAX_LIST_SIZES = {name: max_size for name, (_, max_size) in LIST_SIZES.items()}


def build_template_commentary() -> Column:
    """Build commentary that cites issues by descending severity, up to the format's insight limit.

    Each insight takes the priority of its first issue and cites evidence for its issues' entities.
    """

    def severity_rank(issue: Column) -> Column:
        severities = F.lit([priority.title() for priority in PRIORITIES])
        position = F.nullifzero(F.array_position(severities, issue["severity"])).cast(
            "int"
        )
        return F.coalesce(position, F.lit(len(PRIORITIES))).alias("rank")

    def build_insights(ranked: Column) -> Column:
        chunk_size = _MAX_LIST_SIZES["issue_ids"]
        starts = F.lit(
            list(range(1, chunk_size * _MAX_LIST_SIZES["top_insights"], chunk_size))
        )
        valid_starts = F.filter(
            starts, lambda start: (start <= F.size(ranked)) & (F.size(evidence_ids) > 0)
        )
        return F.transform(
            valid_starts,
            lambda start, i: _build_insight(F.slice(ranked, start, chunk_size), i + 1),
        )

    evidence_ids = F.array_distinct(drop_nulls("evidence.evidence_id"))
    issues = F.transform(
        last_per_key(or_empty("issues"), "issue_id"),
        lambda issue: F.struct(
            severity_rank(issue),
            *(issue[name].alias(name) for name in ("issue_id", "entity_id")),
        ),
    )
    return _build_struct(
        executive_summary="The verified data shows open issues, listed from the severest down.",
        top_insights=F.transform(F.array(F.sort_array(issues)), build_insights)[0],
        known_facts=F.slice(
            F.filter(evidence_ids, is_evidence_id), 1, _MAX_LIST_SIZES["known_facts"]
        ),
        unresolved_questions=["Which of these conditions will last into next month?"],
        recommended_actions=["Give every open issue an owner and a review date."],
        confidence_notes=["The wording comes from a template and interprets nothing."],
    )


def _build_insight(issues: Column, insight_no: Column) -> Column:
    priority = F.element_at(F.lit(list(PRIORITIES)), issues[0]["rank"])
    entity_ids = F.array_distinct(drop_nulls(issues["entity_id"]))
    evidence = F.filter(
        "evidence", lambda item: F.array_contains(entity_ids, item["entity_id"])
    )
    related_ids = drop_nulls(evidence["evidence_id"])
    cited_ids = F.when(F.size(related_ids) > 0, related_ids).otherwise(
        drop_nulls("evidence.evidence_id")
    )
    return _build_struct(
        insight_id=F.concat(F.lit("AI-"), insight_no),
        title=F.concat(F.initcap(priority), F.lit("-priority issues await review")),
        priority=priority,
        category="cross-functional",
        summary="The cited issues lie outside the limits that finance has set.",
        issue_ids=issues["issue_id"],
        evidence_ids=F.slice(
            F.array_distinct(cited_ids), 1, _MAX_LIST_SIZES["evidence_ids"]
        ),
        entity_ids=entity_ids,
        business_implication="Results may keep departing from plan while they stay open.",
        recommended_follow_up=[
            "Go through the cited evidence with each issue's owner."
        ],
    )


def _build_struct(**fields: object) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
