"""Guardrails for generated commentary.

A writer may cite only ids in its packet, may not change an issue's severity, and may not make
numeric or causal claims in free text. The checks work on any draft, even a malformed one.
Each is an array column, so they can all run in a single pass and only violations are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.commentary.field_rules import PRIORITIES
from tallyhouse.commentary.packets import join_packet_fields
from tallyhouse.functions.arrays import (
    lookup_by_key,
    or_empty,
    drop_nulls,
    find_duplicates,
)
from tallyhouse.functions.text import first_matching_label

# Phrases that indicate a causal claim.
CAUSAL_PHRASES = (
    "caused",
    "causes",
    "causing",
    "because of",
    "due to",
    "led to",
    "resulted in",
    "driven by",
    "responsible for",
)
# Match any Unicode digit that is not part of a label such as Q4 or Tier-2.
NUMERIC_CLAIM = r"(?<![A-Za-z_-])-?\p{Nd}"
# Match the left boundary explicitly, since a lookbehind sees only half of a surrogate pair.
CAUSAL_CLAIM = (
    rf"(?:\A|[^\p{{L}}\p{{N}}_])(?i:{'|'.join(CAUSAL_PHRASES)})(?![\p{{L}}\p{{N}}_])"
)

_DRAFT_TEXT_LIST_FIELDS = (
    "unresolved_questions",
    "recommended_actions",
    "confidence_notes",
)
_INSIGHT_TEXT_FIELDS = ("title", "summary", "business_implication")


def citable_ids() -> dict[str, Column]:
    """Return the packet columns required by :func:`reference_violations`."""
    return {
        "packet_issue_ids": F.col("issues.issue_id"),
        "packet_evidence_ids": F.col("evidence.evidence_id"),
        "packet_entity_ids": F.array_union("issues.entity_id", "evidence.entity_id"),
    }


def issue_severities() -> dict[str, Column]:
    """Return the issue id and severity columns required by :func:`priority_violations`.

    The arrays are reversed so that the last occurrence of a duplicate id takes precedence.
    """
    return {
        "rated_issue_ids": F.reverse("issues.issue_id"),
        "severities": F.reverse("issues.severity"),
    }


def reference_violations() -> Column:
    """A draft's citations that its packet lacks, repeated insight ids and baseless insights."""

    def build_violations(
        insight_no: Column, violation: str, references: Column
    ) -> Column:
        return F.transform(
            references,
            lambda reference: F.struct(
                insight_no.alias("insight_no"),
                F.lit(violation).alias("violation"),
                reference.alias("reference"),
            ),
        )

    def find_unknown_ids(cited_ids: Column, kind: str) -> Column:
        return F.array_except(drop_nulls(cited_ids), or_empty(f"packet_{kind}_ids"))

    def check_insight(insight: Column, insight_no: Column) -> Column:
        return F.concat(
            *(
                build_violations(
                    insight_no,
                    f"unknown_{kind}",
                    find_unknown_ids(insight[f"{kind}_ids"], kind),
                )
                for kind in ("issue", "evidence", "entity")
            )
        )

    is_ungrounded = (F.size(or_empty("packet_issue_ids")) == 0) & (
        F.array_size("top_insights") > 0
    )
    draft_level = F.lit(0)
    return F.concat(
        F.flatten(_map_insights(check_insight)),
        build_violations(
            draft_level,
            "unknown_fact",
            find_unknown_ids(F.col("known_facts"), "evidence"),
        ),
        build_violations(
            draft_level,
            "duplicate_insight",
            find_duplicates(F.col("top_insights.insight_id")),
        ),
        build_violations(
            draft_level,
            "no_priority_issues",
            drop_nulls(F.array(F.when(is_ungrounded, ""))),
        ),
    )


def uncited_ids(kind: str) -> Column:
    """Return the packet's ``issue`` or ``evidence`` ids that the draft does not cite."""
    cited_ids = F.flatten(
        _map_insights(lambda insight, _: or_empty(insight[f"{kind}_ids"]))
    )
    if kind == "evidence":
        cited_ids = F.concat(cited_ids, or_empty("known_facts"))
    return F.array_except(drop_nulls(f"packet_{kind}_ids"), cited_ids)


def priority_violations() -> Column:
    """Find insights ranked below their most severe issue, or ranked high without a High issue."""

    def build_comparison(insight: Column, insight_no: Column) -> Column:
        severities = F.transform(
            insight["issue_ids"],
            lambda issue_id: lookup_by_key("severities", "rated_issue_ids", issue_id),
        )
        required_priority = first_matching_label(
            {
                priority: F.array_contains(severities, priority.title())
                for priority in PRIORITIES
            }
        )
        return F.struct(
            insight_no.alias("insight_no"),
            insight["insight_id"].alias("insight_id"),
            insight["priority"].alias("priority"),
            required_priority.alias("required_priority"),
        )

    def with_violation(comparison: Column) -> Column:
        actual_rank, required_rank = (
            F.nullifzero(F.array_position(F.lit(list(PRIORITIES)), comparison[name]))
            for name in ("priority", "required_priority")
        )
        violation = first_matching_label(
            {
                "downgrade": actual_rank > required_rank,
                "upgrade": (actual_rank == 1) & (required_rank > 1),
            }
        )
        return comparison.withField("violation", violation)

    results = F.transform(_map_insights(build_comparison), with_violation)
    return F.filter(results, lambda result: result["violation"].isNotNull())


def draft_text_fields() -> Column:
    """Return all free-text values in a draft, each with its field name and position."""

    def build_entry(
        field: str, insight_no: Column, item_no: Column, text: Column
    ) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            insight_no.alias("insight_no"),
            item_no.alias("item_no"),
            text.alias("text"),
        )

    def build_entries(field: str, insight_no: Column, texts: Column) -> Column:
        return F.transform(
            or_empty(texts), lambda text, i: build_entry(field, insight_no, i + 1, text)
        )

    def build_insight_entries(insight: Column, insight_no: Column) -> Column:
        return F.concat(
            F.array(
                *(
                    build_entry(field, insight_no, zero, insight[field])
                    for field in _INSIGHT_TEXT_FIELDS
                )
            ),
            build_entries(
                "recommended_follow_up", insight_no, insight["recommended_follow_up"]
            ),
        )

    zero = F.lit(0)
    return F.concat(
        F.array(
            build_entry("executive_summary", zero, zero, F.col("executive_summary"))
        ),
        *(
            build_entries(field, zero, F.col(field))
            for field in _DRAFT_TEXT_LIST_FIELDS
        ),
        F.flatten(_map_insights(build_insight_entries)),
    )


def detect_claims(text: Column) -> dict[str, Column]:
    """Return the ``numeric_claim`` and ``causal_claim`` flags for the text."""
    # Most texts have neither, and a simple prefilter takes half the time of the full patterns.
    has_phrase = reduce(
        or_, (F.lower(text).contains(phrase) for phrase in CAUSAL_PHRASES)
    )
    return {
        "numeric_claim": text.rlike(r"\p{Nd}") & text.rlike(NUMERIC_CLAIM),
        "causal_claim": has_phrase & text.rlike(CAUSAL_CLAIM),
    }


def with_claim_flags(drafts: DataFrame) -> DataFrame:
    """Add draft-level :func:`detect_claims` flags. No claim can span a line break."""
    with_text = drafts.withColumn(
        "_prose", F.array_join(draft_text_fields()["text"], "\n")
    )
    return with_text.withColumns(detect_claims(F.col("_prose"))).drop("_prose")


def check_references(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Return distinct :func:`reference_violations` as rows. A missing packet counts as empty."""
    return _explode_violations(
        join_packet_fields(drafts, packets, citable_ids()), reference_violations()
    )


def check_priorities(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Return distinct :func:`priority_violations` as rows."""
    return _explode_violations(
        join_packet_fields(drafts, packets, issue_severities()), priority_violations()
    )


def check_prose(drafts: DataFrame) -> DataFrame:
    """Return one row per text with a numeric or causal claim in each distinct draft."""
    texts = drafts.select("draft_id", F.inline(draft_text_fields())).withColumns(
        detect_claims(F.col("text"))
    )
    return texts.filter("numeric_claim OR causal_claim").drop("text").distinct()


def _map_insights(func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each insight and its 1-based position."""
    return F.transform(
        or_empty("top_insights"), lambda insight, i: func(insight, i + 1)
    )


def _explode_violations(drafts: DataFrame, violations: Column) -> DataFrame:
    return drafts.select("draft_id", F.inline(violations)).distinct()
