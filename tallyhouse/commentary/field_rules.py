"""Field validation for commentary drafts: required fields and allowed values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import matching_labels
from tallyhouse.sources import schemas

PRIORITIES = ("high", "medium", "low")
CATEGORIES = (
    "margin",
    "customer",
    "forecast",
    "pipeline",
    "opex",
    "concentration",
    "cross-functional",
)

# Inclusive bounds on text length (in code points) and list size.
TEXT_LENGTHS = {
    "executive_summary": (20, 700),
    "title": (5, 120),
    "summary": (15, 500),
    "business_implication": (10, 400),
}
LIST_SIZES = {
    "top_insights": (0, 8),
    "known_facts": (0, 15),
    "unresolved_questions": (0, 10),
    "recommended_actions": (0, 10),
    "confidence_notes": (1, 8),
    "issue_ids": (1, 6),
    "evidence_ids": (1, 10),
    "entity_ids": (0, 10),
    "recommended_follow_up": (1, 4),
}


def _has_no_duplicates(ids: Column) -> Column:
    return F.array_size(ids) == F.array_size(F.array_distinct(ids))


def is_evidence_id(text: Column) -> Column:
    return (text != "") & (text == F.upper(text)) & ~text.contains(" ")


_CONTENT_RULES: dict[str, Callable[[Column], Column]] = {
    "known_facts": lambda facts: F.forall(facts, is_evidence_id),
    "insight_id": lambda text: text.rlike(r"\AAI-[A-Z0-9-]+\z"),
    "priority": lambda text: text.isin(*PRIORITIES),
    "category": lambda text: text.isin(*CATEGORIES),
    "issue_ids": _has_no_duplicates,
    "evidence_ids": _has_no_duplicates,
    "entity_ids": _has_no_duplicates,
}
_OPTIONAL_FIELDS = {"entity_ids"}


def invalid_fields() -> Column:
    """Return the sorted names of a draft's invalid fields, including nested insight fields."""

    def is_invalid_in_any_insight(name: str) -> Column:
        return F.exists(
            "top_insights",
            lambda insight: insight.isNotNull() & _is_invalid(name, insight[name]),
        )

    checks = {name: _is_invalid(name, F.col(name)) for name in schemas.COMMENTARY.names}
    checks |= {name: is_invalid_in_any_insight(name) for name in schemas.INSIGHT.names}
    return matching_labels(dict(sorted(checks.items())))


def check_fields(drafts: DataFrame) -> DataFrame:
    """Return one validation result per distinct draft, deduplicating last to avoid shuffling text."""
    results = drafts.select(
        "draft_id", invalid_fields().alias("broken_fields")
    ).distinct()
    is_valid = F.size("broken_fields") == 0
    return results.select("draft_id", is_valid.alias("valid"), "broken_fields")


def _is_invalid(name: str, value: Column) -> Column:
    is_valid = value.isNotNull()
    if name in TEXT_LENGTHS:
        is_valid &= F.length(value).between(*TEXT_LENGTHS[name])
    if name in LIST_SIZES:
        is_valid &= F.array_size(value).between(*LIST_SIZES[name]) & F.forall(
            value, F.isnotnull
        )
    if name in _CONTENT_RULES:
        is_valid &= _CONTENT_RULES[name](value)
    return value.isNotNull() & ~is_valid if name in _OPTIONAL_FIELDS else ~is_valid
