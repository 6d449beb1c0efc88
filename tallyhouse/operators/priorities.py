"""Score management issues and select the top priorities for executive reporting.

A score is a simple sum of named components, which keeps the ranking explainable.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import matching_labels, round_half_up, surround
from tallyhouse.operators import issues as kinds
from tallyhouse.operators.ranking import top_n_per_group

MAX_PRIORITY_ISSUES = 12

# Scoring weights.
SEVERITY_POINTS = {"High": 60, "Medium": 35, "Low": 15}
TYPE_POINTS = {
    kinds.COVERAGE.name: 14,
    kinds.FORECAST.name: 13,
    kinds.MARGIN.name: 12,
    kinds.CUSTOMER.name: 10,
    kinds.OPEX.name: 9,
    kinds.CONCENTRATION.name: 7,
}
OTHER_TYPE_POINTS = 5
FULL_BREACH_POINTS = 20
FORWARD_LOOKING_POINTS = 8
COMPANY_WIDE_POINTS = 6
POINTS_PER_MATERIAL_MONTH = 2


def score_issues(issues: DataFrame) -> DataFrame:
    """Add each issue's score, the reasons for it and the minimum priority commentary may assign.

    Issues without a known severity, or without a finite value and threshold, are filtered out.
    """
    value = F.col("actual_value")
    threshold = F.col("threshold")
    severity = F.col("severity")
    valid_issues = issues.filter(
        severity.isin(*SEVERITY_POINTS)
        & (F.abs(value) <= sys.float_info.max)
        & (F.abs(threshold) <= sys.float_info.max)
    )

    issue_type = F.col("issue_type")
    breach_ratio = F.abs(value - threshold) / F.greatest(F.abs(threshold), F.lit(1e-9))
    material_months = _extract_supporting_number(
        kinds.OPEX, "(?<![0-9])([0-9]++) material months"
    )
    revenue_rank = _extract_supporting_number(kinds.CUSTOMER, "Revenue rank ([0-9]+)")
    # Additional points by reason; null where the reason does not apply.
    components = {
        "material threshold breach": FULL_BREACH_POINTS
        * F.least(breach_ratio, F.lit(1)),
        "forward-looking relevance": F.when(
            issue_type.isin(kinds.COVERAGE.name, kinds.FORECAST.name),
            FORWARD_LOOKING_POINTS,
        ),
        "company-wide impact": F.when(
            F.col("entity_type") == "Company", COMPANY_WIDE_POINTS
        ),
        "persistent trailing-period breach": (
            POINTS_PER_MATERIAL_MONTH
            * F.when(material_months > 6, 6).otherwise(material_months)
        ),
        "revenue concentration relevance": F.when(revenue_rank > 11, 0).otherwise(
            11 - revenue_rank
        ),
    }
    base_score = _lookup_value(severity, SEVERITY_POINTS) + F.coalesce(
        _lookup_value(issue_type, TYPE_POINTS), F.lit(OTHER_TYPE_POINTS)
    )
    score = sum(map(F.zeroifnull, components.values()), base_score)
    minimum_priority = _lookup_value(
        severity, {name: name.lower() for name in SEVERITY_POINTS}
    )
    reasons = F.array_prepend(
        matching_labels(
            {reason: points.isNotNull() for reason, points in components.items()}
        ),
        surround("", minimum_priority, " deterministic severity"),
    )
    return valid_issues.withColumns(
        {
            "priority_score": round_half_up(score, 3).cast("double"),
            "priority_reasons": reasons,
            "minimum_priority": minimum_priority,
        }
    )


def select_priorities(
    scored_issues: DataFrame, within: Sequence[str], limit: int = MAX_PRIORITY_ISSUES
) -> DataFrame:
    """Return up to ``limit`` priority issues from each group's latest period, ranked by score.

    The highest-scoring issue of each type is selected first, so one noisy rule cannot dominate
    the result. Both steps are top-k selections, which never shuffle a whole large group to one task.
    """
    score_order = [F.desc("priority_score"), "issue_id"]
    candidates = top_n_per_group(
        scored_issues, [*within, "period", "issue_type"], score_order, limit
    )
    candidates = candidates.withColumn("type_leader", F.col("position") == 1)
    selected_issues = top_n_per_group(
        candidates,
        within,
        [F.desc("period"), F.desc("type_leader"), *score_order],
        limit,
    )
    window = Window.partitionBy(*within)
    return (
        selected_issues.withColumn("latest", F.max("period").over(window))
        .filter("period = latest")
        .withColumn("priority_rank", F.row_number().over(window.orderBy(*score_order)))
        .drop("position", "latest")
    )


def _lookup_value(key: Column, mapping: dict) -> Column:
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def _extract_supporting_number(issue_type: kinds.IssueType, pattern: str) -> Column:
    """Extract a number of any length from ``supporting_metric`` for issues of the given type."""
    digits = F.regexp_extract("supporting_metric", pattern, 1)
    return F.when(
        (F.col("issue_type") == issue_type.name) & (digits != ""), digits.cast("double")
    )
