from __future__ import annotations

from tallyhouse.plans import reports
from tests.builders import unit_issue
from tests.helpers import collect_by_key, collect_sorted_rows

OVERRUN = "Structural OpEx Overrun"
EROSION = "Customer Profitability Deterioration"


def test_priority_score_is_sum_of_components(spark, folder_of):
    issues = [
        unit_issue(
            "a",
            "Pipeline Coverage Weakness",
            "High",
            entity_type="Company",
            threshold=0.0,
        ),
        unit_issue("b", OVERRUN, supporting_metric="9" * 40 + " material months"),
        unit_issue(
            "c", EROSION, "Low", supporting_metric="Revenue rank 12, Revenue rank 1"
        ),
        unit_issue("d", "Novel", actual_value=-10_000.25, threshold=-10_000.0),
        unit_issue("lower-case severity", severity="high"),
        unit_issue("not a number", actual_value=float("nan")),
    ]
    scored = collect_by_key(
        reports.issue_scores(spark, folder_of(unit_issues=issues * 2)), "issue_id"
    )
    assert {issue_id: row.priority_score for issue_id, row in scored.items()} == {
        "a": 60 + 14 + 20 + 8 + 6,
        "b": 35 + 9 + 12,
        "c": 15 + 10,
        "d": 40.001,
    }
    assert scored["c"].priority_reasons == [
        "low deterministic severity",
        "material threshold breach",
        "revenue concentration relevance",
    ]


def test_top_issue_per_type_is_retained_and_ranked_by_score(spark, folder_of):
    issues = [
        *(unit_issue(f"loud-{n:02d}", severity="High") for n in range(20)),
        unit_issue("quiet", OVERRUN, "Low"),
        unit_issue("old", EROSION, "High", period="2025-11"),
        unit_issue("unscored", period="2026-01", threshold=None),
        unit_issue("behind", unit_id=2, period="2025-01"),
    ]
    priorities_df = reports.issue_priorities(spark, folder_of(unit_issues=issues))
    assert collect_sorted_rows(
        priorities_df, "unit_id", "priority_rank", "issue_id", "type_leader"
    ) == [
        *((1, n + 1, f"loud-{n:02d}", n == 0) for n in range(11)),
        (1, 12, "quiet", True),
        (2, 1, "behind", True),
    ]
