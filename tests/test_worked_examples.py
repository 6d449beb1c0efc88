"""Tests that compare reports on a small dataset with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.modelling.run_rate import revenue_run_rate
from tallyhouse.plans import reports
from tallyhouse.plans.rolling_forecast import forecast_vintage_accuracy
from tests.builders import (
    customer,
    kpi,
    opportunity,
    plan_line,
    posting,
    revision,
    write_tables,
)
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    """Write sample extracts and return their folder.

    Customers A and B tie in January, and February has no postings. Customer C has a null
    region and has costs but no revenue.
    """
    duplicate = posting("2024-01", "Fees", 100, "A", "P1")
    rejected = posting("2024-13", "Fees", 7)
    return write_tables(
        tmp_path_factory.mktemp("books"),
        crm_customers=[customer("A"), customer("B"), customer("C", region=None)],
        erp_transactions=[
            *(duplicate, duplicate, rejected, rejected),
            posting("2024-01", "Hosting", -40, "A", "P1"),
            posting("2024-01", "Fees", 60, "B", "P2"),
            posting("2024-01", "Hosting", -10, "C", "P1"),
            posting("2024-01", "Software", -30, vendor="Acme"),
            posting("2024-01", "Software", -10, department="Sales", vendor="ACME"),
            posting("2024-03", "Fees", 40, "A", "P1"),
            posting("2024-03", "Software", None, "ghost"),
            posting("2025-11", "Fees", 100, "B", "P2"),
            posting("2025-11", "Hosting", -7, "B", "P2"),
        ],
        epm_plan=[
            plan_line("2024-01", "Fees", 150, "A", "P1"),
            plan_line("2024-01", "Fees", -30, "A", "P1"),
            plan_line("2024-01", "Fees", 80, "B", "P2"),
            plan_line("2024-01", "Fees", -50, "C", "P1"),
            plan_line("2024-01", "Fees", 128, "A", "P1", scenario_version="Budget"),
            plan_line("2024-01", "Software", -20),
        ],
        crm_opportunities=[
            opportunity("2024-01", 120, "A"),
            opportunity("2024-01", 40, "B", probability=None, stage="Lead"),
            opportunity("2024-03", 60, "A", created_date=date(2024, 1, 9)),
        ],
        operational_kpis=[
            kpi("2024-01", "A", support_tickets=3),
            kpi("2024-02", "A", support_tickets=50),
        ],
        plan_revisions=[
            revision(1, 31, "2024-03", 99, customer_id="A", product_id="P1"),
            revision(2, 31, "2024-03", 50, customer_id="A", product_id="P1"),
            revision(3, 1, "2024-03", None, submitted_at=datetime(2023, 12, 1)),
            revision(4, 2, "2024-03", 5, withdrawn=True),
        ],
    )


REVENUE = "Revenue"
COST = "Cost of Revenue"
EXPENSE = "Operating Expense"
# Test cases as (report function, SQL filter, expected rows).
EXAMPLES = [
    (
        reports.actual_vs_forecast,
        "period < '2025'",
        [
            ("2024-01", REVENUE, 160, 150, 10, 10 / 250),
            ("2024-01", COST, -50, 0, -50, None),
            ("2024-01", EXPENSE, -40, -20, -20, -1.0),
            ("2024-03", REVENUE, 40, 0, 40, None),
            ("2024-03", EXPENSE, 0, 0, 0, None),
        ],
    ),
    (
        reports.actual_vs_budget,
        "period = '2024-01'",
        [
            ("2024-01", REVENUE, 160, 128, 32, 0.25),
            ("2024-01", COST, -50, 0, -50, None),
            ("2024-01", EXPENSE, -40, 0, -40, None),
        ],
    ),
    (
        reports.revenue_variance_flags,
        "period < '2025'",
        [
            ("2024-01", "Budget", 160, 128, 32, 0.25, True),
            ("2024-01", "Forecast", 160, 150, 10, 1 / 15, True),
            ("2024-03", "Budget", 40, 0, 40, None, True),
            ("2024-03", "Forecast", 40, 0, 40, None, True),
        ],
    ),
    (
        reports.product_revenue_mix,
        "true",
        [
            (2024, "Core", "Recurring", 140, 0.7, None),
            (2024, "Care & Co", "Care", 60, 0.3, None),
            (2025, "Care & Co", "Care", 100, 1.0, 40),
        ],
    ),
    (
        reports.coverage_trend,
        "true",
        [
            ("2024-01", 160, 60, 160, 0.375, 0.375, None),
            ("2024-03", 60, 30, 40, 0.75, 0.5625, None),
        ],
    ),
    (
        reports.forecast_error_trend,
        "true",
        [
            ("2024-01", None, 0, -50, 1.0, 1.0, None),
            ("2024-01", "West", 160, 200, 0.2, 0.2, None),
            ("2024-03", "West", 40, 0, None, 0.2, None),
            ("2025-11", "West", 100, 0, None, 0.2, None),
        ],
    ),
    (
        reports.department_opex_variance,
        "true",
        [
            ("2024-01", "Engineering", "Software", -30, 0, -20, -10, -0.5, -10, 1),
            ("2024-01", "Sales", "Software", -10, 0, 0, -10, None, -10, 1),
            ("2024-03", "Engineering", "Software", 0, 0, 0, 0, None, -10, 1),
        ],
    ),
    (
        reports.customer_margin_trend,
        "customer_id <> 'B'",
        [
            ("2024-01", "A", "Firm A", 100, 60, 0.6, 0.6, None),
            ("2024-03", "A", "Firm A", 40, 40, 1.0, 0.8, None),
            ("2024-01", "C", "Firm C", 0, -10, None, None, None),
        ],
    ),
    (
        reports.customer_profit_ranking,
        "year = 2024",
        [
            (2024, "A", "Firm A", "Growth", "West", 140, -40, 100, 5 / 7, 3, None, 1),
            (2024, "B", "Firm B", "Growth", "West", 60, 0, 60, 1.0, None, None, 2),
            (2024, "C", "Firm C", "Growth", None, 0, -10, -10, None, None, None, 3),
        ],
    ),
    (
        reports.opportunity_stages,
        "true",
        [
            ("2024-01", "West", "Quoted", 120, 60, 160, 60, 0.75, 200, 0.3, None, None),
            ("2024-01", "West", "Lead", 40, 0, 160, 60, 0.25, 200, 0.3, None, None),
            ("2024-03", "West", "Quoted", 60, 30, 60, 30, 1.0, 0, None, -0.5, -0.5),
        ],
    ),
    (
        reports.variance_drivers,
        "true",
        [
            ("2024-01", "West", 1, "A", 100, 120, 20, 0.5),
            ("2024-01", "West", 2, "B", 60, 80, 20, 0.5),
        ],
    ),
    (
        reports.threshold_sensitivity,
        "rank_limit = 10 AND drop_bps > 250",
        [
            (2024, 500, 10, 0, 0, 0.0),
            (2024, 1000, 10, 0, 0, 0.0),
            (2025, 500, 10, 1, 100, 1.0),
            (2025, 1000, 10, 0, 0, 0.0),
        ],
    ),
    (
        reports.measures_cube,
        "grouped_by IN ('total', 'region')",
        [
            ("total", None, None, None, None, None, 300, 243, 203, 0.81, 75, 73, 2),
            (
                "region",
                None,
                "West",
                None,
                None,
                None,
                300,
                253,
                253,
                253 / 300,
                125,
                53,
                2,
            ),
            ("region", None, None, None, None, None, 0, -10, -50, None, -50, 20, 0),
        ],
    ),
    (
        reports.measures_by_created_month,
        "period = '2023-08' OR period BETWEEN '2024-01' AND '2024-03'",
        [
            ("2023-08", "P1", 2, 160, 60, 0, 0, 0, 60),
            ("2024-01", "P1", 1, 60, 30, 2, 160, 60, 30),
            ("2024-02", "P1", 0, 0, 0, 0, 0, 0, 30),
            ("2024-03", "P1", 0, 0, 0, 1, 60, 30, 0),
        ],
    ),
    (
        forecast_vintage_accuracy,
        "true",
        [("2024-03", 30, 1, 50, 40, 0.2, -0.2), ("2024-03", 90, 1, 0, 0, None, None)],
    ),
    (revenue_run_rate, "customer_id = 'C'", []),
    (
        reports.key_uniqueness,
        "table_name IN ('erp_transactions', 'epm_plan')",
        [("erp_transactions", 13, 11, 11, 2, 0, 2), ("epm_plan", 6, 6, 5, 1, 1, 2)],
    ),
    (
        reports.orphan_references,
        "true",
        [
            ("erp_transactions", "period", "2024-13", 1, 7),
            ("erp_transactions", "customer_id", "ghost", 1, 0),
        ],
    ),
    (
        reports.load_rejections,
        "true",
        [("erp_transactions", "unknown_period", 2, 1, 7)],
    ),
    (
        reports.approx_top_counterparties,
        "year = 2024",
        [
            (2024, "customer", "A", 0.7, 200),
            (2024, "customer", "B", 0.3, 200),
            (2024, "vendor", "Acme", 0.75, 40),
            (2024, "vendor", "ACME", 0.25, 40),
        ],
    ),
]


@pytest.mark.parametrize(
    "report, looked_at, expected", EXAMPLES, ids=[e[0].__name__ for e in EXAMPLES]
)
def test_report_matches_hand_calculated_rows(spark, books, report, looked_at, expected):
    assert_same_rows(report(spark, books).filter(looked_at).collect(), expected)


def test_run_rate_smooths_over_month_without_billing(spark, folder_of):
    postings = [
        posting("2025-10", "Fees", 100, "A"),
        posting("2025-12", "Fees", 50, "A"),
    ]
    folder = folder_of(crm_customers=[customer("A")], erp_transactions=postings)
    # Monthly (level, trend): (100, 0) -> (60, -4) -> (53.6, -4.24).
    expected = [("A", "2025-10", 3, 53.6, 3 * 53.6 - 6 * 4.24)]
    assert_same_rows(revenue_run_rate(spark, folder).collect(), expected)
