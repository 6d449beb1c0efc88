"""Tests for error-prone business rules in the marts, using handcrafted rows."""

from __future__ import annotations

import pytest

from tallyhouse.settings import Calendar, Scenario, Settings, Thresholds
from tests.builders import customer, kpi, opportunity, plan_line, posting
from tests.helpers import collect_by_key, collect_sorted_rows


def make_sale_postings(period, revenue, cost, *dimensions) -> list[dict]:
    return [
        posting(period, "Fees", revenue, *dimensions),
        posting(period, "Hosting", -cost, *dimensions),
    ]


def test_pnl_includes_plan_only_months_and_other_postings(model_of):
    model = model_of(
        erp_transactions=[
            *make_sale_postings("2024-01", 100, 40),
            posting("2024-01", "Revaluation", 5),
        ],
        epm_plan=[plan_line("2024-02", "Fees", 100)],
    )
    assert collect_sorted_rows(model.monthly_pnl) == [
        ("2024-01", 2024, 100, -40, 60, 0.6, 0, 65),
        ("2024-02", 2024, 0, 0, 0, None, 0, 0),
    ]


def test_prior_year_lags_12_rows_in_marts_and_12_months_in_measures(model_of):
    periods = Calendar("2023-12", "2025-01").periods
    postings = [posting(period, "Fees", n) for n, period in enumerate(periods, start=1)]
    model = model_of(
        erp_transactions=[row for row in postings if row["period"] != "2024-06"]
    )
    trend = collect_by_key(model.pnl_trend, "period")
    assert "2023-12" not in trend
    assert trend["2024-01"].revenue_3m_average == 1.5
    assert trend["2025-01"].prior_year_revenue == 1
    assert (
        collect_by_key(model.measures(["period"]), "period")["2025-01"].revenue_ly == 2
    )


def test_accuracy_without_forecast_is_null_for_company_and_zero_for_regions(model_of):
    model = model_of(
        crm_customers=[customer("A")],
        erp_transactions=[
            *make_sale_postings("2024-01", 100, 40, "A"),
            *make_sale_postings("2024-02", 100, 40, "A"),
        ],
        crm_opportunities=[opportunity("2024-01", 50, "A")],
    )
    columns = ("period", "forecast_accuracy_pct", "coverage")
    # February has no opportunity, so neither scorecard has a row for it.
    assert collect_sorted_rows(model.executive_kpis, *columns) == [
        ("2024-01", None, None)
    ]
    assert collect_sorted_rows(model.regional_scorecard, *columns) == [
        ("2024-01", 0.0, None)
    ]
    assert set(
        collect_sorted_rows(model.forecast_accuracy, "error_pct", "accuracy_pct")
    ) == {(None, 0.0)}


def test_offsetting_variances_cancel_in_accuracy_but_not_in_forecast_error(model_of):
    model = model_of(
        crm_customers=[customer("A"), customer("B")],
        erp_transactions=[
            posting("2024-01", "Fees", 150, "A"),
            posting("2024-01", "Fees", 50, "B"),
        ],
        epm_plan=[
            plan_line("2024-01", "Fees", 100, customer_id) for customer_id in "AB"
        ],
    )
    assert collect_sorted_rows(model.regional_performance, "error_pct") == [(0.5,)]
    assert set(collect_sorted_rows(model.forecast_accuracy, "accuracy_pct")) == {(1.0,)}


def test_ties_share_rank_without_expanding_top_n(model_of):
    customer_ids = [f"C{n:02d}" for n in range(20)]
    model = model_of(
        crm_customers=list(map(customer, customer_ids)),
        erp_transactions=[
            posting("2024-01", "Fees", 5, customer_id) for customer_id in customer_ids
        ],
    )
    (concentration,) = model.customer_concentration.collect()
    assert concentration[1:6] == pytest.approx((0.05, 0.25, 0.5, 500, 20))
    pareto_rows = collect_sorted_rows(
        model.customer_pareto, "customer_id", "revenue_rank", "cumulative_revenue_share"
    )
    assert pareto_rows == [
        (customer_id, 1, (n + 1) / 20) for n, customer_id in enumerate(customer_ids)
    ]


def test_concentration_does_not_overflow_on_max_amounts(model_of):
    postings = [
        posting("2024-01", "Fees", "9999999999999999.99", customer_id)
        for customer_id in "AB" * 20
    ]
    model = model_of(
        crm_customers=[customer("A"), customer("B")], erp_transactions=postings
    )
    assert collect_sorted_rows(model.customer_concentration, "top_1_share", "hhi") == [
        (0.5, 5_000)
    ]


def test_growth_skips_inactive_years_and_drivers_require_postings(model_of):
    model = model_of(
        crm_customers=[customer("A")],
        erp_transactions=[
            posting("2023-09", "Fees", 0, "A"),
            posting("2025-01", "Fees", 50, "A"),
        ],
        operational_kpis=[
            *[kpi("2025-01", "A", support_tickets=2)] * 2,
            kpi("2025-01", "A", support_tickets=-1),
            kpi("2025-02", "A", support_tickets=40),
        ],
    )
    growth = collect_by_key(model.customer_revenue_growth, "year")[2025]
    assert growth[-3:] == (0, 50, None)
    assert collect_sorted_rows(
        model.operational_drivers, "year", "support_tickets"
    ) == [(2023, None), (2025, 1)]
    assert model.profitability_movers.isEmpty()


def test_bridge_effects_sum_to_margin_change(model_of):
    model = model_of(
        crm_customers=[customer("A", "West"), customer("B", None, None)],
        erp_transactions=[
            *make_sale_postings("2024-01", 100, 20, "A", "P1"),
            *make_sale_postings("2024-01", 100, 60, "B", "P2"),
            *make_sale_postings("2025-01", 100, 30, "A", "P1"),
            *make_sale_postings("2025-01", 300, 210, "B", "P2"),
        ],
    )
    totals_df = model.margin_bridge.groupBy("dimension_type").sum(
        "mix_effect_bps", "rate_effect_bps"
    )
    assert [row[1:] for row in collect_sorted_rows(totals_df)] == [
        pytest.approx((-1_000, -1_000))
    ] * 3


def test_overrun_is_structural_at_four_material_months_in_trailing_six(model_of):
    spent_and_planned = [
        ("1051.05", "1001.00"),
        ("1051.04", "1001.00"),
        (1_010_000, 1_000_000),
        (9_999, 0),
        (200, 100),
        (30_000, 10_000),
        (100, 100),
    ]
    monthly_amounts = list(
        zip(Calendar("2024-09", "2025-03").periods, spent_and_planned)
    )
    model = model_of(
        erp_transactions=[
            posting(period, "Software", f"-{spent}")
            for period, (spent, _) in monthly_amounts
        ],
        epm_plan=[
            plan_line(period, "Software", f"-{planned}")
            for period, (_, planned) in monthly_amounts
        ],
    )
    rows = model.opex_management.orderBy("period").collect()
    assert [row.material for row in rows] == [
        True,
        False,
        True,
        False,
        True,
        True,
        False,
    ]
    assert [row.material_months_6 for row in rows] == [1, 1, 2, 2, 3, 4, 3]
    assert [row.ytd_variance for row in rows[4:]] == [-100, -20_100, -20_100]
    assert collect_sorted_rows(
        model.opex_issues, "issue_id", "severity", "supporting_metric"
    ) == [
        (
            "ISS-OPEX-202502-ENGINEERING-SOFTWARE",
            "High",
            "4 material months in trailing 6",
        )
    ]


def test_issue_thresholds_are_exclusive_and_configurable(model_of):
    tables = {
        "crm_customers": [customer("A", "Far North"), customer("B", None)],
        "erp_transactions": [
            posting(period, "Fees", amount, customer_id)
            for period, amount in (
                ("2024-01", 85),
                ("2024-02", 75),
                ("2024-03", "74.95"),
            )
            for customer_id in "AB"
        ],
        "epm_plan": [
            plan_line(f"2024-0{n}", "Fees", 100, customer_id)
            for n in "123"
            for customer_id in "AB"
        ],
    }
    issues_df = model_of(**tables).forecast_issues
    assert collect_sorted_rows(
        issues_df, "issue_id", "severity", "supporting_metric"
    ) == [
        ("ISS-FORECAST-202402-FAR NORTH", "Medium", "Bias -25.0%"),
        ("ISS-FORECAST-202403-FAR NORTH", "High", "Bias -25.1%"),
    ]
    strict_settings = Settings(thresholds=Thresholds(min_forecast_accuracy=0.99))
    actual = collect_sorted_rows(
        model_of(strict_settings, **tables).forecast_issues, "severity", "threshold"
    )
    assert actual == [("High", 0.99)] * 3


def test_margin_drop_at_threshold_changes_segment_but_raises_no_issue(model_of):
    model = model_of(
        Settings(thresholds=Thresholds(customer_margin_drop_bps=2_500)),
        crm_customers=[customer("A"), customer("B")],
        erp_transactions=[
            *make_sale_postings("2024-01", 100, 50, "A"),
            *make_sale_postings("2025-01", 100, 75, "A"),
            *make_sale_postings("2025-01", 100, 10, "B"),
        ],
    )
    portfolio_row = collect_by_key(model.customer_portfolio, "year", "customer_id")[
        2025, "A"
    ]
    assert portfolio_row.profitability_segment == "High Revenue / Deteriorating Margin"
    assert model.customer_issues.isEmpty()


def test_scenarios_use_latest_year_as_baseline_even_if_incomplete(model_of):
    model = model_of(
        Settings(scenarios=(Scenario("Boom", 1, 1.0, 0.25, 0.5),)),
        erp_transactions=[
            *make_sale_postings("2024-12", 900, 0),
            *make_sale_postings("2025-01", 100, 50),
            posting("2025-01", "Software", -20),
        ],
    )
    assert collect_sorted_rows(model.scenario_analysis) == [
        ("Boom", 1, 2025, 100, 0.5, -20, 200, 0.75, -30, 150, 120)
    ]
