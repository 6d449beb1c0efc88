from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.ledger import GRAIN_KEYS
from tallyhouse.operators.master_data import ChartOfAccounts
from tallyhouse.plans.model import FinanceModel
from tallyhouse.plans.warehouse import StoredMarts
from tallyhouse.session import session_conf
from tallyhouse.sources.extracts import Extracts
from tests.builders import customer, plan_line, posting
from tests.helpers import LARGE_DATA_CONF, collect_sorted_rows


def test_finance_monthly_matches_null_keys_and_keeps_unmatched_rows(model_of):
    duplicate = posting("2024-01", "Fees", 10, "A")
    model = model_of(
        crm_customers=[customer("A")],
        erp_transactions=[
            duplicate,
            duplicate,
            posting("2024-01", "Fees", 1),
            posting("2024-01", "Fees", 2, "unlisted", "unlisted"),
        ],
        epm_plan=[
            plan_line("2024-01", "Fees", 4, "a"),
            plan_line("2024-01", "Fees", 4, "a"),
            plan_line("2024-01", "Fees", 4, "b"),
            plan_line("2024-02", "Fees", 7, scenario_version="Stretch"),
        ],
    )
    actual = collect_sorted_rows(
        model.finance_monthly,
        "period",
        "customer_id",
        "actual_amount",
        "forecast_amount",
    )
    assert actual == [
        ("2024-01", "A", 10, 0),
        ("2024-01", None, 3, 8),
        ("2024-02", None, 0, 0),
    ]


def test_reading_plan_amounts_raises_when_disabled(extracts_of):
    extracts = extracts_of(
        erp_transactions=[posting("2024-01", "Fees", 1)],
        epm_plan=[plan_line("2024-02", "Fees", 2)],
    )
    monthly_df = FinanceModel(extracts, plan_amounts=False).company_months
    assert collect_sorted_rows(monthly_df, "period", "revenue") == [
        ("2024-01", 1),
        ("2024-02", 0),
    ]
    with pytest.raises(PySparkException, match="without plan amounts"):
        collect_sorted_rows(monthly_df, "forecast_revenue")


def test_rejected_rows_report_first_matching_reason(model_of):
    model = model_of(
        erp_transactions=[posting("2024-01", "Fees", 1)],
        epm_plan=[
            plan_line("2024-01", "Fees", 1),
            *[plan_line("2024-13", "Fees", 2, department=None)] * 2,
            plan_line("2024-01", "Fees", 3, department="sales"),
            plan_line("2024-01", "Never posted", 4),
        ],
    )
    assert collect_sorted_rows(
        model.master.rejected("epm_plan"), "forecast_amount", "reason", "copies"
    ) == [
        (2, "unknown_period", 2),
        (3, "unknown_department", 1),
        (4, "unknown_account", 1),
    ]


@pytest.mark.parametrize("max_inline", [1_000, 1])
def test_account_uses_min_category_regardless_of_chart_size(
    spark, extracts_of, max_inline
):
    postings = [
        posting("2024-01", "Fees", 1),
        posting("2024-01", "Hosting", 1, account_category="Revenue"),
        posting("no month", "Hosting", 1),
    ]
    chart = ChartOfAccounts(
        extracts_of(erp_transactions=postings)["erp_transactions"], max_inline
    )
    accounts_df = spark.sql("VALUES ('Fees'), ('Hosting'), ('Rent') t(account)")
    categories = dict(chart.categorise(accounts_df).collect())
    assert categories == {"Fees": "Revenue", "Hosting": "COGS", "Rent": None}
    assert collect_sorted_rows(chart.accounts) == [
        ("Fees", "Revenue", 1),
        ("Hosting", "COGS", 2),
    ]


@pytest.fixture(scope="module")
def stored_ledger(spark, messy_folder):
    return StoredMarts.begin(spark, messy_folder).ledger


@pytest.mark.parametrize(
    "by",
    [
        (),
        GRAIN_KEYS,
        ("year", "functional_group", "revenue_stream", "segment", "has_customer"),
    ],
)
@pytest.mark.parametrize("posted_only", [False, True])
def test_totals_match_across_execution_paths(
    spark, messy_folder, stored_ledger, by, posted_only
):
    direct_ledger = FinanceModel(Extracts(spark, messy_folder)).ledger
    expected = collect_sorted_rows(stored_ledger.totals(*by, posted_only=posted_only))
    assert (
        collect_sorted_rows(direct_ledger.totals(*by, posted_only=posted_only))
        == expected
    )
    with session_conf(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(direct_ledger.totals(*by, posted_only=posted_only))
            == expected
        )
