from __future__ import annotations

import pytest

from tallyhouse.plans.model import FinanceModel
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.sources.extracts import Extracts
from tests.builders import customer, opportunity, posting
from tests.helpers import collect_sorted_rows


@pytest.fixture
def model(model_of):
    return model_of(
        crm_customers=[customer("A", "West"), customer("B", "East")],
        erp_transactions=[
            posting("2024-03", "Fees", 10, "A", "P1"),
            posting("2025-03", "Fees", 30, "A", "P1"),
            posting("2025-03", "Fees", 50, "B", "P2"),
            posting("2025-04", "Fees", 20),
        ],
        crm_opportunities=[opportunity("2024-03", 8, "B", region="West")],
    )


def test_time_filter_preserves_prior_year_values(model):
    measures_df = model.measures(["region"], {"year": [2025]})
    assert set(
        collect_sorted_rows(
            measures_df, "region", "revenue", "revenue_ly", "revenue_yoy_pct"
        )
    ) == {
        ("West", 30, 10, 2.0),
        ("East", 50, None, None),
        (None, 20, None, None),
    }


def test_supports_null_filter_values_and_empty_grouping(model):
    filters = {"revenue_stream": ["Care", None], "period": ["2025-03", "2025-04"]}
    measures_df = model.measures([], filters, top_customers=True)
    assert collect_sorted_rows(measures_df, "revenue", "top_10_share") == [
        (70, 50 / 70)
    ]


def test_opportunities_use_customer_region_and_count_as_prior_year_rows(model):
    measures_df = model.measures(
        ["year"], {"region": ["East"]}, with_opportunities=True
    )
    assert collect_sorted_rows(
        measures_df, "year", "weighted_amount", "revenue", "revenue_ly"
    ) == [
        (2024, 4, 0, None),
        (2025, 0, 50, 0),
    ]


def test_grouping_opportunities_by_department_raises(model):
    with pytest.raises(ValueError, match="department"):
        model.measures(["department"], with_opportunities=True)


def test_warehouse_and_extracts_produce_same_measures(
    spark, clean_folder, clean_warehouse
):
    def collect_measures(model):
        group_cols = ["year", "product_name", "region"]
        return collect_sorted_rows(
            model.measures(group_cols, with_opportunities=True, top_customers=True)
        )

    direct_model = FinanceModel(Extracts(spark, clean_folder))
    assert collect_measures(open_warehouse(spark, clean_warehouse)) == collect_measures(
        direct_model
    )
