"""Tests that each injected fault fails the expected controls and no others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import mart_controls
from tallyhouse.plans.model import EXECUTIVE_MARTS
from tallyhouse.plans.warehouse import open_warehouse
from tests import clean_books
from tests.builders import kpi, opportunity, plan_line, posting


def get_failure_counts(controls_df) -> dict[str, int]:
    return dict(controls_df.filter("failure_count <> 0").collect())


def test_controls_detect_extract_faults(model_of):
    tables = clean_books.tables()
    duplicate = tables["erp_transactions"][0]
    tables["erp_transactions"] += [duplicate, posting("2024-01", "Fees", 1, "?")]
    tables["epm_plan"] += [
        plan_line("2024-01", "Fees", None, scenario_version="Guess")
    ] * 3
    tables["crm_opportunities"] += [
        opportunity("2024-01", 5, "CUST01", probability=2),
        opportunity("2024-01", 5, "CUST01", product_id="?"),
    ]
    tables["operational_kpis"] += [kpi("2024-01", None, headcount=-1)]
    model = model_of(**tables)
    assert get_failure_counts(model.controls_load) == {
        "actual_transaction_pk_unique": 1,
        "plan_natural_grain_unique": 1,
        "pipeline_source_fact_row_count": 1,
    }
    assert get_failure_counts(model.controls_references) == {
        "actual_customer_fk": 1,
        "plan_required_dimensions": 3,
        "pipeline_product_fk": 1,
        "operational_required_dimensions": 1,
    }
    assert get_failure_counts(model.controls_values) == {
        "actual_source_fact_reconciliation": 1,
        "plan_versions_valid": 3,
        "pipeline_probability_valid": 1,
        "operational_kpis_nonnegative": 1,
    }


def make_column_setter(column, value):
    return lambda mart: mart.withColumn(column, F.lit(value))


def doubled(mart):
    return mart.unionByName(mart)


@pytest.mark.parametrize(
    "name, damage, expected",
    [
        (
            "executive_kpis",
            make_column_setter("gross_margin_pct", 2.0),
            {"executive_kpi_gross_margin_valid": 24},
        ),
        (
            "executive_kpis",
            doubled,
            {
                "executive_kpi_period_unique": 24,
                "executive_kpi_revenue_reconciles": 24,
                "regional_revenue_reconciles": 24,
                "customer_revenue_reconciles": 2,
            },
        ),
        (
            "customer_portfolio",
            doubled,
            {
                "customer_profitability_grain_unique": 24,
                "customer_revenue_reconciles": 2,
            },
        ),
        (
            "customer_concentration",
            make_column_setter("top_5_share", 0.0),
            {"concentration_metrics_valid": 24},
        ),
        (
            "forecast_accuracy",
            make_column_setter("accuracy_pct", 1.1),
            {"forecast_accuracy_metrics_valid": 96},
        ),
        (
            "opportunity_stages",
            make_column_setter("coverage", 9.0),
            {"pipeline_coverage_calculation_valid": 48},
        ),
        (
            "opex_management",
            make_column_setter("account", "Rent"),
            {"structural_opex_rule_surfaces_known_pattern": 1},
        ),
        (
            "scenario_analysis",
            make_column_setter("gross_profit", 0.0),
            {"scenario_calculations_valid": 3},
        ),
        (
            "scenario_analysis",
            make_column_setter("scenario_name", "Base"),
            {"scenario_names_complete": 1},
        ),
    ],
)
def test_controls_detect_mart_faults(spark, clean_warehouse, name, damage, expected):
    warehouse = open_warehouse(spark, clean_warehouse)
    marts = warehouse.tables(*EXECUTIVE_MARTS)
    marts[name] = damage(marts[name])
    controls_df = mart_controls.consistency_controls(
        marts, warehouse.monthly_pnl, warehouse.settings
    )
    assert get_failure_counts(controls_df) == expected


def test_controls_detect_issue_register_faults(spark, clean_warehouse):
    warehouse = open_warehouse(spark, clean_warehouse)
    marts = warehouse.tables(*EXECUTIVE_MARTS)
    marts["margin_bridge"] = marts["margin_bridge"].limit(0)
    marts["issue_register"] = (
        marts["issue_register"]
        .filter("period = '2025-12'")
        .withColumns(
            {name: F.lit("?") for name in ("issue_id", "period", "entity_name")}
        )
    )
    controls_df = mart_controls.issue_controls(
        marts, warehouse.dim_customer, warehouse.settings.calendar
    )
    assert get_failure_counts(controls_df) == {
        "issue_register_id_unique": 5,
        "issue_register_valid_periods": 6,
        "issue_register_valid_regions": 1,
        "issue_register_valid_customers": 1,
        "issue_register_valid_opex_entities": 1,
        "v2_marts_nonempty": 1,
    }
