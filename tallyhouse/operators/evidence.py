"""Citable evidence: metric values with a stable ID, unit, entity and source mart.

Commentary may cite these IDs but never includes the values directly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import to_identifier, surround
from tallyhouse.operators import issues as kinds
from tallyhouse.operators.executive import COMPANY_NAME, Marts
from tallyhouse.operators.expenses import STRUCTURAL_OVERRUN, expense_line_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import union_all

COMPANY_ENTITY = "COMPANY_COMPANY_TOTAL"
FOCUS_MARTS = (
    "customer_portfolio",
    "regional_scorecard",
    "opex_management",
    "margin_bridge",
)


class EvidenceMetric(NamedTuple):
    """Maps a mart column to an evidence item. ``evidence_id`` may be prefixed in the output."""

    evidence_id: str
    column: str
    unit: str
    metric: str


EVIDENCE_METRICS = {
    "executive_kpis": (
        EvidenceMetric("REVENUE", "revenue", "currency", "Revenue"),
        EvidenceMetric(
            "REV_GROWTH_YOY",
            "revenue_yoy_pct",
            "percentage",
            "Revenue growth over a year",
        ),
        EvidenceMetric(
            "GROSS_MARGIN", "gross_margin_pct", "percentage", "Gross margin"
        ),
        EvidenceMetric(
            "GROSS_MARGIN_YOY_BPS",
            "gross_margin_yoy_bps",
            "basis_points",
            "Margin change",
        ),
        EvidenceMetric(
            "OPERATING_CONTRIBUTION",
            "operating_contribution",
            "currency",
            "Contribution",
        ),
        EvidenceMetric(
            "FORECAST_ACCURACY",
            "forecast_accuracy_pct",
            "percentage",
            "Forecast accuracy",
        ),
        EvidenceMetric(
            "WEIGHTED_PIPELINE", "weighted_amount", "currency", "Weighted opportunities"
        ),
        EvidenceMetric(
            "PIPELINE_COVERAGE", "coverage", "ratio", "Coverage of forecast revenue"
        ),
        EvidenceMetric(
            "TOP10_CUSTOMER_CONCENTRATION",
            "top_10_share",
            "percentage",
            "Top-ten share",
        ),
    ),
    "scenario_analysis": (
        EvidenceMetric("REVENUE", "revenue", "currency", "scenario revenue"),
        EvidenceMetric(
            "MARGIN", "gross_margin_pct", "percentage", "scenario gross margin"
        ),
        EvidenceMetric(
            "CONTRIBUTION",
            "operating_contribution",
            "currency",
            "scenario contribution",
        ),
    ),
    "customer_portfolio": (
        EvidenceMetric(
            "FOCUS_CUSTOMER_MARGIN_CHANGE",
            "margin_change_bps",
            "basis_points",
            "Margin change",
        ),
        EvidenceMetric(
            "FOCUS_CUSTOMER_REVENUE", "revenue", "currency", "Yearly revenue"
        ),
    ),
    "regional_scorecard": (
        EvidenceMetric(
            "FORECAST_ACCURACY",
            "forecast_accuracy_pct",
            "percentage",
            "forecast accuracy",
        ),
        EvidenceMetric(
            "PIPELINE_COVERAGE", "coverage", "ratio", "coverage of forecast revenue"
        ),
    ),
    "opex_management": (
        EvidenceMetric(
            "FOCUS_OPEX_OVERRUN",
            "forecast_variance",
            "currency",
            "Variance to forecast",
        ),
        EvidenceMetric(
            "FOCUS_OPEX_PERSISTENCE",
            "material_months_6",
            "count",
            "Material months of six",
        ),
    ),
    "margin_bridge": (
        EvidenceMetric("MIX_EFFECT", "mix_effect_bps", "basis_points", "mix effect"),
        EvidenceMetric(
            "MARGIN_RATE_EFFECT",
            "rate_effect_bps",
            "basis_points",
            "margin-rate effect",
        ),
    ),
}


def issue_evidence(issues_df: DataFrame) -> DataFrame:
    """Add the evidence ID, entity ID, value and unit used to cite each issue."""
    issue_id = F.col("issue_id")
    metric = F.col("metric")
    # Customer names are not unique, so use the customer ID at the end of the issue ID instead.
    entity_id = F.when(
        (F.col("entity_type") == kinds.CUSTOMER.entity_type)
        & issue_id.contains("CUST"),
        surround("CUSTOMER_", F.substring_index(issue_id, "-", -1)),
    ).otherwise(
        F.concat_ws("_", to_identifier("entity_type"), to_identifier("entity_name"))
    )
    unit = (
        F.when(metric == kinds.OPEX.metric, "currency")
        .when(metric.contains("bps"), "basis_points")
        .when(metric.contains("Coverage"), "ratio")
        .otherwise("percentage")
    )
    return issues_df.withColumns(
        {
            "evidence_id": surround("ISSUE_", to_identifier(issue_id)),
            "entity_id": entity_id,
            "value": F.col("actual_value"),
            "unit": unit,
        }
    )


def kpi_evidence(marts: Marts, period: str | None) -> DataFrame:
    """Return evidence for the nine executive KPIs in ``period``."""
    return _build_evidence_items(
        marts["executive_kpis"].filter(F.col("period") == period), "executive_kpis"
    )


def scenario_evidence(marts: Marts) -> DataFrame:
    """Return revenue, margin and contribution evidence for each scenario."""
    name = F.col("scenario_name")
    prefix = surround("SCENARIO_", F.upper(name))
    return _build_evidence_items(
        marts["scenario_analysis"], "scenario_analysis", prefix=prefix, subject=name
    )


def focus_evidence(marts: Marts, period: str | None, focus_region: str) -> DataFrame:
    """Return evidence for the period's focus areas, skipping any with no row in their mart.

    Covers the customer with the worst margin change, the focus region, the largest structural
    overrun and the two products with the largest margin effects.
    """
    in_month = F.col("period") == period
    in_year = F.col("year") == (int(period[:4]) if period else None)

    customer_df = (
        marts["customer_portfolio"]
        .filter(in_year)
        .orderBy(F.asc_nulls_last("margin_change_bps"), "customer_id")
        .limit(1)
    )
    region_df = marts["regional_scorecard"].filter(
        in_month & (F.col("region") == focus_region)
    )
    overrun_df = (
        marts["opex_management"]
        .filter(in_month & (F.col("classification") == STRUCTURAL_OVERRUN))
        .orderBy("forecast_variance", "department", "account")
        .limit(1)
    )
    products_df = top_n_per_group(
        marts["margin_bridge"].filter(in_year & (F.col("dimension_type") == "Product")),
        ["year"],
        [F.desc(F.abs("mix_effect_bps") + F.abs("rate_effect_bps")), "member_name"],
        2,
    )

    expense_line = expense_line_name()
    product_name = F.col("member_name")
    product_slug = F.regexp_replace(F.trim(F.upper(product_name)), " +", "_")
    return union_all(
        [
            _build_evidence_items(
                customer_df,
                "customer_portfolio",
                entity=(
                    surround("CUSTOMER_", F.col("customer_id")),
                    F.col("customer_name"),
                ),
            ),
            _build_evidence_items(
                region_df,
                "regional_scorecard",
                entity=(surround("REGION_", to_identifier("region")), F.col("region")),
                prefix=to_identifier("region"),
                subject=F.col("region"),
            ),
            _build_evidence_items(
                overrun_df,
                "opex_management",
                entity=(
                    to_identifier(surround("DEPARTMENT_ACCOUNT_", expense_line)),
                    expense_line,
                ),
            ),
            _build_evidence_items(
                products_df,
                "margin_bridge",
                entity=(surround("PRODUCT_", product_slug), product_name),
                prefix=surround("MARGIN_", F.col("position")),
                subject=product_name,
            ),
        ]
    )


def _build_evidence_items(
    df: DataFrame,
    mart: str,
    entity: tuple[Column, Column] | None = None,
    prefix: Column | None = None,
    subject: Column | None = None,
) -> DataFrame:
    """Unpivot mart metrics to evidence rows, prepending ``prefix`` to IDs and ``subject`` to labels."""
    entity_id, entity_name = entity or (F.lit(COMPANY_ENTITY), F.lit(COMPANY_NAME))
    stack_args = ", ".join(
        f"'{evidence_id}', '{metric}', double({column}), '{unit}', '{column}'"
        for evidence_id, column, unit, metric in EVIDENCE_METRICS[mart]
    )
    stack_expr = F.expr(
        f"stack({len(EVIDENCE_METRICS[mart])}, {stack_args}) AS (figure, label, value, unit, source_column)"
    )
    return df.select("*", stack_expr).select(
        F.concat_ws("_", F.lit(prefix), "figure").alias("evidence_id"),
        F.concat_ws(" ", F.lit(subject), "label").alias("metric"),
        "value",
        "unit",
        entity_id.alias("entity_id"),
        entity_name.alias("entity_name"),
        F.lit(mart).alias("source_mart"),
        "source_column",
    )
