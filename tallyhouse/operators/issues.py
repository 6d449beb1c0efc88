"""The management issue register: six threshold rules over the executive marts.

Rules flag conditions for investigation without identifying a cause. Nulls never trigger a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import decimal_literal
from tallyhouse.functions.periods import date_key
from tallyhouse.functions.text import format_plain_number, surround
from tallyhouse.operators.customers import TOP_CUSTOMERS
from tallyhouse.operators.executive import COMPANY_NAME
from tallyhouse.operators.expenses import STRUCTURAL_OVERRUN, expense_line_name
from tallyhouse.settings import Thresholds

# Columns that vary between issues raised by the same rule.
FINDING_COLUMNS = (
    "issue_id",
    "period",
    "entity_name",
    "actual_value",
    "severity",
    "supporting_metric",
)

# High severity cutoffs: a threshold multiple for amounts and basis points, a fixed gap for ratios.
HIGH_SEVERITY_MULTIPLIER = 2
HIGH_ACCURACY_GAP = 0.10
HIGH_COVERAGE_GAP = 0.15
HIGH_CONCENTRATION_GAP = 0.10


@dataclass(frozen=True)
class IssueType:
    """Register metadata shared by all issues raised by a rule."""

    code: str
    name: str
    entity_type: str
    metric: str
    status: str = "Open"

    def issues(
        self,
        breaches: DataFrame,
        *,
        value: Column,
        threshold: float,
        high: Column,
        support: Column,
        entity: Column | None = None,
        id_parts: tuple[Column | str, ...] = (),
    ) -> DataFrame:
        """Build one issue row per breach, defaulting to the company entity and a month-based ID."""
        parts = id_parts or (date_key("period"),)
        return breaches.select(
            F.concat_ws("-", F.lit(f"ISS-{self.code}"), *parts).alias("issue_id"),
            "period",
            F.lit(self.name).alias("issue_type"),
            F.lit(self.entity_type).alias("entity_type"),
            (F.lit(COMPANY_NAME) if entity is None else entity).alias("entity_name"),
            F.lit(self.metric).alias("metric"),
            value.cast("double").alias("actual_value"),
            F.lit(float(threshold)).alias("threshold"),
            F.when(high, "High").otherwise("Medium").alias("severity"),
            support.alias("supporting_metric"),
            F.lit(self.status).alias("status"),
        )


MARGIN = IssueType(
    "MARGIN", "Margin Deterioration", "Company", "Gross Margin YoY Change (bps)"
)
FORECAST = IssueType(
    "FORECAST", "Forecast Accuracy Deterioration", "Region", "Forecast Accuracy"
)
COVERAGE = IssueType(
    "PIPELINE", "Pipeline Coverage Weakness", "Company", "Weighted Pipeline Coverage"
)
OPEX = IssueType(
    "OPEX", "Structural OpEx Overrun", "Department / Account", "Forecast Variance"
)
CUSTOMER = IssueType(
    "CUSTOMER",
    "Customer Profitability Deterioration",
    "Customer",
    "Gross Margin Change (bps)",
)
CONCENTRATION = IssueType(
    "CONCENTRATION",
    "Customer Concentration Risk",
    "Company",
    "Top 10 Customer Revenue Share",
    status="Monitor",
)


def margin_issues(kpis: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months where the year-over-year drop in company gross margin exceeds the threshold."""
    change = F.col("gross_margin_yoy_bps")
    threshold = -thresholds.margin_drop_bps
    return MARGIN.issues(
        kpis.filter(change < threshold),
        value=change,
        threshold=threshold,
        high=change < HIGH_SEVERITY_MULTIPLIER * threshold,
        support=surround(
            "Revenue YoY ", format_plain_number(F.col("revenue_yoy_pct") * 100, 1), "%"
        ),
    )


def forecast_issues(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months where a non-null region's revenue forecast accuracy is below the threshold."""
    accuracy = F.col("accuracy_pct")
    region = F.col("entity_name")
    threshold = thresholds.min_forecast_accuracy
    regions = metrics.filter(
        (F.col("entity_type") == FORECAST.entity_type) & region.isNotNull()
    )
    return FORECAST.issues(
        regions.filter(accuracy < threshold),
        value=accuracy,
        threshold=threshold,
        high=accuracy < decimal_literal(threshold) - decimal_literal(HIGH_ACCURACY_GAP),
        support=surround("Bias ", format_plain_number(F.col("bias_pct") * 100, 1), "%"),
        entity=region,
        id_parts=(date_key("period"), F.upper(region)),
    )


def coverage_issues(kpis: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months where weighted pipeline coverage of forecast revenue is below the threshold."""
    coverage = F.col("coverage")
    threshold = thresholds.min_coverage
    return COVERAGE.issues(
        kpis.filter(coverage < threshold),
        value=coverage,
        threshold=threshold,
        high=coverage < decimal_literal(threshold) - decimal_literal(HIGH_COVERAGE_GAP),
        support=surround("Weighted pipeline ", format_plain_number("weighted_amount")),
    )


def opex_issues(expenses: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months where an expense line is classified as a structural overrun."""
    variance = F.col("forecast_variance")
    threshold = -thresholds.opex_variance_amount
    line_id = F.translate(F.upper(F.concat_ws("-", "department", "account")), " ", "-")
    return OPEX.issues(
        expenses.filter(F.col("classification") == STRUCTURAL_OVERRUN),
        value=variance,
        threshold=threshold,
        high=variance <= decimal_literal(HIGH_SEVERITY_MULTIPLIER * threshold),
        support=surround(
            "", F.col("material_months_6"), " material months in trailing 6"
        ),
        entity=expense_line_name(),
        id_parts=(date_key("period"), line_id),
    )


def customer_issues(margin_changes: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag top-ten customers whose annual margin drop exceeds the threshold, dated December."""
    change = F.col("margin_change_bps")
    threshold = -thresholds.customer_margin_drop_bps
    breaches = margin_changes.filter(
        (F.col("revenue_rank") <= TOP_CUSTOMERS) & (change < threshold)
    )
    return CUSTOMER.issues(
        breaches.withColumn("period", surround("", F.col("year"), "-12")),
        value=change,
        threshold=threshold,
        high=change < HIGH_SEVERITY_MULTIPLIER * threshold,
        support=surround("Revenue rank ", F.col("revenue_rank")),
        entity=F.col("customer_name"),
        id_parts=("year", "customer_id"),
    )


def concentration_issues(concentration: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months where the top ten customers' revenue share exceeds the threshold."""
    share = F.col("top_10_share")
    threshold = thresholds.max_top_10_share
    return CONCENTRATION.issues(
        concentration.filter(share > threshold),
        value=share,
        threshold=threshold,
        high=share
        > decimal_literal(threshold) + decimal_literal(HIGH_CONCENTRATION_GAP),
        support=surround("HHI ", format_plain_number("hhi"), ".0"),
    )
