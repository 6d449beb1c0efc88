"""Entry points that run each mart, analysis and control on an extract folder with default settings.

Each function reads only the data it needs. For custom settings, or to build several reports from
one ledger scan, use :class:`~tallyhouse.plans.model.FinanceModel` or the stored warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    customers,
    dimensions,
    estimates,
    evidence,
    ledger,
    measures,
    opportunities,
    priorities,
    profiling,
)
from tallyhouse.operators.issues import FINDING_COLUMNS
from tallyhouse.plans.model import FinanceModel
from tallyhouse.plans.warehouse import StoredMarts, Warehouse
from tallyhouse.session import scratch_path
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import SnapshotStore

_CUSTOMER_MONTH_GRAIN = ("period", "customer_id", "region")
_ENTITY_MONTH_GRAIN = (
    "period",
    "region",
    "department",
    "account",
    "account_category",
    "has_customer",
    "has_product",
)


def _build_model(spark: SparkSession, folder: str, *shared_grain: str) -> FinanceModel:
    return FinanceModel(Extracts(spark, folder), shared_grain=shared_grain)


def _build_actuals_model(spark: SparkSession, folder: str) -> FinanceModel:
    return FinanceModel(Extracts(spark, folder), plan_amounts=False)


# Dimensions


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly date dimension with the posting count for each month."""
    dates = dimensions.dim_date(spark, DEFAULTS.calendar)
    postings = Extracts(spark, folder)["erp_transactions"]
    return dimensions.with_posting_counts(dates, postings, DEFAULTS.calendar)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension with consecutive surrogate keys in customer ID order."""
    return dimensions.dim_customer(Extracts(spark, folder)["crm_customers"])


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart of accounts derived from the ledger, in income statement order."""
    return dimensions.dim_account(_build_model(spark, folder).members("account"))


# Finance marts


def finance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the standalone monthly mart of actuals, budget and forecast."""
    marts = StoredMarts.begin(spark, folder).publish("finance_monthly")
    return marts.finance_monthly.drop(*ledger.ATTRIBUTE_COLUMNS, "posting_count")


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company's monthly profit and loss."""
    return _build_actuals_model(spark, folder).monthly_pnl


def customer_profitability_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, cost and margin per customer, with support and usage metrics."""
    return _build_model(spark, folder).customer_profitability_monthly


def opportunity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare gross and weighted opportunities with actual revenue by close month and region."""
    return _build_actuals_model(spark, folder).opportunity_coverage


# Analyses


def pnl_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly P&L with a three-month rolling average and year-over-year changes."""
    return _build_actuals_model(spark, folder).pnl_trend


def actual_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actuals with forecast by month and statement line."""
    return _build_model(spark, folder).actual_vs_forecast


def actual_vs_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actuals with budget by month and statement line."""
    return _build_model(spark, folder).actual_vs_budget


def revenue_variance_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue with budget and forecast, flagging material variances."""
    return _build_model(spark, folder).revenue_variance_flags


def product_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual revenue, revenue share and change per product."""
    return _build_model(spark, folder).product_revenue_mix


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return regional revenue versus plan, with forecast error, share and rolling revenue."""
    return _build_model(spark, folder).regional_performance


def forecast_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend in weighted absolute revenue forecast error per region."""
    return _build_model(spark, folder).forecast_error_trend


def coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company-wide trend in weighted opportunities versus actual revenue."""
    return _build_actuals_model(spark, folder).coverage_trend


def department_opex_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank corporate expense variances to plan within each month, most unfavourable first."""
    return _build_model(spark, folder).department_opex_variance


def customer_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual revenue and revenue growth per customer."""
    return _build_model(spark, folder).customer_revenue_growth


def customer_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by annual gross profit."""
    return _build_model(spark, folder).customer_profit_ranking


def customer_margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly gross margin per customer, smoothed and compared year over year."""
    return _build_model(spark, folder).customer_margin_trend


def customer_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual revenue concentration (Pareto) curve across all customers."""
    return _build_model(spark, folder).customer_pareto


def profitability_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by gross profit change in the final year of the reporting calendar."""
    return _build_model(spark, folder).profitability_movers


def operational_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickets and implementation hours per million of revenue, by customer and year."""
    return _build_model(spark, folder).operational_drivers


def variance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten customers furthest below their revenue forecast per month and region."""
    return customers.variance_drivers(_build_model(spark, folder).ledger)


# Executive marts


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly executive scorecard."""
    return _build_model(spark, folder, *_CUSTOMER_MONTH_GRAIN).executive_kpis


def customer_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual growth, margin change, ranks and profitability segment per customer."""
    return _build_model(spark, folder).customer_portfolio


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue concentration among the largest customers."""
    return _build_model(spark, folder).customer_concentration


def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose annual margin change into mix and rate effects by product, region and segment."""
    return _build_model(spark, folder).margin_bridge


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast error, bias and rolling accuracy by company, region and expense line."""
    return _build_model(spark, folder, *_ENTITY_MONTH_GRAIN).forecast_accuracy


def opportunity_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Compare opportunities by close month, region and stage with forecast revenue."""
    return _build_model(spark, folder).opportunity_stages


def opex_management(spark: SparkSession, folder: str) -> DataFrame:
    """Classify monthly expense lines as structural overrun, timing issue or within tolerance."""
    return _build_model(spark, folder).opex_management


def regional_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare regions each month on growth, margin, accuracy, coverage and concentration."""
    return _build_model(spark, folder, *_CUSTOMER_MONTH_GRAIN).regional_scorecard


def scenario_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the Base, Upside and Downside scenarios to the latest year's actuals."""
    return _build_actuals_model(spark, folder).scenario_analysis


# Management issues


def issue_register(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return a single table of all breaches of the six threshold rules."""
    return StoredMarts.begin(spark, folder).publish("issue_register").issue_register


def issue_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return months where the year-over-year drop in company gross margin breaches the limit."""
    return _build_model(spark, folder, *_CUSTOMER_MONTH_GRAIN).margin_issues.select(
        *FINDING_COLUMNS
    )


def issue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return regions and months where revenue forecast accuracy is below the threshold."""
    return _build_model(spark, folder).forecast_issues.select(*FINDING_COLUMNS)


def issue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return months where weighted opportunity coverage of forecast revenue is below threshold."""
    return _build_model(spark, folder, *_CUSTOMER_MONTH_GRAIN).coverage_issues.select(
        *FINDING_COLUMNS
    )


def issue_opex(spark: SparkSession, folder: str) -> DataFrame:
    """Return expense lines and months with a persistent, material overrun."""
    return _build_model(spark, folder).opex_issues.select(*FINDING_COLUMNS)


def issue_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return top-ten customers whose annual gross margin drop breaches the threshold."""
    return _build_model(spark, folder).customer_issues.select(*FINDING_COLUMNS)


def issue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return months where the top ten customers' revenue share breaches the threshold."""
    return _build_model(spark, folder).concentration_issues.select(*FINDING_COLUMNS)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers and revenue the margin-erosion rule would flag at other thresholds."""
    return customers.threshold_sensitivity(
        _build_model(spark, folder).customer_movements
    )


# Issues submitted by other reporting units


def issue_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the priority score, reasons and minimum priority of each reported issue."""
    scored_issues = priorities.score_issues(
        Extracts(spark, folder)["unit_issues"].distinct()
    )
    return scored_issues.select(
        "unit_id", "issue_id", "priority_score", "priority_reasons", "minimum_priority"
    )


def issue_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve priority issues for each reporting unit's latest month."""
    scored_issues = priorities.score_issues(
        Extracts(spark, folder)["unit_issues"]
    ).select(
        "unit_id",
        "issue_id",
        "period",
        "issue_type",
        "priority_score",
        "minimum_priority",
    )
    return priorities.select_priorities(scored_issues.distinct(), within=["unit_id"])


def issue_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported issue as a citable evidence item."""
    evidence_items = evidence.issue_evidence(Extracts(spark, folder)["unit_issues"])
    columns = ("unit_id", "issue_id", "evidence_id", "entity_id", "value", "unit")
    return evidence_items.select(*columns).distinct()


# Governed measures


def measures_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit, growth, accuracy and coverage by month and customer region."""
    measures_df = _build_model(spark, folder).measures(
        ["period", "region"], with_opportunities=True
    )
    return measures_df.select(
        "period",
        "region",
        "revenue",
        "cogs",
        "operating_expense",
        "gross_profit",
        "operating_contribution",
        "gross_margin_pct",
        "contribution_margin_pct",
        "revenue_ly",
        "gross_margin_ly",
        "revenue_yoy_pct",
        "gross_margin_bps",
        "revenue_forecast",
        "forecast_accuracy_pct",
        "weighted_amount",
        "coverage",
    )


def measures_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return plan variance, growth and top-ten share by year and customer segment."""
    measures_df = _build_model(spark, folder).measures(
        ["year", "segment"], top_customers=True
    )
    return measures_df.select(
        "year",
        "segment",
        "actual_amount",
        "budget_amount",
        "forecast_amount",
        "budget_variance",
        "forecast_variance",
        "budget_variance_pct",
        "forecast_variance_pct",
        "revenue",
        "revenue_ly",
        "revenue_yoy_pct",
        "top_10_share",
    )


def measures_by_created_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return opportunities created, due to close and still open, by product and month."""
    model = _build_model(spark, folder)
    return opportunities.opportunity_flow(model.opportunities, model.settings.calendar)


def measures_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return core measures and paying customer counts for every combination of report slicers."""
    return measures.measures_cube(_build_model(spark, folder).ledger)


# Controls


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the financial facts and mart, reconcile layer totals and explain any differences."""
    return Warehouse.begin(spark, folder).reconciliation


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile duplicate and conflicting business keys in each input table."""
    return profiling.profile_key_uniqueness(Extracts(spark, folder))


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts and amounts rejected during loading, by extract and reason."""
    return profiling.summarise_load_rejections(_build_model(spark, folder).master)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys with no dimension match, with the affected row counts and amounts."""
    return profiling.find_orphan_references(_build_model(spark, folder).master)


def controls_load(spark: SparkSession, folder: str) -> DataFrame:
    """Check for rows dropped during loading and for duplicate keys."""
    return _build_model(spark, folder).controls_load


def controls_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity: missing dimensions and unknown customers or products."""
    return _build_model(spark, folder).controls_references


def controls_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check for invalid values and verify that the stored facts and mart reconcile."""
    return Warehouse.begin(spark, folder).controls_values


def controls_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the executive marts and check their grain, consistency and value ranges."""
    return StoredMarts.begin(spark, folder).controls_marts


def controls_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Build the executive marts and check the issue register's IDs, periods and entities."""
    return StoredMarts.begin(spark, folder).controls_issues


# Estimates


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write customer sketches by month and product, then estimate distinct customers from them."""
    postings = Extracts(spark, folder)["erp_transactions"]
    pending = SnapshotStore(spark, scratch_path(spark, "sketches")).rebuild()
    pending.write(
        "customer_sketches",
        estimates.build_customer_sketches(postings, DEFAULTS.calendar),
    )
    return estimates.estimate_active_customers(
        pending.publish().read("customer_sketches")
    )


def approx_posting_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile posting size by account and month."""
    postings = Extracts(spark, folder)["erp_transactions"]
    return estimates.estimate_posting_quantiles(postings, DEFAULTS.calendar)


def approx_top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and vendors that account for at least 1% of annual billing or spend."""
    postings = Extracts(spark, folder)["erp_transactions"]
    return estimates.top_counterparties(postings, DEFAULTS.calendar)
