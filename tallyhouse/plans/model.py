"""The finance model: every mart and analysis by name, and what each is computed from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from tallyhouse.functions.periods import period_of
from tallyhouse.operators import (
    customers,
    executive,
    expenses,
    issues,
    ledger,
    mart_controls,
    measures,
    opportunities,
    pnl,
    reconciliation,
    regions,
    source_controls,
)
from tallyhouse.operators.master_data import MasterData
from tallyhouse.session import computed_once, map_concurrently, union_all
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.extracts import Extracts

EXECUTIVE_MARTS = (
    "executive_kpis",
    "customer_portfolio",
    "customer_concentration",
    "margin_bridge",
    "forecast_accuracy",
    "opportunity_stages",
    "opex_management",
    "regional_scorecard",
    "issue_register",
    "scenario_analysis",
)
SOURCE_CONTROLS = ("controls_load", "controls_references", "controls_values")
MART_CONTROLS = ("controls_marts", "controls_issues")


def table(define: Callable[[FinanceModel], DataFrame]) -> property:
    """Declare a table that a stored model keeps. Plain properties are views on those."""

    @wraps(define)
    def provide(model: FinanceModel) -> DataFrame:
        return model.keep(define.__name__, lambda: define(model))

    return computed_once(provide)


class FinanceModel:
    """Computes each table straight from the extracts, which is cheapest for a single report.

    A report that combines several marts names the ``shared_grain`` they all can be summed from,
    so that the ledger is read once. One that shows no budget or forecast can turn ``plan_amounts``
    off. For many reports, store the marts: see ``plans.warehouse``.
    """

    def __init__(
        self,
        extracts: Extracts,
        settings: Settings = DEFAULTS,
        *,
        shared_grain: Sequence[str] = (),
        plan_amounts: bool = True,
    ):
        self.spark = extracts.spark
        self.settings = settings
        self.master = MasterData(extracts, settings.calendar)
        self._shared_grain = shared_grain
        self._plan_amounts = plan_amounts

    def keep(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        """Provide the table ``name``. This model stores nothing."""
        return define()

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """The named tables. Those that must be computed first are computed side by side."""
        found = map_concurrently(self.spark, lambda name: getattr(self, name), names)
        return dict(zip(names, found))

    # Loaded source data

    @computed_once
    def ledger(self) -> ledger.Ledger:
        loaded = ledger.ExtractLedger(self.master, self._plan_amounts)
        return loaded.summarised(*self._shared_grain) if self._shared_grain else loaded

    @property
    def customer_ledger(self) -> ledger.Ledger:
        """The ledger for marts that need nothing finer than a customer's month."""
        return self.ledger

    @property
    def expense_ledger(self) -> ledger.Ledger:
        """The ledger for marts that need only each month's corporate expense lines."""
        return self.ledger.within(category="OpEx")

    @property
    def money_facts(self) -> DataFrame:
        """Every loaded posting and plan line with its actual, budget and forecast amount."""
        return ledger.ExtractLedger(self.master).entries("period")

    @computed_once
    def opportunities(self) -> DataFrame:
        loaded = self.master.loadable("crm_opportunities").distinct()
        created = period_of("created_date")
        closing = period_of("expected_close_date")
        return opportunities.prepare_weighted_opportunities(loaded, created, closing)

    @property
    def operational_kpis(self) -> DataFrame:
        return self.master.loadable("operational_kpis").distinct()

    def doubtful_rows(self, extract: str) -> DataFrame:
        """The rows that may share a key or fail a control. This model rules none out."""
        return self.master.extracts[extract]

    # Finance marts

    @table
    def finance_monthly(self) -> DataFrame:
        return ledger.finance_monthly(self.ledger.totals(*ledger.GRAIN_KEYS))

    @table
    def company_months(self) -> DataFrame:
        return self.customer_ledger.totals("period")

    @table
    def monthly_pnl(self) -> DataFrame:
        return pnl.monthly_pnl(self.company_months)

    @table
    def statement_lines(self) -> DataFrame:
        return pnl.statement_lines(self.ledger)

    @property
    def customer_months(self) -> DataFrame:
        return self.customer_ledger.customer_totals("period", "region")

    @table
    def customer_profitability_monthly(self) -> DataFrame:
        return customers.customer_profitability_monthly(
            customers.customer_profitability(self.customer_ledger, "period"),
            customers.customer_activity(self.operational_kpis),
        )

    @table
    def customer_years(self) -> DataFrame:
        return customers.customer_profitability(self.customer_ledger, "year")

    @table
    def customer_movements(self) -> DataFrame:
        return customers.customer_movements(self.customer_years)

    @table
    def region_months(self) -> DataFrame:
        return regions.region_months(self.customer_ledger)

    @table
    def region_forecast_errors(self) -> DataFrame:
        return regions.region_forecast_errors(self.ledger)

    @table
    def region_opportunities(self) -> DataFrame:
        return opportunities.region_opportunities(
            self.opportunities, self.region_months
        )

    @table
    def opportunity_coverage(self) -> DataFrame:
        return opportunities.opportunity_coverage(self.region_opportunities)

    @table
    def corporate_expenses(self) -> DataFrame:
        return expenses.corporate_expenses(self.expense_ledger)

    # Executive marts

    @table
    def executive_kpis(self) -> DataFrame:
        inputs = self.tables(
            "company_months", "customer_concentration", "region_opportunities"
        )
        return executive.executive_kpis(*inputs.values())

    @table
    def customer_portfolio(self) -> DataFrame:
        return customers.customer_portfolio(
            self.customer_movements, self.settings.thresholds
        )

    @table
    def customer_concentration(self) -> DataFrame:
        return customers.customer_concentration(self.customer_months)

    @table
    def margin_bridge(self) -> DataFrame:
        return pnl.margin_bridge(self.ledger)

    @table
    def forecast_accuracy(self) -> DataFrame:
        return executive.forecast_accuracy(
            executive.company_forecasts(self.company_months),
            executive.region_forecasts(self.region_months),
            executive.expense_forecasts(self.corporate_expenses),
        )

    @table
    def opportunity_stages(self) -> DataFrame:
        return opportunities.opportunity_stages(self.opportunities, self.region_months)

    @table
    def opex_management(self) -> DataFrame:
        return expenses.opex_management(
            self.corporate_expenses, self.settings.thresholds
        )

    @table
    def regional_scorecard(self) -> DataFrame:
        return regions.regional_scorecard(
            self.customer_months, self.region_opportunities
        )

    @table
    def scenario_analysis(self) -> DataFrame:
        return pnl.scenario_analysis(self.monthly_pnl, self.settings.scenarios)

    @table
    def issue_register(self) -> DataFrame:
        rules = ("margin", "forecast", "coverage", "opex", "customer", "concentration")
        return union_all(self.tables(*(f"{rule}_issues" for rule in rules)).values())

    # Issue rules

    @property
    def margin_issues(self) -> DataFrame:
        return issues.margin_issues(self.executive_kpis, self.settings.thresholds)

    @property
    def forecast_issues(self) -> DataFrame:
        accuracies = executive.forecast_accuracy(
            executive.region_forecasts(self.region_months)
        )
        return issues.forecast_issues(accuracies, self.settings.thresholds)

    @property
    def coverage_issues(self) -> DataFrame:
        return issues.coverage_issues(self.executive_kpis, self.settings.thresholds)

    @property
    def opex_issues(self) -> DataFrame:
        return issues.opex_issues(self.opex_management, self.settings.thresholds)

    @property
    def customer_issues(self) -> DataFrame:
        return issues.customer_issues(self.customer_movements, self.settings.thresholds)

    @property
    def concentration_issues(self) -> DataFrame:
        return issues.concentration_issues(
            self.customer_concentration, self.settings.thresholds
        )

    # Analyses

    @property
    def pnl_trend(self) -> DataFrame:
        return pnl.pnl_trend(self.monthly_pnl, self.settings.calendar.first_january)

    @property
    def actual_vs_forecast(self) -> DataFrame:
        return pnl.actual_vs_plan(self.statement_lines, "forecast")

    @property
    def actual_vs_budget(self) -> DataFrame:
        return pnl.actual_vs_plan(self.statement_lines, "budget")

    @property
    def revenue_variance_flags(self) -> DataFrame:
        return pnl.revenue_variance_flags(self.company_months, self.settings.thresholds)

    @property
    def product_revenue_mix(self) -> DataFrame:
        return pnl.product_revenue_mix(self.ledger)

    @property
    def customer_revenue_growth(self) -> DataFrame:
        return customers.customer_revenue_growth(self.customer_years)

    @property
    def customer_profit_ranking(self) -> DataFrame:
        return customers.customer_profit_ranking(self.customer_profitability_monthly)

    @property
    def customer_margin_trend(self) -> DataFrame:
        months = customers.customer_profitability(self.customer_ledger, "period")
        return customers.customer_margin_trend(months)

    @property
    def customer_pareto(self) -> DataFrame:
        return customers.customer_pareto(self.customer_years)

    @property
    def profitability_movers(self) -> DataFrame:
        year = self.settings.calendar.last_year
        recent = self.customer_ledger.within(years=[year - 1, year])
        return customers.profitability_movers(
            customers.customer_profitability(recent, "year"), year
        )

    @property
    def operational_drivers(self) -> DataFrame:
        return customers.operational_drivers(self.customer_profitability_monthly)

    @property
    def regional_performance(self) -> DataFrame:
        return regions.regional_performance(self.region_forecast_errors)

    @property
    def forecast_error_trend(self) -> DataFrame:
        return regions.forecast_error_trend(self.region_forecast_errors)

    @property
    def coverage_trend(self) -> DataFrame:
        return opportunities.coverage_trend(self.opportunity_coverage)

    @property
    def department_opex_variance(self) -> DataFrame:
        return expenses.department_opex_variance(self.corporate_expenses)

    # Controls

    @table
    def control_totals(self) -> DataFrame:
        mart = self.finance_monthly
        return reconciliation.control_totals(
            self.master.extracts, self.money_facts, mart
        )

    @table
    def load_gaps(self) -> DataFrame:
        return reconciliation.load_gaps(self.master, self.doubtful_rows)

    @table
    def reconciliation(self) -> DataFrame:
        return reconciliation.reconciliation(
            *self.tables("control_totals", "load_gaps").values()
        )

    @table
    def controls_load(self) -> DataFrame:
        return source_controls.load_controls(self.master, self.doubtful_rows)

    @table
    def controls_references(self) -> DataFrame:
        return source_controls.reference_controls(self.master, self.doubtful_rows)

    @table
    def controls_values(self) -> DataFrame:
        return source_controls.value_controls(
            self.master, self.control_totals, self.doubtful_rows
        )

    @table
    def controls_marts(self) -> DataFrame:
        marts = self.tables(
            *(set(EXECUTIVE_MARTS) - {"issue_register", "margin_bridge"})
        )
        return mart_controls.consistency_controls(
            marts, self.monthly_pnl, self.settings
        )

    @table
    def controls_issues(self) -> DataFrame:
        marts = self.tables(*EXECUTIVE_MARTS)
        listed = self.members("customer_id")
        return mart_controls.issue_controls(marts, listed, self.settings.calendar)

    @property
    def load_layer_controls(self) -> DataFrame:
        return union_all(self.tables(*SOURCE_CONTROLS).values())

    @table
    def controls(self) -> DataFrame:
        load_layer, *on_marts = self.tables(
            "load_layer_controls", *MART_CONTROLS
        ).values()
        return mart_controls.control_report(load_layer, union_all(on_marts))

    # Measures

    def measures(
        self,
        by: Sequence[str],
        filters: measures.Filters | None = None,
        *,
        with_opportunities: bool = False,
        top_customers: bool = False,
    ) -> DataFrame:
        """The governed measures for any grouping and filter.

        For example ``measures(["year", "segment"], {"revenue_stream": ["Services"]})``.
        """
        sales = None
        if with_opportunities:
            sales = measures.enrich_opportunities(
                self.opportunities, self.members, [*by, *(filters or {})]
            )
        calendar = self.settings.calendar
        return measures.governed_measures(
            self.ledger, calendar, by, filters, sales, top_customers
        )

    def members(self, key: str) -> DataFrame:
        """The dimension that describes a business key such as ``customer_id``."""
        return (
            self.master.chart.accounts if key == "account" else self.master.members(key)
        )
