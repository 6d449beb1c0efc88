"""The 18 data quality controls on the executive marts, and the report of all controls.

Each control is defined as the rows that violate it. Comparisons with null are not violations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY_TOLERANCE, column, ratio
from tallyhouse.functions.periods import in_calendar, year_of
from tallyhouse.operators import issues
from tallyhouse.operators.executive import Marts
from tallyhouse.operators.expenses import STRUCTURAL_OVERRUN, expense_line_name
from tallyhouse.session import literal_table, union_all
from tallyhouse.settings import Calendar, Settings

RATIO_TOLERANCE = 1e-6


def consistency_controls(marts: Marts, pnl: DataFrame, settings: Settings) -> DataFrame:
    """Check the marts for grain uniqueness, cross-mart reconciliation and valid metric ranges."""
    kpis = marts["executive_kpis"]
    portfolio = marts["customer_portfolio"]
    scenarios = marts["scenario_analysis"]
    expected_names = sorted({scenario.scenario_name for scenario in settings.scenarios})
    known_overruns = marts["opex_management"].filter(
        (expense_line_name() == settings.known_overrun)
        & (F.col("classification") == STRUCTURAL_OVERRUN)
    )
    return _count_violations(
        executive_kpi_period_unique=_count_duplicate_rows(kpis, "period"),
        executive_kpi_revenue_reconciles=_find_revenue_mismatches(kpis, pnl, "period"),
        executive_kpi_gross_margin_valid=kpis.filter(
            _ratio_differs("gross_margin_pct", "gross_profit", "revenue")
        ),
        customer_profitability_grain_unique=_find_duplicate_keys(
            portfolio, "year", "customer_id"
        ),
        customer_revenue_reconciles=_find_revenue_mismatches(
            portfolio, kpis.withColumn("year", year_of("period")), "year"
        ),
        regional_revenue_reconciles=_find_revenue_mismatches(
            marts["regional_scorecard"], kpis, "period"
        ),
        concentration_metrics_valid=marts["customer_concentration"].filter(
            _out_of_order(
                F.lit(0), "top_1_share", "top_5_share", "top_10_share", F.lit(1)
            )
            | _out_of_order(F.lit(0), "hhi", F.lit(10_000))
        ),
        forecast_accuracy_metrics_valid=marts["forecast_accuracy"].filter(
            _out_of_order(F.lit(0), "accuracy_pct", F.lit(1))
            | _out_of_order(F.lit(0), "error_pct")
        ),
        pipeline_coverage_calculation_valid=marts["opportunity_stages"].filter(
            _ratio_differs("coverage", "regional_weighted", "revenue_requirement")
        ),
        structural_opex_rule_surfaces_known_pattern=_violation_if_empty(known_overruns),
        scenario_calculations_valid=scenarios.filter(
            _amount_differs("gross_profit", F.expr("revenue * gross_margin_pct"))
            | _amount_differs(
                "operating_contribution", F.expr("gross_profit + operating_expense")
            )
        ),
        scenario_names_complete=scenarios.agg(
            F.sort_array(F.collect_set("scenario_name")).alias("names")
        ).filter(F.col("names") != F.lit(expected_names)),
    )


def issue_controls(marts: Marts, customers: DataFrame, calendar: Calendar) -> DataFrame:
    """Check that issues have unique IDs and valid periods and entities, and that no mart is empty."""
    register = marts["issue_register"]

    def find_orphan_issues(
        issue_type: issues.IssueType, entities: DataFrame
    ) -> DataFrame:
        entity_issues = register.filter(F.col("entity_type") == issue_type.entity_type)
        return entity_issues.join(entities.distinct(), entities.columns, "anti")

    def select_entity_names(attribute: str) -> DataFrame:
        return customers.select(F.col(attribute).alias("entity_name"))

    expense_lines = marts["opex_management"].select(
        "period", expense_line_name().alias("entity_name")
    )
    # An empty scenario mart already fails scenario_names_complete.
    empty_checks = [
        _violation_if_empty(df)
        for name, df in marts.items()
        if name != "scenario_analysis"
    ]
    return _count_violations(
        issue_register_id_unique=_count_duplicate_rows(register, "issue_id"),
        issue_register_valid_periods=register.filter(~in_calendar("period", calendar)),
        issue_register_valid_regions=find_orphan_issues(
            issues.FORECAST, select_entity_names("region")
        ),
        issue_register_valid_customers=find_orphan_issues(
            issues.CUSTOMER, select_entity_names("customer_name")
        ),
        issue_register_valid_opex_entities=find_orphan_issues(
            issues.OPEX, expense_lines
        ),
        v2_marts_nonempty=union_all(empty_checks).limit(1),
    )


def control_report(source_controls: DataFrame, mart_controls: DataFrame) -> DataFrame:
    """Report PASS or FAIL for every control. Layer V1 covers loading and V2 the executive marts."""
    layers = {"V1": source_controls, "V2": mart_controls}
    result = F.when(F.col("failure_count") == 0, "PASS").otherwise("FAIL")
    return union_all(
        controls.select(
            F.lit(layer).alias("control_layer"), "*", result.alias("result")
        )
        for layer, controls in layers.items()
    )


def _count_violations(**violations: DataFrame) -> DataFrame:
    """Count each control's violating rows, weighted by the ``failures`` column if present."""
    spark = next(iter(violations.values())).sparkSession
    zero_counts = [{"check_name": name, "failures": 0} for name in violations]
    failure_dfs = [
        df.selectExpr(
            f"'{name}' AS check_name",
            "failures" if "failures" in df.columns else "1L AS failures",
        )
        for name, df in violations.items()
    ]
    return (
        union_all(
            [
                literal_table(spark, zero_counts, "check_name string, failures bigint"),
                *failure_dfs,
            ]
        )
        .groupBy("check_name")
        .agg(F.sum("failures").alias("failure_count"))
    )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1")


def _count_duplicate_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    return _find_duplicate_keys(df, *key_cols).selectExpr("count - 1 AS failures")


def _violation_if_empty(df: DataFrame) -> DataFrame:
    return df.groupBy().count().filter("count = 0")


def _find_revenue_mismatches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` present in both marts whose revenue totals differ."""
    revenue_dfs = [
        left.selectExpr(key, "revenue AS one"),
        right.selectExpr(key, "revenue AS other"),
    ]
    sums = [F.sum("one").alias("one"), F.sum("other").alias("other")]
    return (
        union_all(revenue_dfs)
        .groupBy(key)
        .agg(*sums)
        .filter(_amount_differs("one", "other"))
    )


def _amount_differs(actual: str, expected: Column | str) -> Column:
    return F.abs(F.col(actual) - column(expected)) > MONEY_TOLERANCE


def _ratio_differs(actual: str, numerator: str, denominator: str) -> Column:
    return F.abs(F.col(actual) - ratio(numerator, denominator)) > RATIO_TOLERANCE


def _out_of_order(*ratios: Column | str) -> Column:
    """Check whether any ratio exceeds the next one by more than the rounding tolerance."""
    differences = [column(low) - column(high) for low, high in zip(ratios, ratios[1:])]
    return F.greatest(F.lit(0), *differences) > RATIO_TOLERANCE
