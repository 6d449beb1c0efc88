"""Corporate operating expense versus plan. Costs and unfavorable variances are negative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import decimal_literal, plan_variances
from tallyhouse.functions.periods import monthly_window, trailing_window, year_of
from tallyhouse.operators.ledger import Ledger
from tallyhouse.settings import Thresholds

STRUCTURAL_OVERRUN = "Structural Overrun"


def expense_line_name() -> Column:
    return F.concat_ws(" / ", "department", "account")


def is_material(
    overspend: Column, plan_amount: Column, thresholds: Thresholds
) -> Column:
    """Check if overspend reaches the amount threshold or, for a non-zero plan, the percentage."""
    over_pct_limit = overspend - F.abs(plan_amount) * decimal_literal(
        thresholds.opex_variance_pct
    )
    over_amount_limit = overspend - decimal_literal(thresholds.opex_variance_amount)
    return (over_amount_limit >= 0) | ((plan_amount != 0) & (over_pct_limit >= 0))


def corporate_expenses(ledger: Ledger) -> DataFrame:
    """Aggregate operating expense with no customer or product by month, department and account."""
    return (
        ledger.totals("period", "corporate_line")
        .filter(F.col("corporate_line").isNotNull())
        .select(
            "period",
            "corporate_line.*",
            "actual_amount",
            "budget_amount",
            "forecast_amount",
        )
        .withColumns(plan_variances())
    )


def department_opex_variance(expenses: DataFrame) -> DataFrame:
    """Rank each month's expense lines by forecast variance, most unfavorable first."""
    rolling_window = trailing_window(monthly_window("department", "account"), 3)
    rank_window = Window.partitionBy("period").orderBy("forecast_variance")
    return expenses.drop("budget_variance", "budget_variance_pct").withColumns(
        {
            "rolling_3m_variance": F.sum("forecast_variance").over(rolling_window),
            "unfavorable_rank": F.dense_rank().over(rank_window).cast("bigint"),
        }
    )


def opex_management(expenses: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Classify material overruns as structural or timing-related by how often they recur."""
    line_window = monthly_window("department", "account")
    ytd_window = Window.partitionBy("department", "account", year_of("period")).orderBy(
        "period"
    )
    variance = F.col("forecast_variance")
    material = F.col("material")
    material_months = (
        F.count_if(material).over(trailing_window(line_window, 6)).cast("int")
    )
    classification = (
        F.when(
            material & (material_months >= thresholds.opex_persistence_months),
            STRUCTURAL_OVERRUN,
        )
        .when(material, "Potential Timing Issue")
        .otherwise("Within Tolerance")
    )
    flagged = expenses.withColumn(
        "material", is_material(-variance, F.col("forecast_amount"), thresholds)
    )
    return flagged.withColumns(
        {
            "rolling_3m_variance": F.sum(variance).over(
                trailing_window(line_window, 3)
            ),
            "ytd_variance": F.sum(variance).over(ytd_window),
            "material_months_6": material_months,
            "classification": classification,
        }
    )
