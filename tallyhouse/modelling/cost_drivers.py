"""Per-segment regression of cost of revenue on revenue, tickets and implementation hours."""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.model import FinanceModel
from tallyhouse.sources.extracts import Extracts

# Maps each coefficient name to its cost driver column.
DRIVERS = {
    "per_revenue": "revenue",
    "per_ticket": "support_tickets",
    "per_hour": "implementation_hours",
}
# Drivers are numerically collinear if the determinant of their correlation matrix is below this.
MIN_DETERMINANT = 1e-12


def fit_cost_drivers(customer_months: DataFrame) -> DataFrame:
    """Fit least squares per segment on months with positive revenue and both service measures.

    The fit needs only means and covariances, so all segments are fitted in one aggregation,
    regardless of skew. The normal equations are then solved by Cramer's rule.
    Segments without a unique solution get null estimates.
    """
    drivers = list(DRIVERS.values())
    observations = (
        customer_months.filter(F.col("revenue") > 0)
        .dropna(subset=drivers)
        .withColumn("cost", -F.col("cogs"))
    )
    moments = observations.groupBy("segment").agg(
        *_moment_aggregates([*drivers, "cost"])
    )

    determinant = F.col("determinant")
    variance_product = prod(_covariance(name, name) for name in drivers)
    all_drivers_vary = F.least(*(f"{name}_varies" for name in drivers))
    has_unique_solution = all_drivers_vary & (
        determinant > MIN_DETERMINANT * variance_product
    )

    def solve_coefficient(driver: str) -> Column:
        numerator_cols = ["cost" if name == driver else name for name in drivers]
        return F.when(
            has_unique_solution,
            F.try_divide(_determinant(drivers, numerator_cols), determinant),
        )

    mean_variable_cost = sum(
        F.col(name) * F.col(f"{driver}_mean") for name, driver in DRIVERS.items()
    )
    explained_variance = sum(
        F.col(name) * _covariance(driver, "cost") for name, driver in DRIVERS.items()
    )
    r_squared = F.when(
        F.col("cost_varies"),
        F.try_divide(explained_variance, _covariance("cost", "cost")),
    )
    return (
        moments.withColumn("determinant", _determinant(drivers, drivers))
        .withColumns(
            {name: solve_coefficient(driver) for name, driver in DRIVERS.items()}
        )
        .select(
            "segment",
            "observation_count",
            (F.col("cost_mean") - mean_variable_cost).alias("intercept"),
            *DRIVERS,
            r_squared.alias("r_squared"),
        )
    )


def cost_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer segment's cost per unit of revenue, per ticket and per hour."""
    return fit_cost_drivers(
        FinanceModel(Extracts(spark, folder)).customer_profitability_monthly
    )


def _moment_aggregates(variables: list[str]) -> list[Column]:
    pairs = combinations_with_replacement(sorted(variables), 2)
    return [
        F.count("*").alias("observation_count"),
        *(F.expr(f"avg(double({name})) AS {name}_mean") for name in variables),
        *(F.expr(f"min({name}) < max({name}) AS {name}_varies") for name in variables),
        *(F.covar_pop(x, y).alias(f"{x}_by_{y}") for x, y in pairs),
    ]


def _covariance(*pair: str) -> Column:
    return F.col("_by_".join(sorted(pair)))


def _determinant(rows: list[str], columns: list[str]) -> Column:
    """Return the determinant of the 3x3 cross-covariance matrix of ``rows`` and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, name) for name in columns] for row in rows
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
