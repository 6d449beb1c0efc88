"""Allocate a revenue target to customers and products while matching three sets of marginal totals.

Each customer-product row is scaled by a region factor, a segment factor and a product factor,
fitted so that every region, segment and product gets its share of the forecast. The factors
depend only on the totals per (region, segment, product). Those totals stay on the executors, the
client holds one factor per dimension member, and the customer rows are scanned twice in total.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.modelling.solvers import (
    SumAggregator,
    solve_conjugate_gradient,
    held_in_blocks,
    encode_categories,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import materialize
from tallyhouse.sources.extracts import Extracts

MARGINS = ["region", "segment", "product_id"]
CONVERGENCE_TOLERANCE = 1e-10


def allocate_target(sales: DataFrame, growth: float) -> DataFrame:
    """Grow total revenue by ``growth`` and allocate it to match the forecast's marginal shares.

    ``sales`` has ``revenue`` and ``forecast_revenue`` per customer and product. Only rows with
    positive revenue are included, and revenue is the fallback when the forecast is not positive.
    """
    base = materialize(
        sales.filter("revenue > 0 AND product_id IS NOT NULL").selectExpr(
            "customer_id",
            *MARGINS,
            "revenue AS base_revenue",
            "if(forecast_revenue > 0, forecast_revenue, revenue) AS weight",
        ),
        "allocation-base",
    )
    output_cols = ("customer_id", "product_id", "base_revenue")
    if base.isEmpty():
        return base.select(*output_cols, F.lit(0.0).alias("allocated_revenue"))
    groups = base.groupBy(*MARGINS).agg(
        sum_or_zero("base_revenue").cast("double").alias("base"),
        sum_or_zero("weight").cast("double").alias("owed"),
    )
    factors = materialize(
        _compute_group_factors(materialize(groups, "allocation-groups")), "factors"
    )
    allocated = F.col("base_revenue") * F.col("factor") * (1 + growth)
    keyed_base = base.withColumn("group", F.struct(*MARGINS))
    return join_lookup(keyed_base, factors, "group").select(
        *output_cols, allocated.alias("allocated_revenue")
    )


def scenario_target_allocation(
    spark: SparkSession, folder: str, scenario: str = "Base"
) -> DataFrame:
    """Allocate a scenario's revenue target by customer and product for the calendar's last year."""
    model = FinanceModel(Extracts(spark, folder))
    ledger = model.ledger.within(
        years=[model.settings.calendar.last_year], category="Revenue"
    )
    sales = ledger.customer_totals(*MARGINS, posted_only=False)
    return allocate_target(sales, model.settings.scenario(scenario).revenue_growth)


def _compute_group_factors(groups: DataFrame) -> DataFrame:
    """Return the combined ``factor`` per ``group``, normalised to preserve total revenue."""
    code_cols, n_members = [], 0
    for dimension in MARGINS:
        groups, code_lookup = encode_categories(
            groups, [dimension], f"{dimension}_code"
        )
        code_cols.append(F.col(f"{dimension}_code") + n_members)
        n_members += code_lookup.count()

    def prepare_block(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        base, target, *codes = (column.to_numpy() for column in batch.columns)
        return np.array(codes), base, target

    def compute_marginals(block: tuple[np.ndarray, ...]) -> np.ndarray:
        codes, *amounts = block
        return np.array(
            [
                np.bincount(codes.ravel(), np.tile(a, len(codes)), n_members)
                for a in amounts
            ]
        )

    with held_in_blocks(
        groups.select("base", "owed", *code_cols), prepare_block
    ) as sum_blocks:
        base, target = sum_blocks(compute_marginals)
        log_factors = _fit_log_factors(
            sum_blocks, base, target * base.sum() / target.sum()
        )
    log_factors_col = F.from_json(F.lit(str(log_factors.tolist())), "array<double>")
    factor = F.exp(sum(F.get(log_factors_col, code) for code in code_cols))
    return groups.select(F.struct(*MARGINS).alias("group"), factor.alias("factor"))


def _fit_log_factors(
    sum_blocks: SumAggregator, fitted: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve for each member's proportional fitting (raking) log factor with Newton's method."""

    def compute_marginals(
        log_factors: np.ndarray, direction: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each member's fitted total, or its derivative along ``direction`` if given."""

        def aggregate_block(block: tuple[np.ndarray, ...]) -> np.ndarray:
            codes, base, _ = block
            multiplier = 1 if direction is None else direction[codes].sum(axis=0)
            amounts = base * np.exp(log_factors[codes].sum(axis=0)) * multiplier
            return np.bincount(
                codes.ravel(), np.tile(amounts, len(codes)), len(log_factors)
            )

        return sum_blocks(aggregate_block)

    log_factors = np.zeros(len(target))
    while not (max_error := np.abs(target / fitted - 1).max()) < CONVERGENCE_TOLERANCE:
        cg_tolerance = max(min(max_error, 0.3) ** 2 / 3, CONVERGENCE_TOLERANCE / 3)
        step = solve_conjugate_gradient(
            partial(compute_marginals, log_factors),
            target - fitted,
            fitted,
            cg_tolerance,
        )
        # This damping ensures every step improves the fit while barely affecting small steps.
        step_bound = len(MARGINS) * np.abs(step).max()
        log_factors = log_factors + step * np.log1p(step_bound) / step_bound
        fitted = compute_marginals(log_factors)
    return log_factors
