"""Monthly margin trend, adjusted for changes in customer and product mix.

Each cell's margin is modelled as customer effect + product effect + period effect, using
revenue-weighted least squares. There are too many customers to solve for, so their fixed effects
are absorbed exactly (Frisch-Waugh-Lovell theorem). The remaining equations, one per month and one
per product sold, are solved by matrix-free conjugate gradients: each pass computes one
matrix-vector product on the executors, so time and memory are linear in cells and in products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import gross_margin, ratio, sum_or_zero, totals
from tallyhouse.functions.periods import month_index
from tallyhouse.modelling.solvers import (
    solve_conjugate_gradient,
    held_in_blocks,
    encode_categories,
)
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import materialize
from tallyhouse.settings import Calendar, month_number
from tallyhouse.sources.extracts import Extracts

# Maximum margin residual allowed in any period or product equation.
CONVERGENCE_TOLERANCE = 1e-12


def compute_like_for_like_margins(cells: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each period's reported margin and its margin adjusted to the all-time mix.

    ``cells`` has revenue and cost per period, customer and product. Rows without positive revenue
    or with a null product are excluded.
    """
    sales = materialize(
        cells.filter("revenue > 0 AND product_id IS NOT NULL")
        .withColumns(gross_margin())
        .select("period", "customer_id", "product_id", "revenue", "gross_profit"),
        "margin-cells",
    )
    n_periods = len(calendar.periods)
    period_index = month_index("period") - month_number(calendar.first)
    encoded_sales, products = encode_categories(sales, ["product_id"], "product_code")
    indexed_cells = encoded_sales.select(
        "customer_id",
        F.struct(
            period_index.alias("period"),
            (F.col("product_code") + n_periods).alias("product"),
            F.col("revenue").cast("double").alias("revenue"),
            F.col("gross_profit").cast("double").alias("profit"),
        ).alias("cell"),
    )
    adjusted_margins = _solve_adjusted_margins(
        indexed_cells, n_periods, products.count()
    )

    reported = sales.groupBy("period").agg(
        F.count("*").alias("cell_count"),
        *totals("revenue"),
        ratio(sum_or_zero("gross_profit"), sum_or_zero("revenue")).alias(
            "reported_margin"
        ),
    )
    return reported.withColumn(
        "like_for_like_margin", F.get(F.lit(adjusted_margins), period_index)
    )


def like_for_like_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly gross margin, both as reported and at a constant customer and product mix."""
    model = FinanceModel(Extracts(spark, folder))
    cells = model.ledger.customer_totals("period", "product_id")
    return compute_like_for_like_margins(cells, model.settings.calendar)


def _solve_adjusted_margins(
    indexed_cells: DataFrame, n_periods: int, n_products: int
) -> list[float]:
    """Solve for the period effects and centre them on the overall margin."""
    if not n_products:
        return [0.0] * n_periods

    def prepare_block(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        cell_lists = batch.column("cells")
        customer_index = np.repeat(
            np.arange(len(cell_lists)), cell_lists.value_lengths().to_numpy()
        )
        period, product, revenue, profit = (
            field.to_numpy() for field in cell_lists.flatten().flatten()
        )
        return customer_index, np.array([period, product]), revenue, profit

    def sum_by_level(levels: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(levels.ravel(), np.tile(amounts, 2), n_periods + n_products)

    def sum_demeaned_profit(
        block: tuple[np.ndarray, ...], effects: np.ndarray | None
    ) -> np.ndarray:
        """Sum actual or modelled profit per level, after removing each customer's mean margin."""
        customer_index, levels, revenue, profit = block
        if effects is not None:
            profit = revenue * effects[levels].sum(axis=0)
        mean_margin = np.bincount(customer_index, profit) / np.bincount(
            customer_index, revenue
        )
        return sum_by_level(levels, profit - revenue * mean_margin[customer_index])

    def sum_actuals(block: tuple[np.ndarray, ...]) -> np.ndarray:
        _, levels, *amounts = block
        return np.array(
            [
                sum_demeaned_profit(block, None),
                *(sum_by_level(levels, a) for a in amounts),
            ]
        )

    # The collected lists are bounded: a customer has at most one cell per month and product.
    customers = indexed_cells.groupBy("customer_id").agg(
        F.collect_list("cell").alias("cells")
    )
    with held_in_blocks(customers.select("cells"), prepare_block) as sum_blocks:
        rhs, revenue, profit = sum_blocks(sum_actuals)
        effects = solve_conjugate_gradient(
            lambda vector: sum_blocks(lambda block: sum_demeaned_profit(block, vector)),
            rhs,
            np.where(revenue > 0, revenue, 1),
            CONVERGENCE_TOLERANCE,
        )[:n_periods]
    centred_effects = effects - np.average(effects, weights=revenue[:n_periods])
    return (centred_effects + profit.sum() / revenue.sum()).tolist()
