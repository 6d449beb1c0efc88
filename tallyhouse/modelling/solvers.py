"""Iterative solvers that keep the data on the executors and only the parameters on the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import materialize

# Applies a function to every cached block of a table and sums the results.
SumAggregator = Callable[[Callable[[Any], np.ndarray]], np.ndarray]


class ConvergenceError(ArithmeticError):
    """Raised when a solver encounters NaN or infinite values and cannot converge."""


@contextmanager
def held_in_blocks(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], Any]
) -> Iterator[SumAggregator]:
    """Cache the result of ``prepare`` for each Arrow batch of ``rows``, which must be non-empty.

    Passes over the blocks need no query planning or writes, and lost blocks are recomputed from
    ``rows``. Callbacks must not reference this package, which may not be installed on executors.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [pickle.dumps(prepare(batch))]})

    blocks = rows.mapInArrow(serialize_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda func: blocks.map(func).treeReduce(add)
    finally:
        blocks.unpersist()


def encode_categories(
    rows: DataFrame, columns: Sequence[str], output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Index the combinations of ``columns`` from 0; return the encoded rows and the lookup table.

    The columns are master data attributes, so cardinality is bounded by the model's parameter count.
    """
    rows = rows.withColumn("_member", F.struct(*columns))
    index = F.row_number().over(Window.orderBy("_member")) - 1
    lookup_df = materialize(
        rows.select("_member").distinct().withColumn(output_col, index), "codes"
    )
    return join_lookup(rows, lookup_df, "_member").drop("_member"), lookup_df.select(
        output_col, "_member.*"
    )


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a matrix-free, positive semi-definite linear operator.

    ``diagonal`` approximates the operator's diagonal and is used as a Jacobi preconditioner.
    Iteration stops when every residual, divided by its diagonal entry, is within ``tolerance``, or
    when the search direction lies in the operator's null space.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    while not np.abs(residual / diagonal).max() <= tolerance:
        if not np.isfinite(rho):
            raise ConvergenceError("the equations hold numbers that are not finite")
        product = matvec(direction)
        if (curvature := direction @ product) <= 1e-14 * (direction**2 @ diagonal):
            break
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return solution
