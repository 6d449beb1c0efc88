"""Linear models with named coefficients: fitted on Spark, stored as a table, scored as a column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.modelling.solvers import (
    solve_conjugate_gradient,
    held_in_blocks,
    encode_categories,
)
from tallyhouse.session import literal_table

INTERCEPT = "intercept"
# Floating-point summation order across tasks changes the coefficients at about the twelfth digit.
# Rounding to far fewer digits keeps predictions deterministic for the same input.
COEFFICIENT_PLACES = 6

# Maps scores and labels to the per-row loss, gradient and Hessian with respect to the score.
LossFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def logistic_loss() -> LossFunction:
    def loss(score: np.ndarray, label: np.ndarray) -> tuple:
        softplus = np.logaddexp(0, score)
        probability = np.exp(score - softplus)
        return (
            softplus - label * score,
            probability - label,
            probability * (1 - probability),
        )

    return loss


def absolute_loss(smoothing_threshold: float) -> LossFunction:
    """Return an absolute loss smoothed near 0, with reweighted least squares weights as Hessian."""

    def loss(score: np.ndarray, label: np.ndarray) -> tuple:
        error = score - label
        scale = np.maximum(np.abs(error), smoothing_threshold)
        return (error**2 / scale + scale) / 2, error / scale, 1 / scale

    return loss


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients keyed by numeric column name, or ``column=value`` for one-hot features."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        loss: LossFunction,
        ridge: float,
        tolerance: float,
    ) -> LinearModel:
        """Run Newton's method until the relative change in mean loss is within ``tolerance``.

        ``training_df`` must be non-empty and have ``label`` and ``weight`` columns. Every value in
        ``categorical_cols`` gets a coefficient. One-hot features are never materialized: tasks sum
        the numeric features per category combination, and the system is solved from those sums.
        """
        encoded_df, lookup_df = encode_categories(
            training_df, categorical_cols, "_group"
        )
        groups = [
            [
                f"{name}={group[name]}"
                for name in categorical_cols
                if group[name] is not None
            ]
            for group in sorted(lookup_df.collect())
        ]
        design = _GroupedDesign([INTERCEPT, *numeric_cols], groups)
        columns = (
            F.col(name).cast("double") for name in ("label", "weight", *numeric_cols)
        )

        def split_by_group(batch: pa.RecordBatch) -> list[tuple]:
            group, label, weight, *features = (
                column.to_numpy() for column in batch.columns
            )
            features, order = np.column_stack(
                [np.ones(len(group)), *features]
            ), np.argsort(group)
            splits = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
            return [
                (group[idx[0]], label[idx], weight[idx], features[idx])
                for idx in splits
            ]

        with held_in_blocks(
            encoded_df.select("_group", *columns), split_by_group
        ) as sum_blocks:
            coef = step = np.zeros(len(design.names))
            best_loss = np.inf
            while True:
                trial = coef + step
                sums = sum_blocks(_make_group_aggregator(design.per_group(trial), loss))
                sums /= sums[:, -1, 1].sum()
                trial_loss = sums[:, -1, 0].sum() + ridge * (trial[1:] @ trial[1:]) / 2
                if abs(best_loss - trial_loss) <= tolerance * trial_loss:
                    return cls(
                        dict(
                            zip(design.names, trial.round(COEFFICIENT_PLACES).tolist())
                        )
                    )
                if trial_loss > best_loss:
                    step = step / 2
                else:
                    coef, best_loss, step = (
                        trial,
                        trial_loss,
                        design.newton_step(trial, sums, ridge),
                    )

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> LinearModel:
        return cls(dict(coefficients_df.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        pairs = self.coefficients.items()
        rows = ({"feature": name, "coefficient": value} for name, value in pairs)
        return literal_table(spark, rows, "feature string, coefficient double")

    def score(self) -> Column:
        score = F.lit(self.coefficients.get(INTERCEPT, 0.0))
        effects = defaultdict(dict)
        for name, coefficient in sorted(self.coefficients.items()):
            column, is_indicator, value = name.partition("=")
            if is_indicator:
                effects[column][value] = coefficient
            elif name != INTERCEPT:
                score += F.col(name).cast("double") * coefficient
        for column, by_value in effects.items():
            effect_map = F.map_from_arrays(
                F.lit(list(by_value)), F.lit(list(by_value.values()))
            )
            score += F.zeroifnull(F.try_element_at(effect_map, column))
        return score


class _GroupedDesign:
    """Maps model coefficients to per-group coefficients, adding one-hot terms to the intercept."""

    def __init__(self, numeric_features: list[str], groups: list[list[str]]):
        self.names = numeric_features + sorted(
            {name for group in groups for name in group}
        )
        feature_index = {name: i for i, name in enumerate(self.names)}
        pairs = [
            (i, feature_index[name]) for i, group in enumerate(groups) for name in group
        ]
        self._group, self._indicator = np.array(pairs, int).reshape(-1, 2).T
        self._groups = len(groups)
        self._width = len(numeric_features)

    def per_group(self, coefficients: np.ndarray) -> np.ndarray:
        group_coefficients = np.tile(coefficients[: self._width], (self._groups, 1))
        np.add.at(group_coefficients[:, 0], self._group, coefficients[self._indicator])
        return group_coefficients

    def gathered(self, group_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.names))
        sums[: self._width] = group_values.sum(axis=0)
        np.add.at(sums, self._indicator, group_values[self._group, 0])
        return sums

    def newton_step(
        self, coefficients: np.ndarray, sums: np.ndarray, ridge: float
    ) -> np.ndarray:
        hessian, gradient = sums[:, :-2], sums[:, -2]
        penalty = np.append(0, np.full(len(coefficients) - 1, ridge))

        def apply_hessian(step: np.ndarray) -> np.ndarray:
            group_products = np.einsum("gij,gj->gi", hessian, self.per_group(step))
            return self.gathered(group_products) + penalty * step

        diagonal = self.gathered(np.einsum("gii->gi", hessian)) + ridge
        negative_gradient = -self.gathered(gradient) - penalty * coefficients
        return solve_conjugate_gradient(
            apply_hessian, negative_gradient, diagonal, 1e-14
        )


def _make_group_aggregator(
    coefficients: np.ndarray, loss: LossFunction
) -> Callable[[list[tuple]], np.ndarray]:
    """Return an aggregator that stacks each group's Hessian, gradient row and loss/weight row."""

    def aggregate_block(block: list[tuple]) -> np.ndarray:
        num_groups, num_features = coefficients.shape
        sums = np.zeros((num_groups, num_features + 2, num_features))
        for group, label, weight, features in block:
            row_loss, gradient, hessian = loss(features @ coefficients[group], label)
            sums[group, :-2] = features.T @ (features * (weight * hessian)[:, None])
            sums[group, -2] = (weight * gradient) @ features
            sums[group, -1, :2] = weight @ row_loss, weight.sum()
        return sums

    return aggregate_block
