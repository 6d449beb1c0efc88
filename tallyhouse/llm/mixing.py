"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Targets for source, language and topic are interdependent: downsampling a source also downsamples
its languages. Raking assigns a factor to every category of every dimension and adjusts them in turn
until all marginals match their targets. A document's sampling probability is the product of its
categories' factors, capped at 1, so sampling is without replacement.

Spark aggregates token counts into a contingency table and later draws the sample; the texts are
never shuffled. Only that table is raked, and its size depends on the targets, not on the corpus.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    map_texts,
    restore_columns,
    stash_columns,
    uniform_draw,
)
from tallyhouse.session import materialize

_KEYWORD = re.compile(r"[^\W\d_]{6,}")


@dataclass(frozen=True)
class Target:
    """Target weights for one dimension: one per listed value, and one shared by all ``others``.

    Null is treated as a regular value. Weights are relative, and the weight of a category with no
    tokens is redistributed to the rest.
    """

    weights: Mapping[object, float]
    others: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("target weights must be finite and not negative")

    def member(self, value: Column) -> Column:
        """Return the value's 1-based index in ``weights``, or 0 if it is not listed."""
        categories = list(self.weights)
        null_index = categories.index(None) + 1 if None in self.weights else 0
        if all(category is None for category in categories):
            return F.when(value.isNull(), null_index).otherwise(0)
        return F.coalesce(
            F.array_position(F.lit(categories), value), F.lit(null_index)
        ).cast("int")


@dataclass(frozen=True)
class Mixture:
    """Fitted log factors for each category, and how well they meet the targets.

    ``largest_gap`` is the maximum error of any marginal as a share of the token budget. It stays
    above the tolerance if the targets are infeasible; a category with too few tokens is kept in full.
    """

    targets: Mapping[str, Target]
    log_factors: Mapping[str, list[float]]
    expected_tokens: float
    largest_gap: float


def add_token_counts_and_topics(
    docs: DataFrame, topics: int = 8, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are whitespace-separated words. The topic is the text's most frequent word of six or more
    letters (the first one on a tie), hashed into one of ``topics`` buckets. It needs no model, and
    is null for a text without such a word. A null text has no tokens.
    """

    def compute_text_stats(text: str) -> tuple[int, int | None]:
        keyword = Counter(_KEYWORD.findall(text.lower())).most_common(1)
        return len(text.split()), (
            zlib.crc32(keyword[0][0].encode()) % topics if keyword else None
        )

    work_df = stash_columns(docs, text=F.col(text_col))
    work_df = with_columns_evaluated_once(
        work_df,
        about=map_texts(compute_text_stats, "n_tokens long, topic int", F.col("text")),
    )
    return restore_columns(
        work_df, docs, n_tokens=F.col("about.n_tokens"), topic=F.col("about.topic")
    )


def token_totals(
    docs: DataFrame, dimensions: Sequence[str], *, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Sum token counts by ``dimensions`` into ``n_tokens``, ignoring null and negative counts."""
    token_sum = F.sum(F.greatest(F.col(tokens_col).cast("long"), F.lit(0))).alias(
        "n_tokens"
    )
    return materialize(docs.groupBy(*dimensions).agg(token_sum), "token-totals")


def tempered_target(
    totals: DataFrame, dimension: str, exponent: float, min_share: float = 0.001
) -> Target:
    """Return temperature-scaled weights: each value's token share raised to ``exponent``.

    Values below ``min_share`` are too small to fill an increased quota, so they share one and keep
    their proportions within it. As a result, at most ``1 / min_share`` values are listed.
    """
    total_tokens = totals.agg(F.sum("n_tokens")).first()[0]
    if not total_tokens:
        return Target({}, others=1.0)
    category_totals = totals.groupBy(dimension).agg(F.sum("n_tokens").alias("n_tokens"))
    counts = dict(
        category_totals.filter(F.col("n_tokens") >= min_share * total_tokens).collect()
    )
    weights = {
        value: (counts[value] / total_tokens) ** exponent
        for value in sorted(counts, key=repr)
    }
    return Target(
        weights,
        others=((total_tokens - sum(counts.values())) / total_tokens) ** exponent,
    )


def fit_mixture(
    totals: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 1e-9,
) -> Mixture:
    """Fit factors that retain an expected ``keep_share`` of the tokens, split as in ``targets``.

    Stops once an iteration changes the expected counts by at most ``tolerance`` of the budget. If
    targets conflict, the last dimension takes precedence.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "raking needs a target, and a share to keep above 0 and at most 1"
        )
    index_cols = [
        t.member(F.col(name)).alias(f"m{n}")
        for n, (name, t) in enumerate(targets.items())
    ]
    cells = totals.groupBy(*index_cols).agg(F.sum("n_tokens")).collect()
    *axes, tokens = np.array(sorted(cells), np.int64).reshape(-1, len(targets) + 1).T
    budget = keep_share * tokens.sum()

    quotas = []
    for axis, target in zip(axes, targets.values()):
        weights = np.array([target.others, *target.weights.values()], float)
        weights[np.bincount(axis, tokens, len(weights)) == 0] = 0
        quotas.append(budget * weights / (weights.sum() or 1))
    initial_log_factor = math.log(keep_share) / len(axes)
    factors = [np.where(quota > 0, initial_log_factor, -np.inf) for quota in quotas]

    def estimate_counts() -> np.ndarray:
        return tokens * np.exp(
            np.minimum(sum(f[axis] for f, axis in zip(factors, axes)), 0)
        )

    delta = math.inf
    while delta > tolerance * budget:
        previous_counts = estimate_counts()
        for axis, quota, factor in zip(axes, quotas, factors):
            marginal = np.bincount(axis, estimate_counts(), len(quota))
            nonzero = marginal > 0
            factor[nonzero] += np.log(quota[nonzero] / marginal[nonzero])
        delta = np.abs(estimate_counts() - previous_counts).sum()

    gaps = [
        np.abs(np.bincount(a, estimate_counts(), len(q)) - q).max()
        for a, q in zip(axes, quotas)
    ]
    log_factors = {name: factor.tolist() for name, factor in zip(targets, factors)}
    return Mixture(
        targets,
        log_factors,
        float(estimate_counts().sum()),
        float(max(gaps) / (budget or 1)),
    )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    *,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``sampled`` flag.

    Sampling uses a hash of ``keys`` and ``seed``, so it is deterministic across runs and retries,
    and rows with equal keys (including nulls) get the same draw. A category with no weight or no
    tokens has probability 0. Empty input returns no rows.
    """
    log_factors = [
        F.get(F.lit(mixture.log_factors[name]), target.member(F.col(name)))
        for name, target in mixture.targets.items()
    ]
    probability = F.exp(F.least(reduce(add, log_factors), F.lit(0.0)))
    work_df = stash_columns(
        docs, probability=probability, draw=uniform_draw(*keys, seed=seed)
    )
    return restore_columns(
        work_df, docs, "probability", sampled=F.col("draw") < F.col("probability")
    )


def mix_corpus(
    docs: DataFrame,
    dimensions: Sequence[str] = ("topic", "lang", "source"),
    *,
    exponent: float = 0.7,
    keep_share: float = 0.5,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Flag a sample that rebalances every dimension according to :func:`tempered_target`.

    ``docs`` must have ``n_tokens`` and the dimension columns. See :func:`sample_mixture` for the
    output columns.
    """
    totals = token_totals(docs, dimensions)
    targets = {name: tempered_target(totals, name, exponent) for name in dimensions}
    return sample_mixture(
        docs, fit_mixture(totals, targets, keep_share), keys=keys, seed=seed
    )
