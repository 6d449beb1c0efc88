"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (``abuse_grammar``) works without training. Training on labelled documents improves it
in two Spark jobs: one extends the insult lexicon with words and stems that indicate toxicity, and
the other builds the histogram used to calibrate clause weights to probabilities. Scoring is a
single pass with no shuffle and depends only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.abuse_grammar import (
    WordClassCache,
    find_abusive_clauses,
    build_grammar,
)
from tallyhouse.llm.frames import (
    bounded_sample,
    with_columns_evaluated_once,
    map_texts,
    restore_columns,
    stash_columns,
    array_sum,
)
from tallyhouse.llm.minimise import minimise
from tallyhouse.llm.words import letter_words, text_or_empty
from tallyhouse.session import materialize

MAX_EXAMPLES = 100_000
MIN_PRECISION = 0.8
STEM_LENGTHS = range(3, 9)
_MATCHES_SCHEMA = (
    "n_words long,"
    " clauses array<struct<start: long, end: long, kinds: array<string>, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned insult lexicon (whole words and prefixes) and logistic regression coefficients.

    ``coefficients`` holds the intercept and the slopes for total clause weight and weight per 100
    words. By default one targeted insult flags any text, and an untargeted one only a short text.
    """

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 4.0, 0.6)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), *, text_col: str = "text"
) -> DataFrame:
    """Add the matched ``clauses``, a ``score`` from 0 to 1, and a ``toxic`` flag (score >= 0.5).

    Each clause has ``start`` and exclusive ``end`` offsets in code points, its match ``kinds`` and
    a ``weight``. Null and empty texts score the same as any text with no clauses. Each row is
    scored independently and in full, including duplicates. Empty input returns no rows.
    """
    df = _with_abusive_clauses(stash_columns(docs, text=F.col(text_col)), model)
    intercept, *slopes = model.coefficients
    log_odds = sum(
        (slope * x for slope, x in zip(slopes, _feature_columns())), F.lit(intercept)
    )
    score = 1 / (1 + F.exp(-log_odds))
    return restore_columns(
        df, docs, clauses=F.col("found.clauses"), score=score, toxic=score >= 0.5
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents for at most ``max_examples`` labels, sampled by id hash.

    The limit also bounds the size of the label broadcast and the learned lexicon. Null ids and
    labels other than 0 or 1 are ignored, and an id with conflicting labels counts as toxic. Returns
    the default model unless both classes are present.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    examples = texts.join(
        F.broadcast(bounded_sample(doc_labels, max_examples, "id")), "id"
    ).drop("id")

    model = _learn_insults(examples)
    bins = (
        _with_abusive_clauses(examples, model)
        .groupBy(
            *(F.round(x, 1).alias(f"x{n}") for n, x in enumerate(_feature_columns()))
        )
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    n_toxic, n_total = (sum(row[n] for row in bins) for n in (2, 3))
    if n_toxic in (0, n_total):
        return ToxicityModel()
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            np.array(sorted(bins)), model.coefficients
        ),
    )


def _with_abusive_clauses(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    word_classes = WordClassCache(model.words, model.stems)
    grammar = build_grammar()

    def match_clauses(text: str) -> tuple[int, list[tuple]]:
        return len(text.split()), list(
            find_abusive_clauses(text, word_classes, grammar)
        )

    return with_columns_evaluated_once(
        texts, found=map_texts(match_clauses, _MATCHES_SCHEMA, F.col("text"))
    )


def _feature_columns() -> list[Column]:
    weight = array_sum(F.col("found.clauses.weight"), "double")
    return [F.log1p(weight), F.log1p(100 * weight / (F.col("found.n_words") + 10))]


def _learn_insults(examples: DataFrame) -> ToxicityModel:
    """Learn the words, and stems of the remaining words, that occur mostly in toxic texts.

    Each word is counted once per distinct context (previous and next word), so duplicates of one
    toxic text cannot cause its rare, benign words to be learned as insults.
    """
    context_hash = F.xxhash64(
        F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)
    )

    def count_contexts(label: int) -> Column:
        return F.approx_count_distinct(
            F.when(F.col("label") == label, F.col("context")), 0.15
        )

    word_counts = materialize(
        with_columns_evaluated_once(examples, words=letter_words("text"))
        .select("label", "words", F.posexplode("words").alias("at", "term"))
        .select("label", F.lower("term").alias("term"), context_hash.alias("context"))
        .groupBy("term")
        .agg(count_contexts(1).alias("toxic"), count_contexts(0).alias("clean")),
        "word-contexts",
    )
    n_terms, n_toxic, n_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    is_significant = _is_significant_term(n_toxic / (n_toxic + n_clean), n_terms)

    stems = [
        F.when(F.length("term") > n, F.left("term", F.lit(n))) for n in STEM_LENGTHS
    ]
    stem_counts = (
        word_counts.filter(~is_significant)
        .select(
            F.explode(F.array_compact(F.array(*stems))).alias("term"), "toxic", "clean"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    significant_rows = (
        df.filter(is_significant).collect() for df in (word_counts, stem_counts)
    )
    return ToxicityModel(
        *(frozenset(row.term for row in rows) for rows in significant_rows)
    )


def _is_significant_term(base_rate: float, n_terms: int) -> Column:
    """Check for high precision and a significant likelihood ratio across ``n_terms`` tests."""
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = F.try_divide(toxic, toxic + clean)
    clean_contribution = F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + clean_contribution
    is_precise = (precision >= MIN_PRECISION) & (precision > base_rate)
    return F.coalesce(
        is_precise & (log_likelihood_ratio >= math.log(10 * n_terms)), F.lit(False)
    )


def _fit_logistic_regression(
    bins: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit coefficients on (x0, x1, n_toxic, n_total) bins, L2-regularised towards ``prior``."""
    design_matrix = np.column_stack([np.ones(len(bins)), bins[:, :2]])
    n_toxic, n_total = bins[:, 2], bins[:, 3]

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ coefficients
        delta = coefficients - prior
        softplus = np.logaddexp(0, log_odds)
        gradient = (
            design_matrix.T @ (n_total * np.exp(log_odds - softplus) - n_toxic) + delta
        )
        return n_total @ softplus - n_toxic @ log_odds + delta @ delta / 2, gradient

    return tuple(minimise(loss_and_gradient, np.array(prior), tolerance=1e-10).tolist())
