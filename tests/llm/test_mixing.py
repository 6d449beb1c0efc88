from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import Target, sample_mixture, fit_mixture, token_totals
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, collect_sorted, create_df

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": Target({"web": 2, "books": 1}, others=1),
    "lang": Target({"en": 0.5, "de": 0.3, None: 0.2}),
    "topic": Target({0: 1, 1: 1}),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)

    def make_document(doc_id):
        source = rng.choices(["web", "books", "news", "blogs"], [6, 2, 1, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [8, 1, 1] if source == "web" else [2, 2, 1]
        )[0]
        return doc_id, source, lang, int(rng.random() < 0.4), rng.randint(50, 150)

    return create_df(spark, SCHEMA, map(make_document, range(12_000)))


@pytest.fixture(scope="module")
def totals(docs):
    return token_totals(docs, list(TARGETS))


@pytest.mark.parametrize("keep_share", [0.2, 0.55])
def test_mixture_matches_all_target_marginals(docs, totals, keep_share):
    mixture = fit_mixture(totals, TARGETS, keep_share)
    result_pdf = (
        sample_mixture(docs, mixture).toPandas().fillna("-").replace("blogs", "news")
    )
    token_budget = keep_share * result_pdf.n_tokens.sum()
    target_shares = {
        "source": [0.25, 0.25, 0.5],
        "lang": [0.2, 0.3, 0.5],
        "topic": [0.5, 0.5],
    }
    for column, shares in target_shares.items():
        groups = result_pdf[column]
        probs = result_pdf.probability
        expected_tokens = (result_pdf.n_tokens * probs).groupby(groups).sum()
        np.testing.assert_allclose(expected_tokens / token_budget, shares, atol=1e-6)
        stddev = np.sqrt(
            (result_pdf.n_tokens**2 * probs * (1 - probs)).groupby(groups).sum()
        )
        sampled_tokens = (
            (result_pdf.n_tokens * result_pdf.sampled).groupby(groups).sum()
        )
        assert ((sampled_tokens - expected_tokens).abs() < 4 * stddev).all()
    assert mixture.largest_gap < 1e-6

    uncapped_pdf = result_pdf[result_pdf.probability < 1]
    groups = pd.get_dummies(uncapped_pdf[list(target_shares)], dtype=float)
    log_probs = np.log(uncapped_pdf.probability)
    np.testing.assert_allclose(
        groups @ np.linalg.lstsq(groups, log_probs)[0], log_probs, atol=1e-9
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, totals):
    mixture = fit_mixture(totals, TARGETS, 0.2)

    def sample_ids(df, seed):
        return collect_sorted_rows(
            sample_mixture(df, mixture, seed=seed).where("sampled"), "doc_id"
        )

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(5), 1) != sample_ids(docs, 2)
    )


def test_undersized_group_is_fully_sampled_and_gap_is_reported(spark):
    rows = [
        (0, "big", None, 0, 900),
        (1, "small", None, 0, 100),
        (2, "unwanted", None, 0, None),
    ]
    docs = create_df(spark, SCHEMA, rows)
    targets = {"source": Target({"big": 1, "small": 1, "absent": 5})}
    mixture = fit_mixture(token_totals(docs, ["source"]), targets, 0.5)
    probs = [row.probability for row in collect_sorted(sample_mixture(docs, mixture))]
    assert probs == pytest.approx([250 / 900, 1, 0])
    assert mixture.largest_gap == pytest.approx(0.3)


def test_tempering_flattens_shares_and_merges_small_groups(spark):
    token_counts_df = create_df(
        spark,
        "source string, n_tokens long",
        [("a", 64), (None, 32), ("c", 3), ("d", 1)],
    )
    target = mixing.tempered_target(token_counts_df, "source", 0.5, min_share=0.05)
    assert target.weights == pytest.approx({"a": 0.8, None: 0.32**0.5})
    assert target.others == pytest.approx(0.2)


def test_texts_with_same_keyword_get_same_topic(spark):
    texts = [
        "Harbour ships leave the harbour",
        "a HARBOUR, a lantern",
        "no long word",
        None,
    ]
    first, second, *rest = collect_sorted(
        mixing.add_token_counts_and_topics(documents(spark, texts))
    )
    assert first.topic == second.topic is not None
    assert [(row.n_tokens, row.topic) for row in rest] == [(3, None), (0, None)]
