"""Tests for toxicity scoring. The insults and threats are synthetic and target no one."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import abuse_grammar as grammar
from tallyhouse.llm import queries
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    create_df,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What an idiot", [1]),
        ("You are an idiot.", [2]),
        ("You're such a moron!", [2.5]),
        ("You are not an idiot.", [0.2]),
        ("You aren’t stupid.", [0.2]),
        ("Not that I care, you idiot", [2]),
        ("She called him an idiot.", [0.5]),
        ('The word "idiot" is rude', [0.25]),
        ('He said "hello." You idiot!', [2]),
        ("I will kill you.", [4]),
        ("You should die", [4]),
        ("I will never hurt you", [0.4]),
        ("You should close it, then kill the process.", []),
        ("Not now. Idiot. Thank you.", [1]),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    word_classes = grammar.WordClassCache(frozenset(), frozenset())
    clauses = grammar.find_abusive_clauses(text, word_classes, grammar.build_grammar())
    assert [clause[-1] for clause in clauses] == pytest.approx(weights)


def test_composed_transducer_matches_sequential_stages():
    rng = random.Random(1)
    stages = grammar.build_stages()
    composed = grammar.build_grammar()
    for _ in range(300):
        symbols = input_symbols = rng.choices(grammar.ALPHABET, k=20)
        weights = np.ones(20)
        for stage in stages:
            symbols, stage_weights = zip(*stage.transduce(symbols))
            weights *= stage_weights
        actual_symbols, actual_weights = zip(*composed.transduce(input_symbols))
        assert (actual_symbols, actual_weights) == (symbols, pytest.approx(weights))


def test_default_model_scores_without_training(spark):
    long_text = generate_prose(random.Random(2), 20_000)
    texts = [
        f"{long_text} You idiot!",
        f"{long_text} A stupid bug.",
        "You are not an idiot.",
        *EDGE_CASE_TEXTS,
    ]
    toxic_row, *benign_rows = collect_sorted(score_toxicity(documents(spark, texts)))
    (clause,) = toxic_row.clauses
    assert (
        toxic_row.toxic and toxic_row.text[clause.start : clause.end] == " You idiot!"
    )
    assert all(0 < row.score < 0.5 for row in benign_rows)


def test_training_learns_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(3)

    def make_text(*extra_words):
        tokens = words(rng, 60)
        for word in extra_words:
            tokens.insert(rng.randrange(60), word)
        return " ".join(tokens)

    toxic_texts = [
        make_text("zork", "zork", f"grum{rng.choice('abcdefghijkl')}")
        for _ in range(25)
    ]
    toxic_texts += [make_text("zork", "zork", "innocent")] * 15
    texts = toxic_texts + [make_text() for _ in range(300)]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (None, 1),
        (50, None),
        (0, 1),
    ]
    model = train_toxicity(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert (model.words, model.stems) == ({"zork"}, {"gru", "grum"})
    unseen_docs = documents(
        spark, [make_text("Zork", "grumz", "zork"), make_text("innocent")]
    )
    assert [
        row.toxic for row in collect_sorted(score_toxicity(unseen_docs, model))
    ] == [True, False]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_empty_or_single_class_labels_return_default_model(spark, labels):
    docs = documents(spark, ["some text", None])
    assert (
        train_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels)) == ToxicityModel()
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.1"
    true_labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    is_held_out = true_labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    # Flip the held-out labels so that leakage into training would show up in the predictions.
    flipped_labels = true_labels.assign(
        toxic=true_labels.toxic.where(~is_held_out, 1 - true_labels.toxic)
    )
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    rows_by_id = collect_by_key(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert [rows_by_id[doc_id].held_out for doc_id in true_labels.doc_id] == list(
        is_held_out
    )
    predictions = true_labels.doc_id.map(lambda doc_id: rows_by_id[doc_id].predicted)[
        is_held_out
    ]
    positive_rates = predictions.groupby(true_labels.toxic).mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
