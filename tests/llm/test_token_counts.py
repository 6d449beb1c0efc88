from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import token_counts
from tallyhouse.llm.token_counts import count_tokens, length_histogram
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    create_df,
)


def test_counts_match_huggingface_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    noisy_text = "".join(
        rng.choices(["it's", " ", "  ", "\n", " ", "12", "é", "?"], k=200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_prose(rng, 30_000),
        noisy_text,
        "a" + "\n " * 70_000 + "b",
    ]
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [
        row.n_tokens for row in collect_sorted(count_tokens(documents(spark, texts)))
    ] == expected


def test_counts_tokens_in_very_long_whitespace_run():
    assert token_counts.TokenCounter()(" " * 2_000_000 + "x") == 2_000_000


def test_histogram_supports_totals_quantiles_and_arbitrary_limits(spark):
    rng = random.Random(2)
    raw_lengths = [None, 0, 7, 7, 7, 4095, 4096, 10**7] + [
        rng.randrange(20_000) for _ in range(92)
    ]
    lengths = np.array([length or 0 for length in raw_lengths])
    histogram = length_histogram(
        create_df(spark, "n_tokens long", zip(raw_lengths)), limits=[7, 512]
    )

    histogram_rows = histogram.collect()
    assert sorted(row.n_tokens for row in histogram_rows) == sorted({*lengths, 512})
    limits = [1, 5000, 10**9]
    limit_rows = token_counts.truncated_totals(histogram, limits).collect()
    assert sorted(row.n_tokens for row in limit_rows) == limits
    for limit, *row in histogram_rows + limit_rows:
        n_at_limit = (lengths == limit).sum()
        n_over_limit = (lengths > limit).sum()
        truncated_total = np.minimum(lengths, limit).sum()
        assert row == [
            n_at_limit,
            n_over_limit,
            truncated_total,
            100,
            lengths.sum(),
            pytest.approx(1 - n_over_limit / 100),
        ]

    sorted_lengths = sorted(lengths)
    assert dict(
        token_counts.length_quantiles(histogram, [0, 0.03, 0.07, 0.5, 1]).collect()
    ) == {
        0: 0,
        0.03: 7,
        0.07: sorted_lengths[6],
        0.5: sorted_lengths[49],
        1: 10**7,
    }


def test_empty_corpus_histogram_contains_only_limit_rows(spark):
    histogram = length_histogram(count_tokens(documents(spark, [])), [8])
    assert collect_sorted_rows(histogram) == [(8, 0, 0, 0, 0, 0, None)]
