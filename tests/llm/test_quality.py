from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    build_language_references,
)
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    CONTENT_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    create_df,
)


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    return build_language_references(
        documents(spark, [generate_prose(rng, 200) for _ in range(30)])
    )


def reference_quality_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark, references):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "\x0b", "😀# ", "<é> ", "\r\n"]
    texts = EDGE_CASE_TEXTS + ["a " * n for n in range(4, 8)]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 5)]
    for row in assess_quality(documents(spark, texts), references).collect():
        assert (*row[4:9], row.base_failed) == reference_quality_counts(row.text)
        assert not (row.kept and row.base_failed)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(*map(F.lit, p)) for p in pairs))
        .first()
    )
    assert tuple(distances) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_distances_separate_low_quality_text_from_prose(spark, references):
    rng = random.Random(3)
    text = generate_prose(rng, 300)
    keywords = " ".join(rng.sample(CONTENT_WORDS, 1000))
    texts = [text, text.upper(), text.replace(" ", "$$$ "), keywords]
    prose, uppercase, symbol_heavy, keyword_only = collect_sorted(
        assess_quality(documents(spark, texts), references)
    )
    assert [row.kept for row in (prose, uppercase, symbol_heavy, keyword_only)] == [
        True,
        False,
        False,
        False,
    ]
    assert keyword_only.char_distance < 0.17 < symbol_heavy.char_distance

    reference = references.first()
    word_counts = Counter(text.split())
    shares = [word_counts[word] / 300 for word in reference.common_words]
    share_pairs = list(zip([*shares, 1 - sum(shares)], reference.word_shares))
    divergence = (
        sum(x * math.log2(2 * x / sum(pair)) for pair in share_pairs for x in pair if x)
        / 2
    )
    assert prose.word_distance == pytest.approx(math.sqrt(divergence))


def test_skips_distances_for_short_texts_and_unknown_languages(spark, references):
    uppercase_text = generate_prose(random.Random(4), 100).upper()
    rows = [
        (0, "A B C D E F G H I J", "xx"),
        (1, uppercase_text, None),
        (2, uppercase_text, "unheard-of"),
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    for row in assess_quality(docs, references).collect():
        assert (row.char_distance, row.word_distance, row.kept) == (None, None, True)


def test_verdicts_agree_with_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    by_label = verdicts_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).groupBy("quality")
    keep_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98
