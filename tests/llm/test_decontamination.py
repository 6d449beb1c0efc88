from __future__ import annotations

import random
import re

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    create_df,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenise(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    tokens = tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        for ngram in (item[n : n + 13] for n in range(max(len(item) - 12, bool(item)))):
            for start in (
                n for n in range(len(tokens)) if tokens[n : n + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(tokens),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    long_text = generate_prose(rng, 30)
    medium_text = generate_prose(rng, 20)
    single_ngram = generate_prose(rng, 13)
    items = [
        (2, long_text),
        (2, long_text),
        (10, long_text),
        (3, medium_text),
        (4, single_ngram),
        (None, "tor tor"),
    ]
    items += [(5, "Two WORDS"), (6, "É"), (7, None), (8, "..."), (9, "a a a")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        f"{generate_prose(rng, 247)} {single_ngram}",
        f"{generate_prose(rng, 248)} {single_ngram}",
        f"{long_text} -- {medium_text} two\nwords! {long_text}",
        " ".join(single_ngram.split()[:12]),
        "é tor-tor É two",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, items),
        broadcast_bytes=broadcast_bytes,
    )
    for row in collect_sorted(result_df):
        hit_positions = [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text, items)
        assert row.n_hit == len(hit_positions)


def test_drops_contaminated_documents_and_removes_hit_spans_below_threshold(spark):
    filler = generate_prose(random.Random(2), 200)
    texts = [
        "The answer: 42.",
        f"- The ANSWER, 42! {filler} the answer 42. End",
        filler,
        None,
    ]
    cleaned_df = decontaminate(
        documents(spark, texts), create_df(spark, ITEM_SCHEMA, [(1, "the answer 42")])
    )
    assert cleaned_df.columns == ["doc_id", "text", "lang", "source"]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, f"- {filler} End"),
        (2, filler),
        (3, None),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_benchmark_overlap_matches_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, str(folder)).collect(), expected)
