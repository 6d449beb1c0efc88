from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries, suffix_buckets
from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.suffix_sorting import ByteSlices
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def brute_force_remove_repeats(texts, length):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(doc[i : i + length]) for i in range(len(doc) - length + 1)]
        for doc in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes):
        removal_mask = bytearray(len(data))
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def test_multikey_quicksort_matches_lexicographic_order():
    rng = np.random.default_rng(1)
    data = bytes(rng.choice([0, 0, 0, 0, 1, 255], 400).tolist())
    starts = rng.integers(370, size=2000)
    lengths = rng.integers(31, size=2000)
    slices = ByteSlices(data, starts, lengths)
    order = slices.sort(np.arange(2000))
    sorted_slices = [data[starts[i] : starts[i] + lengths[i]] for i in order]
    assert sorted(order) == list(range(2000)) and sorted_slices == sorted(sorted_slices)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_slices], sorted_slices)
    ]
    assert slices.adjacent_prefixes(order).tolist() == prefix_lengths


@pytest.mark.parametrize(
    "length, split",
    [
        (400, {}),
        (400, {"bucket_bytes": 1500}),
        (40, {"bucket_bytes": 4000, "max_ranges": 5}),
        (16, {"bucket_bytes": 4000}),
    ],
)
def test_removal_matches_brute_force_regardless_of_suffix_bucketing(
    spark, monkeypatch, length, split
):
    if split:
        monkeypatch.setattr(suffix_buckets, "_PIECE_WINDOWS", 700)
        monkeypatch.setattr(suffix_buckets, "_BATCH_BYTES", 20_000)
    rng = random.Random(2)

    def generate_noise(size):
        return "".join(rng.choices("ab\x00é", k=size))

    prose = generate_prose(rng, 400).encode("ascii", "ignore").decode()
    at_threshold = prose[:length]
    below_threshold = prose[500 : 499 + length]
    frequent_passage = prose[-length + 3 :]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
    ]
    texts += [
        generate_noise(20) + frequent_passage + generate_noise(20) for _ in range(80)
    ] + [generate_noise(2000) for _ in range(5)]
    texts += ["z" * length, "y" * (length + 1), "period " * 300, *EDGE_CASE_TEXTS]
    texts += [
        prose[1000:1300],
        prose[1300:1600],
        prose[1100:1550],
        *[generate_prose(rng, 150)] * 3,
    ]

    result_rows = collect_sorted(
        remove_repeats(documents(spark, texts), min_bytes=length, **split)
    )
    for row, (spans, kept_bytes) in zip(
        result_rows, brute_force_remove_repeats(texts, length), strict=True
    ):
        assert ([tuple(span) for span in row.removed_spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert row.n_bytes - row.n_removed == len(kept_bytes)


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = [
        row.text for row in collect_sorted(read_table(spark, data_dir, "documents"))
    ]
    expected = [
        (len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in brute_force_remove_repeats(texts, 400)
    ]
    assert [
        row[-2:] for row in collect_sorted(queries.repeated_passages(spark, data_dir))
    ] == expected


def test_report_returns_removed_byte_count_and_original_length(spark, tmp_path):
    rng = random.Random(3)

    # Synthetic text: 60 words take 479 bytes at 7 letters each, or 299 bytes at 4 letters each.
    def make_passage(word_length):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(60)
        )

    passages = [make_passage(7)] * 2 + [make_passage(4)] * 2 + [make_passage(7)]
    texts = [
        f"{make_passage(7)}{i}{passage}{i}{make_passage(7)}"
        for i, passage in enumerate(passages)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_rows = collect_sorted(queries.repeated_passages(spark, str(tmp_path)))
    assert [row.n_removed for row in result_rows] == [479, 479, 0, 0, 0]
    assert [row.n_bytes for row in result_rows] == [len(text) for text in texts]
