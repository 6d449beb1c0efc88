from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.order_minhash import OrderMinHash, banded_edit_distance
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    create_df,
    words,
)

METHOD = OrderMinHash()


def edit_distance(left, right) -> int:
    offsets = row = np.arange(len(right) + 1)
    for n, item in enumerate(left, 1):
        row = np.append(n, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def connected_component_labels(num_nodes, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(texts) -> list[tuple[int, int]]:
    """Find similar pairs by full edit distance, skipping those with under 10% shingle overlap."""
    shingles = [METHOD.shingles(text or "") for text in texts]
    shingle_sets = [set(doc_shingles.tolist()) for doc_shingles in shingles]
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingles), 2)
        if 10 * len(shingle_sets[a] & shingle_sets[b])
        >= min(len(shingle_sets[a]), len(shingle_sets[b]))
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]


def apply_random_edits(rng, tokens, num_edits) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"]
    return edited


def test_banded_edit_distance_matches_full_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(2000):
        left, right = (rng.integers(3, size=rng.integers(1, 14)) for _ in range(2))
        limit = int(rng.integers(15))
        distance = edit_distance(left, right)
        assert banded_edit_distance(left, right, limit) == (
            distance if distance <= limit else None
        )
    long_seq = np.arange(5000)
    assert banded_edit_distance(long_seq, np.delete(long_seq, [7, 4000]), 1000) == 2


def test_sketch_is_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(bands=400)
    shingles = METHOD.shingles(" ".join(words(random.Random(2), 400)))

    def collision_rate(other_shingles):
        return (minhash.sketch(shingles) == minhash.sketch(other_shingles)).mean()

    assert collision_rate(shingles[:-20]) > 0.7
    assert collision_rate(np.roll(shingles, 200)) < 0.2
    assert collision_rate(np.tile(shingles, 2)) < 0.15


def test_connected_components_on_star_and_long_path_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(range(60)), *((100, n) for n in range(61, 140)), (5, 5), (1, 0)]
    edges += [tuple(rng.sample(range(140, 200), 2)) for _ in range(30)]
    roots = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    expected = connected_component_labels(200, edges)
    assert roots.keys() == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[root] for node, root in roots.items())
    assert len(set(roots.values())) == len({expected[node] for node in roots})


@pytest.mark.parametrize("split", [{}, {"small_bucket": 2, "block_shingles": 2048}])
def test_candidate_edges_are_preserved_regardless_of_bucket_splitting(spark, split):
    rng = random.Random(4)
    base = words(rng, 100)
    boilerplate = words(rng, 70)
    edit_chain = [words(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    templated_docs = [boilerplate + words(rng, 30) for _ in range(60)]
    token_lists = (
        [apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(60)]
        + edit_chain
        + templated_docs
    )
    token_lists += [apply_random_edits(rng, doc, 2) for doc in templated_docs[:10]] + [
        base[50:] + base[:50]
    ]
    texts = (
        [" ".join(tokens) for tokens in token_lists]
        + EDGE_CASE_TEXTS
        + ["Same text!", "same, TEXT"] * 20
    )
    rng.shuffle(texts)

    # With few bands and one min-hash per band, most edges must be found within large LSH buckets.
    minhash = OrderMinHash(minima=1, bands=3)
    sketches = [minhash.sketch(minhash.shingles(text or "")) for text in texts]
    edges = [
        (a, b)
        for a, b in find_similar_pairs(texts)
        if (sketches[a] == sketches[b]).any()
    ]
    expected = connected_component_labels(len(texts), edges)
    rows = collect_sorted(
        find_near_duplicates(documents(spark, texts), minhash, **split)
    )
    assert [row.class_id for row in rows] == expected
    assert [row.class_size for row in rows] == [
        expected.count(label) for label in expected
    ]


def test_sample_data_clusters_match_brute_force(spark, sample_data):
    docs = read_table(spark, str(sample_data / "sf0.01"), "documents")
    rows = collect_sorted(find_near_duplicates(docs))
    edges = find_similar_pairs([row.text for row in rows])
    expected = connected_component_labels(len(rows), edges)
    assert len(edges) > 100
    assert [row.class_id for row in rows] == [rows[root].doc_id for root in expected]


def test_near_duplicate_cluster_produces_few_prefix_filter_rows(spark, monkeypatch):
    row_counts = []
    original_rarest_shingles = near_duplicates._rarest_shingles

    def record_row_count(*args):
        prefixes_df = original_rarest_shingles(*args)
        row_counts.append(prefixes_df.count())
        return prefixes_df

    monkeypatch.setattr(near_duplicates, "_rarest_shingles", record_row_count)
    rng = random.Random(5)
    base = words(rng, 200)
    token_lists = [apply_random_edits(rng, base, 1) for _ in range(300)] + [
        base[:150] + words(rng, 50)
    ]
    rows = collect_sorted(
        find_near_duplicates(
            documents(spark, [" ".join(tokens) for tokens in token_lists])
        )
    )
    assert [row.class_id for row in rows] == [0] * 300 + [300]
    assert row_counts[0] < len(token_lists)
