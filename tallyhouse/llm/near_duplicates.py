"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Exact duplicates are collapsed first. Texts that share an LSH bucket are candidate pairs, and a
cluster is a connected component of the pairs verified by alignment. Every candidate is covered
without expanding a large bucket into all of its pairs:

1. Each text is aligned with the most central member of each of its buckets. This links a group of
   near duplicates of any size in linear time.
2. Buckets that still span several clusters are resolved exactly. In small buckets, texts from
   different clusters are aligned. Large buckets, typically caused by boilerplate, use prefix
   filtering: two similar texts must share one of their rarest shingles, and boilerplate is not rare.

For alignment, texts are partitioned into blocks of bounded size, and a task processes two blocks
at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components, relabel
from tallyhouse.llm.frames import (
    map_texts,
    restore_columns,
    stash_columns,
    settled,
    prepare_skew_join,
)
from tallyhouse.llm.order_minhash import OrderMinHash, hash_with_occurrence
from tallyhouse.llm.words import text_or_empty
from tallyhouse.operators.ranking import top_n_per_group

SMALL_BUCKET_SIZE = 32
BLOCK_SHINGLES = 1 << 18
# Minimum text length assumed when sizing blocks, which bounds the number of pairs per block.
_MIN_SHINGLES = 256
_MEMBER_COLUMNS = ("node", "length", "block")


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the document's cluster) and ``class_size``.

    Ids must be integers. Case and ASCII punctuation are ignored. Texts without words match only if
    they are identical, with null treated as empty. Rows with the same id count as one document,
    using the text with the lowest hash. Rows with a null id are not clustered and get nulls. Empty
    input returns no rows. ``small_bucket`` and ``block_shingles`` only affect how work is split.
    """
    work_df = stash_columns(
        docs, id=F.col(id_col).cast("long"), text=text_or_empty(text_col)
    )
    clusters = _cluster_duplicates(work_df, method, small_bucket, block_shingles)
    return restore_columns(
        work_df.join(clusters, "id", "left"), docs, "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster (the one with the smallest id) and all rows with a null id."""
    work_df = stash_columns(
        docs, id=F.col(id_col).cast("long"), text=text_or_empty(text_col)
    )
    clusters = _cluster_duplicates(work_df, method, SMALL_BUCKET_SIZE, BLOCK_SHINGLES)
    # Carry only the hash alongside the input columns to avoid shuffling a second copy of the text.
    hashed = work_df.withColumn("hash", F.xxhash64("text")).drop("text")
    representatives = hashed.join(clusters.filter("id = class_id"), "id", "semi")
    deduplicated = top_n_per_group(representatives, ["id"], ["hash"], 1)
    return restore_columns(deduplicated, docs).union(
        restore_columns(work_df.filter("id IS NULL"), docs)
    )


def _cluster_duplicates(
    work_df: DataFrame, method: OrderMinHash, small_bucket: int, block_shingles: int
) -> DataFrame:
    texts = work_df.select("id", F.xxhash64("text").alias("hash"), "text").filter(
        "id IS NOT NULL"
    )
    sketches = settled(_compute_sketches(texts, method), "sketches")
    unique_sketches = top_n_per_group(sketches, ["digest"], ["id"], 1)
    members = settled(
        _bucket_members(unique_sketches, block_shingles), "bucket-members"
    )
    # These tables grow with the corpus, so force sort-merge joins to prevent an accidental broadcast.
    texts = settled(
        texts.withColumnRenamed("id", "node")
        .join(members.hint("merge"), ["node", "hash"], "semi")
        .dropDuplicates(["node", "hash"])
        .select("node", F.make_valid_utf8("text").alias("text")),
        "candidate-texts",
    ).hint("merge")

    centre_pairs = settled(_pair_with_centres(members, method), "central-pairs")
    initial_labels = settled(
        connected_components(_verify_candidate_pairs(centre_pairs, texts, method)),
        "classes",
    )
    members = relabel(members.withColumn("root", F.col("node")), "root", initial_labels)
    cross_pairs = _cross_cluster_pairs(
        members, texts, method, small_bucket, block_shingles
    )
    edges = _verify_candidate_pairs(
        cross_pairs.join(centre_pairs, ["one", "other"], "anti"), texts, method
    )
    merged_labels = connected_components(
        relabel(relabel(edges, "a", initial_labels), "b", initial_labels)
    )

    exact_groups = sketches.groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    exact_groups = relabel(
        exact_groups.withColumn("root", F.col("node")), "root", initial_labels
    )
    exact_groups = settled(relabel(exact_groups, "root", merged_labels), "copy-classes")
    clusters = exact_groups.groupBy("root").agg(
        F.min("node").alias("class_id"), F.sum("copies").alias("class_size")
    )
    assignments = sketches.select("id", "digest").join(
        exact_groups.join(prepare_skew_join(clusters), "root"), "digest"
    )
    return assignments.select("id", "class_id", "class_size").hint("merge")


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_text(text: str) -> tuple[bytes, int, np.ndarray]:
        shingles = method.shingles(text)
        return xxhash.xxh3_128_digest(shingles), len(shingles), method.sketch(shingles)

    sketch = map_texts(
        sketch_text, "digest binary, length long, buckets array<long>", F.col("text")
    )
    sketched = texts.select("id", "hash", sketch.alias("sketch"))
    return top_n_per_group(sketched, ["id"], ["hash"], 1).select(
        "id", "hash", "sketch.*"
    )


def _bucket_members(unique_sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return texts that share a bucket, with their shared ``buckets``, ``centrality`` and ``block``.

    A block groups texts of similar length that have the same largest bucket, so most candidate
    pairs fall within a few blocks. Each bucket is salted into as many blocks as its size requires.
    """
    entries = unique_sketches.select(
        F.col("id").alias("node"), "hash", "length", F.explode("buckets").alias("key")
    )
    bucket_sizes = (
        entries.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    members = (
        entries.join(prepare_skew_join(bucket_sizes), "key")
        .groupBy("node", "hash", "length")
        .agg(
            F.collect_list(F.struct("size", "key")).alias("buckets"),
            F.sum("size").alias("centrality"),
        )
    )
    largest_bucket = F.array_max("buckets")
    log_length = F.ceil(F.log2(F.greatest("length", F.lit(_MIN_SHINGLES))))
    num_blocks = F.ceil(largest_bucket["size"] * F.pow(2, log_length) / block_shingles)
    salt = F.pmod(F.xxhash64("node"), num_blocks)
    return members.withColumn("block", F.xxhash64(largest_bucket.key, log_length, salt))


def _pair_with_centres(members: DataFrame, method: OrderMinHash) -> DataFrame:
    entries = members.select(
        F.struct(*_MEMBER_COLUMNS).alias("one"), "centrality", F.inline("buckets")
    )
    centre = F.max(F.struct("centrality", "one")).one.alias("other")
    centres = prepare_skew_join(entries.groupBy("key").agg(centre))
    return _distinct_candidate_pairs(entries.join(centres, "key"), method)


def _cross_cluster_pairs(
    members: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    small_bucket: int,
    shard_size: int,
) -> DataFrame:
    """Return cross-cluster candidate pairs from buckets that span multiple clusters."""
    member = F.struct(*_MEMBER_COLUMNS).alias("one")
    # Buckets of size two are already covered by the comparison with their centre.
    entries = members.select(member, "root", F.inline("buckets")).filter(
        F.col("size") > 2
    )
    unresolved = _filter_multi_cluster_groups(entries, F.lit(1))
    is_small = F.col("size") <= small_bucket
    large_bucket_members = (
        unresolved.filter(~is_small).select("one.node", "one", "root").distinct()
    )
    prefixes = _rarest_shingles(
        large_bucket_members.join(texts, "node"), method, shard_size
    )
    prefix_entries = _filter_multi_cluster_groups(prefixes, F.size("holders")).select(
        "key", "root", "largest", F.explode("holders").alias("one")
    )
    groups = unresolved.filter(is_small).drop("size").unionByName(prefix_entries)

    # Exclude each group's largest cluster from one side of the join so it never pairs with itself.
    minority_entries = groups.filter(F.col("root") != F.col("largest")).select(
        "key", F.col("one").alias("other"), F.col("root").alias("other_root")
    )
    is_canonical_pair = (F.col("root") == F.col("largest")) | (
        F.col("root") < F.col("other_root")
    )
    return _distinct_candidate_pairs(
        groups.join(minority_entries, "key").filter(is_canonical_pair), method
    )


def _filter_multi_cluster_groups(entries: DataFrame, texts: Column) -> DataFrame:
    """Keep entries whose ``key`` spans multiple clusters, and add that key's ``largest`` cluster.

    ``texts`` is the number of texts per entry, which is summed to rank the clusters.
    """
    multi_cluster_keys = (
        entries.groupBy("key", "root")
        .agg(F.sum(texts).alias("count"))
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            F.count("*").alias("classes"),
        )
        .filter(F.col("classes") > 1)
    )
    return settled(
        entries.join(prepare_skew_join(multi_cluster_keys.drop("classes")), "key"),
        "mixed-groups",
    )


def _rarest_shingles(
    crowded: DataFrame, method: OrderMinHash, shard_size: int
) -> DataFrame:
    """Build an inverted index of the prefix shingles that may link clusters.

    A text's prefix has one more shingle than its allowed edits can remove. Any global ordering
    keeps the filter exact. Here, shingles found in only one cluster sort first (they cannot link
    clusters, so they are not emitted), followed by the rest in ascending frequency. Each shard
    receives counts only for its own shingles, and emits one row per shingle (``key``) and cluster
    (``root``) listing the texts that have it in their prefix (``holders``).
    """
    crowded = settled(crowded, "crowded-texts")
    num_shards = math.ceil(
        (crowded.agg(F.sum("one.length")).first()[0] or 1) / shard_size
    )
    crowded = crowded.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(num_shards)))

    def hash_shingles(text: str) -> np.ndarray:
        return hash_with_occurrence(method.shingles(text)).view(np.int64)

    def count_shingles(shard: pa.Table) -> pa.Table:
        """Return the document frequency and the min and max root of each shingle in a shard."""
        keys = [hash_shingles(text) for text in shard["text"].to_pylist()]
        row_indices = np.repeat(np.arange(len(keys)), list(map(len, keys)))
        exploded = shard.select(["shard", "root"]).take(row_indices)
        exploded = exploded.append_column("key", [np.concatenate(keys)])
        aliases = {"count": "count", "min": "low", "max": "high"}
        grouped = exploded.group_by(["shard", "key"], use_threads=False)
        stats = grouped.aggregate([("root", function) for function in aliases])
        return stats.rename_columns(
            {f"root_{function}": name for function, name in aliases.items()}
        )

    def build_prefix_index(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
        counts = dict(
            zip(frequencies["key"].to_pylist(), frequencies["texts"].to_pylist())
        )
        postings = defaultdict(list)
        for member, root, text in zip(
            *(shard[name].to_pylist() for name in ("one", "root", "text"))
        ):
            sorted_keys = sorted(
                hash_shingles(text).tolist(), key=lambda key: (counts.get(key, 0), key)
            )
            for key in sorted_keys[: method.allowed_edits(len(sorted_keys)) + 1]:
                if key in counts:
                    postings[key, root].append(member)
        keys, roots = np.array(list(postings), np.int64).reshape(-1, 2).T.copy()
        posting_lists = pa.array(list(postings.values()), pa.list_(shard["one"].type))
        return pa.table({"key": keys, "root": roots, "holders": posting_lists})

    counts_schema = "shard long, key long, count long, low long, high long"
    shard_counts = settled(
        crowded.groupBy("shard").applyInArrow(count_shingles, counts_schema),
        "shard-shingles",
    )
    totals = shard_counts.groupBy("key").agg(
        F.sum("count").alias("texts"), (F.min("low") < F.max("high")).alias("mixed")
    )
    shared_shingles = shard_counts.join(
        prepare_skew_join(totals.filter("mixed")), "key"
    )
    shared_shingles = settled(shared_shingles, "shared-shingles")
    member_type = crowded.schema["one"].dataType.simpleString()
    return (
        crowded.groupBy("shard")
        .cogroup(shared_shingles.groupBy("shard"))
        .applyInArrow(
            build_prefix_index, f"key long, root long, holders array<{member_type}>"
        )
        .transform(settled, "prefixes")
    )


def _distinct_candidate_pairs(pairs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Deduplicate unordered pairs, dropping those whose length difference exceeds the edit limit."""
    lengths = F.col("one.length"), F.col("other.length")
    has_similar_length = (
        F.least(*lengths) >= method.similarity * F.greatest(*lengths) - 1e-9
    )
    return (
        pairs.filter((F.col("one.node") != F.col("other.node")) & has_similar_length)
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges that span the similar pairs. Each text is shuffled once per pair of blocks."""

    def make_entry(node_col: str, partner: Column) -> Column:
        return F.struct(F.col(node_col).alias("node"), partner.alias("partner"))

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_pylist()
        shingles = dict(zip(nodes, map(method.shingles, tile["text"].to_pylist())))
        parent, edges = {node: node for node in nodes}, []

        def find_root(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for node, partners in zip(nodes, tile["partners"].to_pylist()):
            for partner in partners:
                disconnected = find_root(node) != find_root(partner)
                if disconnected and method.are_similar(
                    shingles[node], shingles[partner]
                ):
                    parent[find_root(node)] = find_root(partner)
                    edges.append((node, partner))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    tile_key = F.xxhash64(F.sort_array(F.array("one.block", "other.block"))).alias(
        "tile"
    )
    null_partner = F.lit(None).cast("long")
    entries = F.array(
        make_entry("one.node", F.col("other.node")),
        make_entry("other.node", null_partner),
    )
    return (
        pairs.select(tile_key, F.inline(entries))
        .groupBy("tile", "node")
        .agg(F.collect_list("partner").alias("partners"))
        .join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "a long, b long")
    )
