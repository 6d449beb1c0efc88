"""Queries that run each corpus operator on a corpus folder with its production settings.

The queries report on every row and return digests instead of long texts. Call the operators
directly to get the full texts and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.main_text import extract_main_text, train_extractor
from tallyhouse.llm.mixing import add_token_counts_and_topics, mix_corpus
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import assess_quality, build_language_references
from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.secret_scan import KINDS, PATTERN_KINDS, common_words, find_secrets
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.token_counts import count_tokens, length_histogram, quantiles_at
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.session import materialize

CONTEXT_LIMITS = tuple(1 << n for n in range(7, 18))
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with their minimum guess cost.

    The counts and ``base_sha256`` cover the three fixed patterns; ``spans`` covers all kinds. A
    pattern's span is its full match, so an assignment's span starts at the key name.
    """

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret.kind)
        fields = {
            "start": secret.match_start,
            "rank": rank,
            "kind": secret.kind,
            "end": secret.end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(secrets: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(secrets, to_sortable_span))
        spans = F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, common_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_bits").alias("min_guess_bits"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a rebalanced half-size sample."""
    annotated_docs = add_token_counts_and_topics(read_table(spark, folder, "documents"))
    # Raking and sampling both read this metadata, so materialize it to scan the texts only once.
    metadata = annotated_docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    return mix_corpus(materialize(metadata, "descriptions"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, folder))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies it."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and ``kept`` flag."""
    docs = read_table(spark, folder, "documents")
    return assess_quality(docs, build_language_references(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, flagging the one to keep."""
    clusters = find_near_duplicates(read_table(spark, folder, "documents"))
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "class_size", is_representative.alias("kept")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document mentions by name and those whose notices it contains."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        *(F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")),
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# Equivalent DuckDB query, written for readability rather than scale.
BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[n : n + 12], ' ')
                   FOR n IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM worded WHERE side = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[n : n + width - 1], ' ')
                   FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM worded JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM document_windows JOIN item_windows USING (width, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE side = 'document'
"""


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a token length histogram, with quantiles and the amount retained at each limit."""
    token_counts = count_tokens(read_table(spark, folder, "documents"))
    histogram = length_histogram(token_counts, CONTEXT_LIMITS)
    return histogram.withColumn("quantiles_here", quantiles_at(QUANTILES))
