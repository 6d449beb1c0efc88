"""Detect and remove benchmark contamination in training text, using only DataFrame functions.

The benchmark's normalised word n-grams are broadcast with a 64-bit hash as the join key. Every
document n-gram is looked up during the scan, and hits are verified against the actual words. Only
hits are shuffled. A benchmark too large for one broadcast is split into shards, with one scan each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    ROW_KEY,
    with_columns_evaluated_once,
    let,
    restore_columns,
    row_key,
    stash_columns,
)
from tallyhouse.llm.words import SEPARATORS, find_all, normalised_words, text_or_empty
from tallyhouse.session import materialize, union_all

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag the words in each document covered by an n-gram from ``benchmark`` (item_id, text).

    An n-gram is ``window_words`` consecutive words of an item; a shorter item is one n-gram. Adds:

    * ``n_words``, ``n_hit``: the total word count, and the count covered by matching n-grams;
    * ``hit_spans``: the maximal spans of matched words, ``start`` zero-based and ``end`` exclusive;
    * ``item_ids``: the items with a matching n-gram, deduplicated and sorted as strings;
    * ``contaminated``: whether ``n_hit`` is positive and at least ``contaminated_percent`` of words.

    Null and empty texts have no words, in either input. An item with a null id can match but is not
    listed. Each document row is evaluated independently, even if its id is null or duplicated. An
    empty benchmark matches nothing, and empty ``docs`` produces no rows.
    """
    df = stash_columns(docs, text=text_or_empty(text_col), **row_key(id_col, text_col))
    ngrams = materialize(
        _build_benchmark_ngrams(benchmark, window_words), "benchmark-windows"
    )
    total_bytes, lengths = ngrams.agg(F.sum("bytes"), F.collect_set("length")).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / broadcast_bytes))

    def find_shard_hits(shard: int) -> DataFrame:
        shard_ngrams = ngrams.filter(F.pmod("hash", F.lit(n_shards)) == shard)
        shard_hits = _find_ngram_hits(
            df, shard_ngrams, sorted(lengths) or [window_words]
        )
        # Materialize each shard before the next to keep only one broadcast in memory at a time.
        return materialize(shard_hits, "benchmark-hits") if n_shards > 1 else shard_hits

    hits = _summarise_hits(union_all(map(find_shard_hits, range(n_shards))))
    meets_threshold = 100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    return restore_columns(
        df.join(hits, ROW_KEY, "left"),
        docs,
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        contaminated=(F.col("n_hit") > 0) & meets_threshold,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **kwargs,
) -> DataFrame:
    """Drop contaminated documents, and remove matched words from those below the threshold.

    Each word is removed with its trailing separators. Texts without a hit, including nulls, are
    unchanged. ``kwargs`` are passed to :func:`find_contamination`. The input columns are preserved.
    """
    df = stash_columns(docs, doc_id=F.col(id_col), text=F.col(text_col))
    retained_docs = find_contamination(df, benchmark, **kwargs).filter(
        ~F.col("contaminated")
    )
    cleaned_text = F.when(
        F.col("n_hit") > 0, _remove_hit_spans(F.col("text"), F.col("hit_spans"))
    )
    return restore_columns(
        retained_docs, docs, **{text_col: cleaned_text.otherwise(F.col("text"))}
    )


def _padded_ngram(start: Column, length: Column, max_length: int) -> list[Column]:
    """Return an n-gram of ``words`` padded with nulls, which ``xxhash64`` and ``concat_ws`` skip."""
    return [F.when(length > i, F.get("words", start + i)) for i in range(max_length)]


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items = with_columns_evaluated_once(items, words=normalised_words("text")).filter(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(ngram_size))
    ngram = _padded_ngram(F.col("start"), length, ngram_size)
    overhead = 80 + 16 * F.size("item_ids")
    row_bytes = F.octet_length(F.concat_ws(" ", "window", "item_ids")) + overhead
    return (
        items.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - length))
        )
        .groupBy(
            F.xxhash64(*ngram).alias("hash"),
            F.concat_ws(" ", *ngram).alias("window"),
            length.alias("length"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("bytes", row_bytes)
    )


def _find_ngram_hits(df: DataFrame, ngrams: DataFrame, lengths: list[int]) -> DataFrame:
    """Return a row per verified hit, always keeping position 0 to preserve each word count."""
    last_word_index = F.greatest(F.size("words") - 1, F.lit(0))
    ngram = _padded_ngram(F.col("start"), F.col("length"), lengths[-1])
    is_match = F.col("window").isNotNull() & (
        F.col("window") == F.concat_ws(" ", *ngram)
    )
    end = F.least(F.col("start") + F.col("length"), F.size("words"))
    return (
        df.select(*ROW_KEY, normalised_words("text").alias("words"))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_word_index)))
        .join(
            F.broadcast(ngrams.drop("length")),
            F.xxhash64(*ngram) == F.col("hash"),
            "left",
        )
        .filter((F.col("start") == 0) | is_match)
        .select(
            *ROW_KEY,
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.struct("start", end.alias("end"))).alias("span"),
            F.when(is_match, F.col("item_ids")).alias("item_ids"),
        )
    )


def _summarise_hits(hits: DataFrame) -> DataFrame:
    per_doc = hits.groupBy(*ROW_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("span").alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    starts = F.filter("hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1))
    ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    spans = F.zip_with(
        starts, ends, lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end"))
    )
    return with_columns_evaluated_once(
        per_doc, hit=F.sort_array(F.array_distinct(positions))
    ).select(
        *ROW_KEY,
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        spans.alias("hit_spans"),
        "item_ids",
    )


def _remove_hit_spans(text: Column, spans: Column) -> Column:
    def build_mask(span: Column, i: Column) -> Column:
        gap = span.start - F.coalesce(F.get(spans, i - 1).end, F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), gap),
            F.array_repeat(F.lit(True), span.end - span.start),
        )

    def drop_masked_words(mask: Column) -> Column:
        tokens = find_all(text, f"[^{SEPARATORS}]+[{SEPARATORS}]*")
        return F.filter(tokens, lambda _, i: ~F.get(mask, i).eqNullSafe(True))

    prefix = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    return F.concat_ws(
        "", prefix, let(F.flatten(F.transform(spans, build_mask)), drop_masked_words)
    )
