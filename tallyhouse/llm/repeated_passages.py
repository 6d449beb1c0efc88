"""Exact substring deduplication using a distributed sparse suffix array.

Sorting all suffixes would shuffle hundreds of bytes per byte of text. Instead, each minimum-length
window selects one content-defined anchor, so identical windows select the same one. Only suffixes
that start at anchors are sorted, each with the text of the windows that selected it.

1. Splitters are sampled from those suffixes and used to range-partition them by their leading
   tokens. Ties are broken by document to avoid skew: a passage shared by a third of the corpus is
   spread over many buckets.
2. Each bucket is sorted with multikey quicksort, and its LCP array identifies repeated windows.
3. A window can also occur in another bucket only if its suffix matches a splitter up to the end of
   the window. These few candidates are compared across bucket boundaries by a 128-bit digest.

The result is the same as with a full suffix array.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import suffix_buckets as tasks
from tallyhouse.llm.frames import (
    ROW_KEY,
    restore_columns,
    row_key,
    stash_columns,
    array_sum,
)
from tallyhouse.llm.suffix_buckets import (
    AnchorSelector,
    SuffixRangePartitioner,
    partition_suffixes,
    find_bucket_repeats,
)
from tallyhouse.llm.words import text_or_empty
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import materialize

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 6 << 20
MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 32


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    max_ranges: int = MAX_RANGES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal
    ranges with a zero-based ``start`` and exclusive ``end``) and ``kept_bytes``, which may contain
    partial UTF-8 characters.

    Each bucket sorts the suffixes of about ``bucket_bytes`` of text, and at most ``max_ranges``
    splitters are broadcast. Neither setting affects the result. Null text is treated as empty.
    Every row is a separate document regardless of its id, so duplicate rows count as repeats of
    each other. Empty input returns no rows.
    """
    if not 8 <= min_bytes <= 1 << 16:
        raise ValueError("min_bytes must be from 8 to 65,536")
    df = stash_columns(
        docs, data=text_or_empty(text_col).cast("binary"), **row_key(id_col, text_col)
    )
    texts = df.filter(F.length("data") >= min_bytes).select(*ROW_KEY, "data")

    partitioner = _sample_ranges(
        texts, AnchorSelector(min_bytes), bucket_bytes, max_ranges
    )
    repeats = (
        # Sort for determinism, so that a retried task assigns each suffix to the same bucket.
        texts.sortWithinPartitions(*ROW_KEY)
        .mapInArrow(
            lambda batches: partition_suffixes(batches, partitioner),
            tasks.SHUFFLE_BLOCK_SCHEMA,
        )
        .repartition(len(partitioner), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: find_bucket_repeats(blocks, partitioner),
            tasks.SHUFFLE_BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(tasks.compare_boundaries, tasks.REPEATS_SCHEMA)
    )

    spans = F.coalesce("spans", F.array())
    return restore_columns(
        df.join(_merge_repeat_spans(repeats), ROW_KEY, "left"),
        docs,
        n_bytes=F.length("data").cast("long"),
        n_removed=array_sum(F.transform(spans, lambda span: span.end - span.start)),
        removed_spans=spans,
        kept_bytes=_remove_spans(F.col("data"), spans),
    )


def _sample_ranges(
    texts: DataFrame, selector: AnchorSelector, bucket_bytes: int, max_ranges: int
) -> SuffixRangePartitioner:
    """Build a range partitioner by sampling the anchor suffixes of evenly spaced windows.

    Every n-th suffix in the sorted sample becomes a splitter.
    """
    last_start = F.length("data").cast("long") - selector.length
    n_windows = texts.agg(F.sum(last_start + 1)).first()[0] or 0
    n_buckets = math.ceil(n_windows / bucket_bytes)
    if n_buckets <= 1:
        return SuffixRangePartitioner(selector, [], 1)
    n_ranges = min(n_buckets, max_ranges)
    step = math.ceil(n_windows / (n_ranges * _SAMPLES_PER_RANGE))

    def extract_anchor_suffixes(chunks: pa.Array) -> pa.Array:
        suffixes = []
        for chunk in chunks.to_pylist():
            _, end, anchor = next(selector.contexts(chunk))
            suffixes.append(chunk[anchor:end])
        return pa.array(suffixes, pa.binary())

    first_start = F.pmod(F.xxhash64(*ROW_KEY), F.lit(step))
    chunk = F.substring("data", F.col("start").cast("int") + 1, 2 * selector.length)
    sample = materialize(
        texts.filter(first_start <= last_start)
        .withColumn(
            "start", F.explode(F.sequence(first_start, last_start, F.lit(step)))
        )
        .select(chunk.alias("piece"), "id_hash", "start")
        .select(
            F.arrow_udf(extract_anchor_suffixes, "binary")("piece").alias("suffix"),
            "id_hash",
            "start",
        ),
        "suffix-sample",
    )
    stride = sample.count() // n_ranges + 1
    splitters_df = with_row_number(sample, sample.columns, "rank").filter(
        F.col("rank") % stride == 0
    )
    splitters = sorted(
        (bytes(row.suffix), row.id_hash, row.start) for row in splitters_df.collect()
    )
    return SuffixRangePartitioner(selector, splitters, math.ceil(n_buckets / n_ranges))


def _merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's byte ranges into one array, bounded in size by its window count."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``.

    The slices are concatenated as strings, which Spark does not validate as UTF-8.
    """
    starts = F.array_prepend(spans.end, F.lit(0).cast("long"))
    ends = F.array_append(spans.start, F.length(data).cast("long"))

    def slice_as_string(start: Column, end: Column) -> Column:
        return F.substring(data, start.cast("int") + 1, (end - start).cast("int")).cast(
            "string"
        )

    return F.concat_ws("", F.zip_with(starts, ends, slice_as_string)).cast("binary")
