"""Exact token counts for a corpus, summarised as a histogram of document lengths.

Each text is tokenised once, in full. Totals, quantiles and truncation statistics for any context
limit are then derived from suffix sums over the histogram, without rescanning the corpus.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    map_texts,
    restore_columns,
    stash_columns,
)
from tallyhouse.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode White_Space characters, which is what \s matches in SPLIT_PATTERN.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK_CHARS = 100_000
_WORD_END = re.compile(f"(?<=[^{_WHITESPACE}])[{_WHITESPACE}]")
_LONG_WHITESPACE = re.compile(
    f"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{1000,}})(?![^{_WHITESPACE}])"
)
_LENGTHS_PER_RANGE = 4096


class TokenCounter:
    """Count tokens using a byte-level BPE vocabulary in tiktoken's rank format.

    The vocabulary file is read on the client and serialised with the tasks. It defaults to
    ``DEFAULT_VOCABULARY`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, vocabulary: str | None = None):
        if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file or set TOKENIZER_DIR")
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self._rank_file = path.read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __call__(self, text: str) -> int:
        return sum(
            len(self._encoding(pattern).encode_ordinary(chunk))
            for chunk, pattern in _parts(text)
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            lines = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._encodings[pattern] = tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]


def _parts(text: str) -> Iterator[tuple[str, str]]:
    """Yield (chunk, pattern) pairs, splitting the text only at pre-tokenisation boundaries.

    Very long whitespace runs overflow the regex look-ahead stack, so they use a simpler pattern.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        boundary = _WORD_END.search(text, start + _CHUNK_CHARS)
        end = boundary.start() if boundary else len(text)
        for i, chunk in enumerate(_LONG_WHITESPACE.split(text[start:end])):
            yield chunk, r"\s+" if i % 2 else SPLIT_PATTERN
        start = end
    yield text[start:], SPLIT_PATTERN


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, which is 0 for null or empty text. Special tokens count as plain text."""
    df = stash_columns(docs, text=F.col(text_col))
    df = with_columns_evaluated_once(
        df, n_tokens=map_texts(TokenCounter(vocabulary), "long", F.col("text"))
    )
    return restore_columns(df, docs, "n_tokens")


def length_histogram(
    docs: DataFrame, limits: Sequence[int] = (), *, length_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per distinct document length or context limit in ``limits``.

    * ``n_tokens``, ``n_docs``: the length and the number of documents of exactly that length;
    * ``longer_docs``: the number of documents that a context of this length would truncate;
    * ``truncated_tokens``: the total token count with every document truncated to this length;
    * ``total_docs``, ``total_tokens``: totals for the whole corpus;
    * ``quantile``: the fraction of documents at or below this length; null for an empty corpus.

    Between two rows, the truncated total grows by the earlier row's ``longer_docs`` per token. Null
    lengths count as 0, duplicate rows are counted, and empty input yields only the limit rows.
    """
    lengths = docs.select(
        F.coalesce(F.col(length_col).cast("long"), F.lit(0)).alias("n_tokens")
    )
    length_counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    return _with_suffix_sums(length_counts, limits)


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the histogram rows for the given context limits, computing any that are missing."""
    extended = _with_suffix_sums(histogram.select("n_tokens", "n_docs"), limits)
    return extended.filter(F.col("n_tokens").isin(list(limits)))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest length covering at least each given fraction (``share``) of documents."""
    return histogram.select(
        F.explode(quantiles_at(probabilities)).alias("share"), "n_tokens"
    )


def quantiles_at(probabilities: Sequence[float]) -> Column:
    """Return an array of the ``probabilities`` whose quantile is this histogram row's length."""
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")

    def match_quantile(probability: float) -> Column:
        fraction = Fraction(str(probability))
        scaled_rank = F.greatest(F.col("total_docs") * fraction.numerator, F.lit(1))
        above_previous_bin = (
            cumulative_docs - F.col("n_docs")
        ) * fraction.denominator < scaled_rank
        return F.when(
            above_previous_bin
            & (scaled_rank <= cumulative_docs * fraction.denominator),
            float(probability),
        )

    return F.array_compact(F.array(*map(match_quantile, probabilities))).cast(
        "array<double>"
    )


def _with_suffix_sums(length_counts: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute suffix sums per length range and add later ranges' totals, avoiding a global sort."""
    limit_rows = length_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(limits)).cast("array<long>")).alias("n_tokens"), F.lit(0)
    )
    bins = (
        length_counts.union(limit_rows)
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    bins = materialize(bins, "token-lengths").withColumns(
        {
            "range": F.floor(F.col("n_tokens") / _LENGTHS_PER_RANGE),
            "tokens": F.col("n_tokens") * F.col("n_docs"),
        }
    )

    def exclusive_suffix_sum(
        value_col: str, order_col: str, *partition_cols: str
    ) -> Column:
        longest_first = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum(value_col).over(longest_first) - F.col(value_col)

    range_totals = (
        bins.groupBy("range")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .select(
            "range",
            exclusive_suffix_sum("docs", "range").alias("later_docs"),
            exclusive_suffix_sum("tokens", "range").alias("later_tokens"),
            F.sum("docs").over(Window.partitionBy()).alias("total_docs"),
            F.sum("tokens").over(Window.partitionBy()).alias("total_tokens"),
        )
    )
    longer_docs = F.col("later_docs") + exclusive_suffix_sum(
        "n_docs", "n_tokens", "range"
    )
    longer_tokens = F.col("later_tokens") + exclusive_suffix_sum(
        "tokens", "n_tokens", "range"
    )
    dropped_tokens = longer_tokens - F.col("n_tokens") * longer_docs
    return bins.join(range_totals, "range").select(
        "n_tokens",
        "n_docs",
        longer_docs.alias("longer_docs"),
        (F.col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        "total_docs",
        "total_tokens",
        F.try_divide(F.col("total_docs") - longer_docs, F.col("total_docs")).alias(
            "quantile"
        ),
    )
