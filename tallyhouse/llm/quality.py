"""Quality filtering by distribution divergence, using only DataFrame functions.

Prose in a given language has a stable distribution of character classes and frequent words.
Symbol-heavy text, all-caps text, menus and keyword lists do not. Each document's two histograms are
compared with its language reference by Jensen-Shannon distance. Scoring is row-local; only building
the references requires a shuffle, and those counts are partially aggregated in each task first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    let,
    restore_columns,
    stash_columns,
    array_sum,
)
from tallyhouse.llm.words import ASCII_WHITESPACE, split_on_whitespace, text_or_empty
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import materialize

SYMBOLS = "#*$%&|<>"
CHAR_CLASS_PATTERNS = {
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "pause": ".,",
    "cry": "!?",
    "symbol": SYMBOLS,
}
# Caseless letters are counted as lowercase ("small").
CHAR_CLASSES = ("small", "blank", "other", *CHAR_CLASS_PATTERNS)
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Shares are summed as fixed-point integers so that the result is independent of summation order.
_SHARE_SCALE = 10_000_000


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum distances from the language reference, and minimum sizes required for comparison.

    Short texts deviate from the reference through sampling noise alone. The squared limit is
    therefore increased by ``chance_factor`` times the expected divergence of a random sample of
    the same length.
    """

    char_distance: float = 0.17
    word_distance: float = 0.30
    chance_factor: float = 2.0
    min_chars: int = 80
    min_words: int = 40
    min_reference_docs: int = 10


def build_language_references(
    docs: DataFrame,
    *,
    common_words: int = 24,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute reference distributions from all of ``docs``, returning one row per language.

    ``class_shares`` holds the median share of each character class. ``word_shares`` holds the mean
    share of each of the ``common_words``, followed by the share of all other words. Documents are
    weighted equally, so long low-quality documents cannot skew a reference. Documents with no words
    or a null language are excluded.
    """
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(f"[^{ASCII_WHITESPACE}]")
    )

    # Rounding limits the exact median to about 1,000 distinct values, regardless of corpus size.
    medians = [
        F.median(F.round(F.col("shares")[i], 3)) for i in range(len(CHAR_CLASSES))
    ]
    class_stats = (
        with_columns_evaluated_once(
            texts, shares=_normalise_counts(_char_class_counts(F.col("text")))
        )
        .groupBy("lang")
        .agg(
            F.count("*").alias("reference_docs"),
            _normalise_counts(F.array(*medians)).alias("class_shares"),
        )
    )
    word_weights = (
        with_columns_evaluated_once(texts, words=split_on_whitespace("text"))
        .select("lang", F.ceil(_SHARE_SCALE / F.size("words")).alias("weight"), "words")
        .select("lang", "weight", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("weight"))
        .filter(~F.col("word").contains(","))
    )
    top_words = (
        top_n_per_group(
            word_weights, ["lang"], [F.desc("weight"), "word"], common_words
        )
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word", "weight"))).alias(
                "top"
            )
        )
    )
    other_weight = F.greatest(
        F.col("reference_docs") * _SHARE_SCALE - array_sum(F.col("top.weight")),
        F.lit(0),
    )
    references = class_stats.join(top_words, "lang", "left").select(
        "lang",
        "reference_docs",
        "class_shares",
        F.col("top.word").alias("common_words"),
        _normalise_counts(F.array_append("top.weight", other_weight)).alias(
            "word_shares"
        ),
    )
    return materialize(references, "language-references")


def assess_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: DivergenceLimits = DivergenceLimits(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add count-based quality metrics and distances from :func:`build_language_references`.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of whitespace-delimited words, their code
      points, and characters in ``SYMBOLS``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    * ``base_failed``: the text has fewer than 10 words, or more than 20% of them are repeated;
    * ``char_distance``, ``word_distance``: Jensen-Shannon distances from 0 to 1; null if the
      text is too short, or its language is null, unknown or has too few reference documents;
    * ``kept``: ``base_failed`` is false and no limit is exceeded. Null distances pass.

    Null text is treated as empty and fails. Rows are scored independently, including duplicates.
    Empty input returns no rows.
    """
    text, words = F.col("text"), F.col("words")
    df = stash_columns(docs, text=text_or_empty(text_col), lang=F.col(lang_col))
    valid_references = references.filter(
        F.col("reference_docs") >= limits.min_reference_docs
    )
    df = join_lookup(
        df,
        valid_references.withColumn("listed", F.array_join("common_words", ",")),
        "lang",
    )
    df = with_columns_evaluated_once(
        df,
        words=split_on_whitespace(text),
        n_chars=F.length(text),
        classes=_char_class_counts(text),
    )

    n_chars = F.col("n_chars")
    n_words = F.size(words).cast("long")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    df = with_columns_evaluated_once(
        df,
        n_words=n_words,
        word_chars=(n_chars - F.col("classes")[CHAR_CLASSES.index("blank")]).cast(
            "long"
        ),
        n_symbols=F.col("classes")[CHAR_CLASSES.index("symbol")].cast("long"),
        n_dup_lines=let(lines, _count_duplicates).cast("long"),
        n_repeat_words=_repeated_words(words),
        char_distance=F.when(
            (n_chars >= limits.min_chars) & F.col("class_shares").isNotNull(),
            jensen_shannon_distance(
                _normalise_counts(F.col("classes")), F.col("class_shares")
            ),
        ),
        word_distance=F.when(
            (n_words >= limits.min_words) & F.col("listed").isNotNull(),
            jensen_shannon_distance(
                _normalise_counts(_common_word_counts(words)), F.col("word_shares")
            ),
        ),
    )

    def exceeds_limit(
        distance_col: str, limit: float, reference_col: str, sample_size_col: str
    ) -> Column:
        expected_divergence = F.try_divide(
            F.size(reference_col) - 1, 8 * math.log(2) * F.col(sample_size_col)
        )
        threshold = F.sqrt(limit**2 + limits.chance_factor * expected_divergence)
        return F.coalesce(F.col(distance_col) > threshold, F.lit(False))

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    is_char_outlier = exceeds_limit(
        "char_distance", limits.char_distance, "class_shares", "n_chars"
    )
    is_word_outlier = exceeds_limit(
        "word_distance", limits.word_distance, "word_shares", "n_words"
    )
    return restore_columns(
        df,
        docs,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("char_distance", "word_distance"),
        base_failed=base_failed,
        kept=~(base_failed | is_char_outlier | is_word_outlier),
    )


def jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Return the distance between equal-length probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(p_dist, q_dist, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(array_sum(terms, "double") / 2, F.lit(0.0)))


def _normalise_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        total = array_sum(values, "double")
        return let(
            total,
            lambda divisor: F.transform(
                values, lambda count: F.try_divide(count, divisor)
            ),
        )

    return let(counts, divide_by_total)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _char_class_counts(text: Column) -> Column:
    """Count the characters in each of ``CHAR_CLASSES``.

    Lowercase letters and whitespace make up most of a text, so they are stripped first to leave a
    short string for the remaining patterns.
    """

    def remove_chars(source: Column, char_class: str) -> Column:
        return F.regexp_replace(source, f"[{char_class}]+", "")

    def count_classes(non_lowercase: Column, rest: Column) -> Column:
        pattern_counts = F.array(
            *(
                F.length(rest) - F.length(remove_chars(rest, c))
                for c in CHAR_CLASS_PATTERNS.values()
            )
        )
        base_counts = F.array(
            F.length(text) - F.length(non_lowercase),
            F.length(non_lowercase) - F.length(rest),
            F.length(remove_chars(rest, "".join(CHAR_CLASS_PATTERNS.values()))),
        )
        return F.concat(base_counts, pattern_counts)

    return let(
        remove_chars(text, r"\p{Ll}\p{Lo}\p{M}"),
        lambda stripped: let(
            remove_chars(stripped, ASCII_WHITESPACE),
            lambda rest: count_classes(stripped, rest),
        ),
    )


def _common_word_counts(words: Column) -> Column:
    def count_by_rank(ranks: Column) -> Column:
        counts = F.transform(
            "common_words",
            lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1)),
        )
        return F.array_append(counts, F.size(words) - F.size(ranks))

    ranks = F.transform(words, lambda word: F.find_in_set(word, F.col("listed")))
    return let(F.array_remove(ranks, 0), count_by_rank)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams by a 64-bit hash makes duplicates adjacent. Most texts have no duplicates
    and skip the sort.
    """

    def extend_ngrams(hashes: Column, offset: int) -> Column:
        count = F.size(hashes) - offset
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, offset + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return entry.words.eqNullSafe(prev_entry.words) | entry.words.eqNullSafe(
                next_entry.words
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return array_sum(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
            )
        )

    def count_repeated_words(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        starts = let(F.sort_array(entries), find_duplicate_starts)
        return F.when(_count_duplicates(ngrams) > 0, let(starts, count_covered_words))

    four_grams = let(extend_ngrams(words, 1), lambda bigrams: extend_ngrams(bigrams, 2))
    ngrams = let(four_grams, lambda hashes: extend_ngrams(hashes, REPEAT_WINDOW - 4))
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_repeated_words)),
        F.lit(0),
    )
