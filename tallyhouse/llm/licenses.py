"""Detect licences with an exact set-similarity join, using only DataFrame functions.

A text block matches a template if it contains enough of the template's distinct words. Words are
ordered by block frequency across the corpus, rarest first. A matching block must then share one of
the template's first few words (prefix filter), have enough template words in total (length filter),
and have enough remaining after the shared word (positional filter). Candidates are verified by set
intersection, so the result is the same as comparing every block with every template.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    ROW_KEY,
    with_columns_evaluated_once,
    restore_columns,
    row_key,
    stash_columns,
)
from tallyhouse.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate
from tallyhouse.llm.words import normalised_words, text_or_empty
from tallyhouse.session import literal_table, materialize

MIN_CONTAINMENT = 0.8
# Split blocks at a line break after a sentence or before a blank line, but not at wrapped lines.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"
_NO_MATCHES = (
    "cast(array() as array<struct<block: int, label: string, containment: double>>)"
)


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the licences whose names or notices it contains.

    * ``n_words``: the word count;
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``phrases`` matches,
      their first and last start positions (zero-based word index, null if none), and their labels;
    * ``matches``: each ``block`` (zero-based) and ``label`` whose ``containment`` meets the
      threshold;
    * ``labels``: the union of phrase and template labels, deduplicated and sorted;
    * ``score``: the highest containment among the matches, or 0 if there are none.

    Null and empty texts have no words or labels. Each row is evaluated independently, even if its
    id is null or duplicated. Empty input produces no rows. Frequency ties are broken by sort order.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    df = stash_columns(docs, text=text_or_empty(text_col), **row_key(id_col, text_col))
    matches = (
        _find_matching_blocks(df, templates, containment)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("block", "label", "containment"))
            ).alias("found")
        )
    )
    df = with_columns_evaluated_once(df, words=normalised_words("text"))
    df = with_columns_evaluated_once(
        df, n_words=F.size("words").cast("long"), places=_find_phrase_positions(phrases)
    )

    template_matches = F.coalesce("found", F.expr(_NO_MATCHES))
    return restore_columns(
        df.join(matches, ROW_KEY, "left"),
        docs,
        "n_words",
        n_base=F.size("places").cast("long"),
        first_word=F.array_min("places.word").cast("long"),
        last_word=F.array_max("places.word").cast("long"),
        base_labels=F.sort_array(F.array_distinct("places.label")),
        matches=template_matches,
        labels=F.sort_array(F.array_union("places.label", template_matches.label)),
        score=F.coalesce(F.array_max(template_matches.containment), F.lit(0.0)),
    )


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    """Find each phrase's start positions in ``words``, skipping texts that lack its first word."""

    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(_: Column, pos: Column) -> Column:
            is_match = reduce(
                and_, (F.get("words", pos + i) == word for i, word in enumerate(phrase))
            )
            return F.when(
                is_match, F.struct(pos.alias("word"), F.lit(label).alias("label"))
            )

        matches = F.array_compact(F.transform("words", match_at))
        return F.when(F.array_contains("words", phrase[0]), matches).otherwise(
            F.array()
        )

    empty = F.array().cast("array<struct<word: int, label: string>>")
    return F.concat(
        empty,
        *(find_phrase(phrase.split(), label) for phrase, label in phrases.items()),
    )


def _find_matching_blocks(
    df: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Join blocks to templates. Collected and broadcast data is bounded by the templates' size."""
    templates_df = literal_table(
        df.sparkSession,
        (template._asdict() for template in templates),
        "label string, telling_words string, text string",
    ).select(
        "label",
        normalised_words("telling_words").alias("telling"),
        F.array_distinct(
            normalised_words(F.concat_ws(" ", "text", "telling_words"))
        ).alias("all"),
    )
    vocabulary = sorted({word for row in templates_df.collect() for word in row["all"]})

    # Keep only words in the template vocabulary, as no others can contribute to the overlap.
    tokens = F.filter(
        normalised_words("block_text"), lambda word: word.isin(vocabulary)
    )
    blocks = df.select(
        *ROW_KEY,
        F.posexplode(F.split("text", BLOCK_BREAK)).alias("block", "block_text"),
    )
    blocks = with_columns_evaluated_once(
        blocks, tokens=F.array_distinct(tokens)
    ).filter(F.size("tokens") > 0)
    blocks = materialize(blocks.drop("block_text"), "license-blocks")

    frequency = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -frequency.get(word, 0))

    def encode_rarest_first(words: str) -> Column:
        order = F.split(F.lit(" ".join(words_by_frequency)), " ")
        return F.sort_array(
            F.transform(words, lambda word: F.array_position(order, word)), False
        )

    def explode_prefix(words: str, overlap: Column, position_col: str) -> Column:
        prefix = F.slice(encode_rarest_first(words), 1, F.size(words) - overlap + 1)
        return F.posexplode(prefix).alias(position_col, "token")

    required_overlap = F.col("needed")
    templates_df = templates_df.filter(F.size("all") > 0)
    templates_df = templates_df.withColumn(
        "needed", F.ceil(F.size("all") * threshold - 1e-9).cast("int")
    )
    min_overlap = F.lit(templates_df.agg(F.min(required_overlap)).first()[0] or 1)
    prefix_index = templates_df.select(
        "*", explode_prefix("all", required_overlap, "template_position")
    )

    length_filter = F.size("tokens") >= required_overlap
    positional_filter = F.size("tokens") - F.col("position") >= required_overlap
    overlap = F.size(F.array_intersect("tokens", "all"))
    return (
        blocks.filter(F.size("tokens") >= min_overlap)
        .select("*", explode_prefix("tokens", min_overlap, "position"))
        .join(F.broadcast(prefix_index), "token")
        .filter(length_filter & positional_filter)
        .filter(
            (overlap >= required_overlap)
            & (F.size(F.array_except("telling", "tokens")) == 0)
        )
        .select(
            *ROW_KEY, "block", "label", (overlap / F.size("all")).alias("containment")
        )
    )
