"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Training uses a bounded sample, parsed and labelled on the executors. Labels come from the
ground-truth main text if available, otherwise from markup that identifies the article. The training
data is augmented with a copy of each page without semantic tags and class names, so that the model
generalises to pages that lack them. Extraction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import block_features as features
from tallyhouse.llm.chain_crf import LinearChainCRF, fit_crf
from tallyhouse.llm.frames import (
    bounded_sample,
    with_columns_evaluated_once,
    map_texts,
    restore_columns,
    stash_columns,
)
from tallyhouse.llm.page_layout import Layout

MAX_PAGES = 2000
MAX_CHAIN_BLOCKS = 48
L2_PENALTY = 0.01
_PAGES_PER_TASK = 250
_CHAIN_SCHEMA = pa.schema(
    [("blocks", pa.list_(pa.string())), ("labels", pa.list_(pa.int32()))]
)


def train_extractor(
    pages: DataFrame,
    *,
    main_text_col: str | None = None,
    max_pages: int = MAX_PAGES,
    id_col: str = "page_id",
    html_col: str = "html",
) -> LinearChainCRF:
    """Fit the CRF on at most ``max_pages`` pages, sampled by a hash of their id and HTML.

    Pages are split into chains of up to ``MAX_CHAIN_BLOCKS`` blocks, and at most ``3 * max_pages``
    chains are collected to the driver. Pages without labels are skipped; if no page has labels,
    the untrained prior model is returned.
    """
    ground_truth = F.col(main_text_col) if main_text_col else F.lit(None).cast("string")
    labelled = pages.select(id_col, html_col, ground_truth).toDF(
        "id", "html", "main_text"
    )
    chains = (
        bounded_sample(labelled, max_pages, "id", "html")
        .repartition(max_pages // _PAGES_PER_TASK + 1)
        .select(F.make_valid_utf8("html").alias("html"), "main_text")
        .mapInArrow(_build_chain_batches, "blocks array<string>, labels array<int>")
        .orderBy(F.xxhash64("blocks", "labels"))
        .limit(3 * max_pages)
        .collect()
    )
    examples = [
        ([block.split() for block in chain.blocks], chain.labels) for chain in chains
    ]
    return fit_crf(examples, features.PRIOR_MODEL, L2_PENALTY)


def extract_main_text(
    pages: DataFrame,
    model: LinearChainCRF = features.PRIOR_MODEL,
    *,
    html_col: str = "html",
) -> DataFrame:
    """Add ``text``: the blocks selected by Viterbi decoding, space-separated in page order.

    Character references are decoded and whitespace is collapsed. ``n_chars`` counts code points.
    Null, empty and unparseable pages produce an empty string. Each row, including duplicates, is
    processed independently and without truncation. Empty input produces no rows.
    """

    def extract(html: str) -> str:
        page = Layout(html)
        labels = model.decode(features.extract_block_features(page))
        return " ".join(
            block.text for block, is_content in zip(page.blocks, labels) if is_content
        )

    df = stash_columns(pages, html=F.col(html_col))
    df = with_columns_evaluated_once(
        df, text=map_texts(extract, "string", F.col("html"))
    )
    return restore_columns(df, pages, "text", n_chars=F.length("text").cast("long"))


def _build_chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = [
            chain for page in batch.to_pylist() for chain in _build_page_chains(**page)
        ]
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)


def _build_page_chains(html: str | None, main_text: str | None) -> Iterator[dict]:
    page = Layout(html or "")
    if main_text is None:
        labels = features.labels_from_markup(page)
    else:
        labels = features.labels_from_text(page.blocks, main_text)
    with_markup = features.extract_block_features(page)
    no_markup = [
        [f for f in row if not f.startswith(features.MARKUP_FEATURES)]
        for row in with_markup
    ]
    for start in range(0, len(labels or ()), MAX_CHAIN_BLOCKS):
        chunk = slice(start, start + MAX_CHAIN_BLOCKS)
        for variant in (with_markup, no_markup):
            yield {
                "blocks": [" ".join(row) for row in variant[chunk]],
                "labels": labels[chunk],
            }
