"""CRF features for page blocks, and training labels derived from semantic markup."""

from __future__ import annotations

import re
from collections.abc import Sequence

from tallyhouse.llm.chain_crf import LinearChainCRF
from tallyhouse.llm.page_blocks import BOILERPLATE_REGIONS, Block
from tallyhouse.llm.page_layout import Layout

# Phrases typical of the boilerplate around an article.
_BOILERPLATE = re.compile(
    "©|all rights reserved|cookie|privacy policy|terms of (?:use|service)|subscribe|newsletter"
    "|sign (?:in|up)|log in|advertisement|sponsored|share (?:this|on)|leave a (?:reply|comment)"
)
_SHORT_BLOCK_CHARS = 200
# Prefixes of features that only occur on pages with semantic tags or class names.
MARKUP_FEATURES = ("in:", "name:", "root:")

# Initial model for training. Provides sensible weights for markup absent from the labelled pages.
PRIOR_MODEL = LinearChainCRF(
    {
        "bias": -1.0,
        **{f"in:{region}": -12.0 for region in sorted(BOILERPLATE_REGIONS)},
        "in:content": 1.0,
        "in:inner_article": -12.0,
        "root:inside": 5.0,
        "root:outside": -6.0,
        "headline": 20.0,
        "above_headline": -1.5,
        "link_list": -6.0,
        "imprint": -9.0,
        "bulk:inside": 2.5,
        "bulk:outside": -2.5,
        "tag:p": 0.5,
        "links:4": -1.0,
        **{f"size:{size}": (size - 6) / 3 for size in range(1, 11)},
        "sentence": 0.5,
        "boilerplate": -2.0,
    },
    ((0.5, -0.5), (-0.5, 0.5)),
)


def extract_block_features(page: Layout) -> list[list[str]]:
    """Extract per-block features: tag, ancestors, text length, link density, wording, position."""
    features = []
    for i, (block, regions) in enumerate(zip(page.blocks, page.regions)):
        text, element = block.text, block.element
        mostly_links = block.link_share > 0.55 and element.block_tag != "p"
        binary_features = {
            "root:inside": page.in_root and page.in_root[i],
            "root:outside": page.in_root and not page.in_root[i],
            "headline": i == page.headline,
            "above_headline": i < (page.headline or 0),
            "sentence": text[-1] in '.!?"”。',
            "boilerplate": len(text) < _SHORT_BLOCK_CHARS
            and _BOILERPLATE.search(text.lower()),
            "link_list": mostly_links and not element.article,
            "imprint": text.startswith(("©", "Copyright")) and not element.article,
        }
        features.append(
            [
                "bias",
                f"tag:{element.block_tag}",
                f"size:{min(len(text).bit_length(), 10)}",
                f"links:{round(4 * block.link_share)}",
                "bulk:inside" if page.bulk and page.bulk.holds(i) else "bulk:outside",
                *[f"in:{region}" for region in sorted(regions)],
                *[f"name:{name}" for name in element.names],
                *[name for name, is_active in binary_features.items() if is_active],
            ]
        )
    return features


def labels_from_markup(page: Layout) -> list[int | None] | None:
    """Label each block from the markup: 1 for article content, 0 for boilerplate, None if unclear.

    Returns None if the markup does not identify an article.
    """

    def label_block(i: int) -> int | None:
        regions = page.regions[i]
        if i == page.headline:
            return 1
        if regions & BOILERPLATE_REGIONS or not page.in_root[i]:
            return 0
        is_content = "article" in regions or page.blocks[i].link_share < 0.5
        return 1 if is_content and "inner_article" not in regions else None

    return page.in_root and [label_block(i) for i in range(len(page.blocks))]


def labels_from_text(blocks: Sequence[Block], main_text: str) -> list[int]:
    """Align blocks with the known main text in page order, labelling matches 1 and others 0."""
    target_text = " ".join(main_text.split()) + " "
    offset = 0
    labels = []
    for block in blocks:
        labels.append(int(target_text.startswith(block.text + " ", offset)))
        offset += labels[-1] * (len(block.text) + 1)
    return labels
