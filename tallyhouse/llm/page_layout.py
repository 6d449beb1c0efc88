"""Page layout analysis: locate the headline, the declared article and the main content."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

from tallyhouse.llm.page_blocks import BOILERPLATE_REGIONS, Element, parse_page

_HEADINGS = ("h1", "h2", "h3")
# Text next to a headline may be just a byline if it is shorter than this.
_MAX_BYLINE_CHARS = 80
# Matches headings that start a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments|responses|replies|leave a (?:reply|comment)"
    r"|kommentare|commentaires|comentarios)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


class Layout:
    """A page's ``blocks`` and the ``regions`` each block inherits from its ancestors.

    ``headline`` is a block index, ``in_root`` flags the blocks inside the article declared by the
    markup, and ``bulk`` is the container most likely to hold the main content. Each may be None.
    """

    def __init__(self, html: str):
        title, self.blocks = parse_page(html)
        non_link_chars = [
            len(block.text) * (1.01 - block.link_share) for block in self.blocks
        ]
        self._text_before = [0, *accumulate(non_link_chars)]
        self.headline = self._headline(title)
        self.regions = self._regions()
        for i in self._discussion():
            self.regions[i] |= {"comments"}
        self._prose = [
            0 if regions & BOILERPLATE_REGIONS else size
            for regions, size in zip(self.regions, non_link_chars)
        ]
        self._before = [0, *accumulate(self._prose)]
        self._lead = (
            None if self.headline is None else self._first_prose(self.headline + 1)
        )
        self.in_root, self.bulk = self._root(), self._bulk()

    def _headline(self, title: str) -> int | None:
        """Return the index of the heading best matching the title, or the first non-boilerplate h1."""
        candidates = []
        for i, block in enumerate(self.blocks):
            element = block.element
            regions = block.element.regions
            if element.block_tag not in _HEADINGS or regions & {
                "comments",
                "advert",
                "hidden",
            }:
                continue
            matches_title = block.text in title and 3 * len(block.text) >= len(title)
            in_content = "content" in regions
            if (matches_title or element.block_tag == "h1") and (
                in_content or all(map(self._spans_the_page, element.furniture))
            ):
                candidates.append(
                    (
                        matches_title * len(block.text),
                        in_content,
                        not element.furniture,
                        -i,
                    )
                )
        return -max(candidates)[-1] if candidates else None

    def _spans_the_page(self, element: Element) -> bool:
        return "header" not in element.announces and (
            2 * self._sum(self._text_before, element) >= self._text_before[-1]
        )

    def _regions(self) -> list[frozenset[str]]:
        """Return each block's regions, ignoring boilerplate regions declared by page wrappers.

        A wrapper is an element, such as a form or "sidebar-left", that contains the headline and at
        least half of the text.
        """
        boilerplate_ancestors = (
            ()
            if self.headline is None
            else self.blocks[self.headline].element.furniture
        )
        wrappers = list(filter(self._spans_the_page, boilerplate_ancestors))
        if not wrappers:
            return [block.element.regions for block in self.blocks]
        return [
            (block.element.regions - BOILERPLATE_REGIONS).union(
                *(
                    ancestor.announces
                    for ancestor in block.element.furniture
                    if ancestor not in wrappers
                )
            )
            for block in self.blocks
        ]

    def _discussion(self) -> range:
        """Return the block range from a heading such as "3 comments" to the end of its container."""
        for i in range((self.headline or 0) + 1, len(self.blocks)):
            element = self.blocks[i].element
            if element.block_tag[1:].isdigit() and _COMMENTS_HEADING.fullmatch(
                self.blocks[i].text
            ):
                return range(i, min(element.container.end, len(self.blocks)))
        return range(0)

    def _first_prose(self, start: int) -> int | None:
        indices = range(start, len(self.blocks))
        return next(
            (i for i in indices if self._prose[i] and self.blocks[i].link_share < 0.9),
            None,
        )

    def _root(self) -> list[bool] | None:
        if article := self._article():
            return [block.element.article is article for block in self.blocks]
        candidate_indices = (
            range(len(self.blocks)) if self._lead is None else [self._lead]
        )
        for region in ("main", "content"):
            if any(
                region in self.regions[i] and self._prose[i] for i in candidate_indices
            ):
                return [
                    region in regions and "article" not in regions
                    for regions in self.regions
                ]
        return None

    def _article(self) -> Element | None:
        """Select the main article element, since teasers and comments also use ``<article>``.

        Use the article containing the headline, or the next one with more than twice as much prose
        as lies between it and the headline. Without a headline, use the one with the most prose.
        """
        articles = (
            block.element.article
            for block, prose_chars in zip(self.blocks, self._prose)
            if prose_chars
        )
        sizes = {
            article: self._sum(self._before, article) for article in articles if article
        }
        if self.headline is None:
            return max(sizes, key=sizes.get, default=None)
        for article, size in sizes.items():
            gap_chars = self._before[article.first] - self._before[self.headline + 1]
            if article.end > self.headline and gap_chars < size / 2:
                return article
        return None

    def _bulk(self) -> Element | None:
        """Return the container of the headline and first prose block, or the one with the most prose."""
        scores: Counter[Element] = Counter()
        for block, prose_chars in zip(self.blocks, self._prose):
            container = block.element.container
            scores[container] += prose_chars
            if container.outer:
                scores[container.outer] += prose_chars * (
                    0.9 if container is block.element else 0.3
                )
        best_container = max(scores, key=scores.get, default=None)
        if self._lead is None:
            return best_container
        ancestor = self.blocks[self.headline].element.container
        while not ancestor.holds(self._lead):
            ancestor = ancestor.outer
        body_chars = self._sum(self._before, ancestor) - self._prose[self.headline]
        lead_is_sentence = self.blocks[self._lead].text.endswith(".")
        return (
            best_container
            if body_chars < _MAX_BYLINE_CHARS and not lead_is_sentence
            else ancestor
        )

    def _sum(self, prefix_sums: list[float], element: Element) -> float:
        return (
            prefix_sums[min(element.end, len(self.blocks))] - prefix_sums[element.first]
        )
