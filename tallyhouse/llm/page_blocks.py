"""Parse a web page into DOM leaf blocks: runs of text not interrupted by a block element."""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their effect on text flow.
CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header html main menu nav
    search section td""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li
    ol p pre summary table tbody tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Inside an article these are section or table headings, even if their class contains "header".
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6 caption thead tr th".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Maps each page region to the tags, roles and class or id tokens that identify it.
REGION_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner hdr",
    "footer": "footer contentinfo copyright colophon legal foot ftr",
    "sidebar": "aside sidebar side complementary widget related recommended share sharing social",
    "notice": "notice cookie cookies consent gdpr alert dialog alertdialog modal popup paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond discussion",
    "content": "content post entry story article articlebody main",
}
BOILERPLATE_REGIONS = frozenset(REGION_WORDS) - {"content"} | {"hidden"}

_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_MAX_BOILERPLATE_DEPTH = 8
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_MARKUP_START = re.compile("<[a-zA-Z/!?]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's region.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed DOM element, including state inherited from its ancestors.

    It spans block indices ``first`` to ``end`` (exclusive). ``announces`` is the subset of
    ``regions`` declared by the element itself, and ``furniture`` holds the nearest enclosing
    elements (including this one) that declare a boilerplate region.
    """

    tag: str
    names: tuple[str, ...] = ()
    regions: frozenset[str] = frozenset()
    block_tag: str = "body"
    container: Element | None = None
    outer: Element | None = None
    article: Element | None = None
    linked: bool = False
    unseen: bool = False
    first: int = 0
    end: int = sys.maxsize
    announces: frozenset[str] = frozenset()
    furniture: tuple[Element, ...] = ()

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalised text with its link density and enclosing element."""

    text: str
    link_share: float
    element: Element


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return the title and visible blocks in document order, tolerating unclosed and stray tags."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    # If the page is truncated inside a tag or comment, close() would emit that markup as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return " ".join(parser.title.split()), parser.blocks


def _extract_name_tokens(tag: str, attrs: dict) -> tuple[str, ...]:
    """Return lowercase tokens from an element's custom tag name and identifying attributes."""
    # A heading's id is generated from its text, so it carries no layout information.
    attr_names = (
        ("class",) if tag[1:].isdigit() else ("class", "id", "role", "itemprop")
    )
    name_parts = [
        tag if "-" in tag else "",
        *(attrs.get(key) or "" for key in attr_names),
    ]
    # aria-label is free text, so use it only if every word is a region keyword, e.g. "Cookie notice".
    aria_words = (attrs.get("aria-label") or "").lower().split()
    if all(word in _REGION_BY_WORD for word in aria_words):
        name_parts += aria_words
    return tuple(
        map(
            str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(name_parts)))
        )
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root
        self.title = ""
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attr_map = dict(attrs)
        is_block = tag in BLOCK_TAGS or self._is_widget(tag, attr_map)
        if is_block and not self._open[-1].unseen:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS:
            self._open.append(self._child(tag, attr_map, is_block))
            self._open_tags[tag] += 1
            if is_block:
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.unseen:
                    self.end_block()
                self._open_blocks.pop()
            element.end = len(self.blocks)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if element.linked else 0
        elif element.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects most of its forms."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_share = min(self._linked / len(text), 1)
                self.blocks.append(Block(text, link_share, self._open_blocks[-1]))
            self._pieces, self._linked = [], 0

    def _is_widget(self, tag: str, attrs: dict) -> bool:
        """Return whether this is an inline advert or custom boilerplate element outside running text.

        Such elements are treated as blocks.
        """
        if self._open[-1].tag not in CONTAINER_TAGS or tag in VOID_TAGS:
            return False
        regions = {
            _REGION_BY_WORD.get(word) for word in _extract_name_tokens(tag, attrs)
        }
        widget_regions = BOILERPLATE_REGIONS if "-" in tag else {"advert"}
        return bool(regions & widget_regions) and not any(
            map(str.strip, reversed(self._pieces))
        )

    def _child(self, tag: str, attrs: dict, is_block: bool) -> Element:
        parent = self._open[-1]
        hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        element = Element(
            tag,
            parent.names,
            parent.regions,
            block_tag=tag if is_block else parent.block_tag,
            container=parent.container,
            outer=parent.container,
            article=parent.article,
            linked=parent.linked or (tag == "a" and "href" in attrs),
            unseen=parent.unseen or tag in IGNORED_TAGS or (hidden and not is_block),
            first=len(self.blocks),
            furniture=parent.furniture,
        )
        if tag in CONTAINER_TAGS:
            element.container = element
        if (
            is_block
            and tag not in ("html", "body")
            and (attrs or tag in CONTAINER_TAGS or "-" in tag)
        ):
            self._place(element, attrs, hidden)
        return element

    @staticmethod
    def _place(element: Element, attrs: dict, hidden: bool) -> None:
        """Assign regions to a block element based on its tag, role, class or id."""
        tag = element.tag
        names = _extract_name_tokens(element.tag, attrs)
        regions = {
            _REGION_BY_WORD[word] for word in (tag, *names) if word in _REGION_BY_WORD
        }
        if tag in SUBHEADING_TAGS and "content" in element.regions:
            regions.discard("header")
        if hidden:
            regions.add("hidden")
        if tag == "main" or attrs.get("role") == "main":
            regions.add("main")
        if tag == "article":
            regions.add("inner_article" if element.article else "article")
            element.article = element.article or element
        element.names = names or element.names
        element.announces, element.regions = (
            frozenset(regions),
            element.regions | regions,
        )
        if regions & BOILERPLATE_REGIONS:
            element.furniture = (
                *element.furniture[1 - _MAX_BOILERPLATE_DEPTH :],
                element,
            )
