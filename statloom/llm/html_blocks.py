"""Parse HTML into a flat list of text blocks and compute shallow text features for classifying them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | IMPLICITLY_CLOSED_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote body caption center details div dl fieldset figcaption figure".split()
    )
    | frozenset(
        "hr html legend main ol p pre section summary table tbody tfoot thead tr ul".split()
    )
)

# Keywords in class, id and role attributes that identify page sections.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())
# Modifier classes such as "has-sidebar" and "tag-cookies" describe a state or topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Python's int conversion rejects thousands of digits, and a character reference that long is invalid anyway.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")

PLAIN = "plain"
ARTICLE = "article"
ARTICLE_HEADER = "article header"
MARGIN = "margin"
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "placement",
)


class Block(NamedTuple):
    """A text segment between block-level tags, with the page zone that contains it."""

    zone: str
    words: int
    linked_words: int
    heading: bool = False
    text: str = ""


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    zone: str = PLAIN
    unseen: bool = False


class _BlockParser(HTMLParser):
    """Collect text blocks, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._linked_words, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS or tag == "br":
            self.flush()
        parent_block = self._stack[-1].block
        if tag in BLOCK_TAGS and (
            parent_block == "p"
            or (
                parent_block in IMPLICITLY_CLOSED_TAGS and tag in IMPLICITLY_CLOSED_TAGS
            )
        ):
            self.handle_endtag(parent_block)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._stack.append(_create_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.flush()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._linked_words += len(data.split()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def flush(self) -> None:
        element = self._stack[-1]
        if words := "".join(self._pieces).split():
            is_heading = element.block in HEADING_TAGS
            zone = (
                element.zone
                if element.zone != ARTICLE_HEADER
                else ARTICLE if is_heading else MARGIN
            )
            self.blocks.append(
                Block(
                    zone,
                    len(words),
                    min(self._linked_words, len(words)),
                    is_heading,
                    " ".join(words),
                )
            )
        self._pieces, self._linked_words, self._after_break = [], 0, False


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        parent.unseen
        or tag in HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    if tag not in BLOCK_TAGS:
        return _Element(tag, parent.block, parent.zone, is_hidden)
    return _Element(tag, tag, _classify_zone(parent.zone, tag, attributes), is_hidden)


def _classify_zone(
    parent_zone: str, tag: str, attributes: dict[str, str | None]
) -> str:
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if parent_zone == MARGIN or tag in ("html", "body") or tag in HEADING_TAGS:
        return parent_zone
    names = {tag}
    if attributes:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names.update(
            re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", attribute_text.lower()))
        )
    if boilerplate_matches := names & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS:
        return (
            ARTICLE_HEADER
            if boilerplate_matches == {"header"} and parent_zone != PLAIN
            else MARGIN
        )
    return ARTICLE if parent_zone == PLAIN and names & ARTICLE_NAMES else parent_zone


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed.

    A single ``<br>`` counts as whitespace, and two in a row end a block. A truncated final tag is discarded.
    """
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("�", html))
    if not MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.flush()
    return parser.blocks


def compute_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Compute the ``FEATURES`` matrix for a page, with one row per block (Kohlschuetter et al. 2010).

    ``placement`` is derived from the markup: 2 inside the article, 1 if the page marks no article, 0 outside the
    article and -1 in a boilerplate zone such as a menu or comments. Neighbor features are zero-padded at both ends.
    """
    stats = np.array(
        [
            (0, 0),
            *((block.words, block.linked_words / block.words) for block in blocks),
            (0, 0),
        ],
        float,
    )
    placement = {
        ARTICLE: 2,
        PLAIN: int(all(block.zone != ARTICLE for block in blocks)),
        MARGIN: -1,
    }
    markup_features = np.reshape(
        [(block.heading, placement[block.zone]) for block in blocks], (-1, 2)
    )
    return np.hstack([stats[1:-1], stats[:-2], stats[2:], markup_features])
