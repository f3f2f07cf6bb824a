"""Training data for the default block classifier: hand-labelled outlines of typical pages."""

from __future__ import annotations

from collections.abc import Iterator

from statloom.llm.html_blocks import (
    ARTICLE,
    MARGIN,
    PLAIN,
    Block,
    compute_block_features,
)

LabelledBlocks = list[tuple[Block, bool]]


def _title_blocks(words: int, linked_words: int = 0) -> LabelledBlocks:
    return [(Block(ARTICLE, words, linked_words, heading=True), True)]


def _paragraph_blocks(*paragraphs: int | tuple[int, int]) -> LabelledBlocks:
    """Build main-text blocks from each paragraph's word count or ``(words, linked_words)`` pair."""
    return [
        (Block(ARTICLE, *(size if isinstance(size, tuple) else (size, 0))), True)
        for size in paragraphs
    ]


def _link_blocks(*word_counts: int, zone: str = MARGIN) -> LabelledBlocks:
    return [(Block(zone, count, count), False) for count in word_counts]


def _boilerplate_blocks(
    words: int, linked_words: int = 0, zone: str = MARGIN, heading: bool = False
) -> LabelledBlocks:
    """Build a boilerplate block, such as a notice, ad, comment or legal disclaimer."""
    return [(Block(zone, words, linked_words, heading), False)]


LABELLED_PAGES = {
    "news report": (
        _boilerplate_blocks(24, 2)
        + _link_blocks(1, 1, 2, 1, 1)
        + _title_blocks(9)
        + _paragraph_blocks(42, (58, 4), 31, 12, (66, 7), 25),
        _link_blocks(1, 1, 1, zone=ARTICLE)
        + _boilerplate_blocks(2, heading=True)
        + _link_blocks(8, 11, 7)
        + _boilerplate_blocks(9, 2),
    ),
    "blog post with comments": (
        _boilerplate_blocks(3, 3, heading=True)
        + _boilerplate_blocks(7)
        + _link_blocks(1, 2, 1)
        + _title_blocks(5)
        + _paragraph_blocks(88, 4, 120, (35, 9)),
        _title_blocks(3)
        + _paragraph_blocks(61, 2, 47)
        + _link_blocks(3, 4)
        + _boilerplate_blocks(2, heading=True)
        + _boilerplate_blocks(5, 2)
        + _boilerplate_blocks(14),
        _link_blocks(1)
        + _boilerplate_blocks(5, 2)
        + _boilerplate_blocks(9)
        + _link_blocks(1)
        + _boilerplate_blocks(6),
    ),
    "encyclopedia entry": (
        _link_blocks(2, 1, 2, 2)
        + _title_blocks(2)
        + _paragraph_blocks((74, 21), (110, 26))
        + _title_blocks(1)
        + _paragraph_blocks((52, 17), 8, (140, 30)),
        _link_blocks(3, 2, 4, zone=ARTICLE)
        + _boilerplate_blocks(22, 9)
        + _link_blocks(2, 1, 1),
    ),
    "recipe": (
        _link_blocks(1, 1, 1)
        + _boilerplate_blocks(11, zone=PLAIN)
        + _title_blocks(4)
        + _paragraph_blocks(55)
        + _title_blocks(1)
        + _paragraph_blocks(3, 4, 2, 5),
        _title_blocks(1)
        + _paragraph_blocks(28, 19, 33, 6)
        + _boilerplate_blocks(8, 8)
        + _boilerplate_blocks(12, 3),
    ),
    "interview": (
        _link_blocks(1, 2, 1, 1)
        + _boilerplate_blocks(4)
        + _link_blocks(6)
        + _title_blocks(11)
        + _paragraph_blocks(64, 9, 95, 1, 14, 210, 7, 1, 38),
        _boilerplate_blocks(3, heading=True)
        + _boilerplate_blocks(19, 10, PLAIN)
        + _boilerplate_blocks(23, 12, PLAIN)
        + _link_blocks(1, 1)
        + _boilerplate_blocks(5),
    ),
    "manual": (
        _link_blocks(2, 3, 2, 1, 4, 2)
        + _title_blocks(3)
        + _paragraph_blocks((26, 2), 6, (5, 5), 44)
        + _title_blocks(2, 2)
        + _paragraph_blocks(17, 11, (39, 3)),
        _link_blocks(3, 3, zone=ARTICLE)
        + _boilerplate_blocks(4, zone=PLAIN)
        + _boilerplate_blocks(10, 1),
    ),
    "short notice": (
        _boilerplate_blocks(2, zone=PLAIN)
        + _link_blocks(1, 1, 1, zone=PLAIN)
        + _title_blocks(6)
        + _paragraph_blocks(21, 5),
        _link_blocks(3, zone=PLAIN) + _boilerplate_blocks(7, zone=PLAIN),
    ),
    "essay": (
        _boilerplate_blocks(38, 4, PLAIN)
        + _link_blocks(1, 2)
        + _title_blocks(7, 7)
        + _paragraph_blocks(340, 185, 16, (3, 3), 260, (23, 15), 150, 3),
        _boilerplate_blocks(13, 5)
        + _link_blocks(1, 1, 2)
        + _boilerplate_blocks(31, 12),
    ),
    "front page": (
        _link_blocks(1, 1, 1, 1)
        + _boilerplate_blocks(2, zone=PLAIN, heading=True)
        + _link_blocks(9, 12, 18, zone=PLAIN),
        _boilerplate_blocks(27, 14, PLAIN)
        + _boilerplate_blocks(3, zone=PLAIN)
        + _link_blocks(7, 10, zone=PLAIN)
        + _boilerplate_blocks(15)
        + _boilerplate_blocks(6, 2),
    ),
}


def iter_labelled_rows() -> Iterator[tuple]:
    """Yield the features and label of every block, including augmented variants of each page.

    One variant has no semantic markup, like many real pages. Two embed the whole page, like a preview or long comment,
    in a boilerplate zone or next to another article, and label all of it as boilerplate. The last places the whole
    page inside an article and labels everything except its link lists as main text.
    """
    for sections in LABELLED_PAGES.values():
        page = [entry for section in sections for entry in section]
        without_markup = [(block._replace(zone=PLAIN), label) for block, label in page]
        embedded = [
            [(block._replace(zone=zone), False) for block, _ in page]
            + _paragraph_blocks(30)
            for zone in (MARGIN, PLAIN)
        ]
        in_article = [
            (block._replace(zone=ARTICLE), label or block.linked_words < block.words)
            for block, label in page
        ]
        for variant in (page, without_markup, *embedded, in_article):
            blocks, labels = zip(*variant)
            yield from (
                (*row, label)
                for row, label in zip(compute_block_features(blocks).tolist(), labels)
            )
