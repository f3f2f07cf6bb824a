"""Tests for HTML main text extraction. All pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, upper

from statloom.llm.html_blocks import (
    ARTICLE,
    MARGIN,
    PLAIN,
    Block,
    compute_block_features,
    extract_text_blocks,
)
from statloom.llm.html_text import (
    load_default_labels,
    extract_main_text,
    fit_block_classifier,
    extract_page_blocks,
)
from tests.llm.support import add_conflicting_columns, random_text
from tests.support import assert_same_rows, table

SCHEMA = "page_id long, url string, html string"
FULL_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href=/>Home<li><a href=/b>News</ul></nav>
<div id="cookie-notice">{random_text(1, 40)}</div><!-- <p>gone</p> -->
<article class="post tag-ads"><header><h1>Fish &amp; chips</h1><p>By somebody</p></header>
<p title="a > b"><b>Un<i>closed</i>   bold\n&#233;&lt;p&gt;<br>next line<p>Yes.<div class="ad">{random_text(2, 60)}</div>
<p class=promo>Buy it<p>{random_text(3, 30)} <a href=x>a link</a></p><p hidden>secret</p><ul><li>one<li>two</ul>
<form><label>Your name</label><button>Send</button></form>
<section id=comments><article><p>{random_text(4, 80)}</p></article></section></article>
<aside><p>{random_text(5, 70)}</p></aside><footer>&copy; nobody</footer>"""
FULL_TEXT = f"Fish & chips\n\nUnclosed bold é<p> next line\n\nYes.\n\n{random_text(3, 30)} a link\n\none\n\ntwo"


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(load_default_labels(spark))


def make_div_only_page(seed):
    """Generate a page of plain divs in which only the main text is uppercase."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return random_text(rng.random(), rng.randint(min_words, max_words))

    def make_links(count, max_words):
        return [f"<a href=x>{make_text(1, max_words)}</a>" for _ in range(count)]

    article = [
        f"{make_text(12, 150)} <a href=x>{make_text(0, 3)}</a>".upper()
        for _ in range(rng.randint(2, 9))
    ]
    title = f"<h1>{make_text(3, 10).upper()}</h1>"
    blocks = [
        make_text(1, 5),
        *make_links(rng.randint(3, 8), 2),
        title,
        *article,
        *make_links(rng.randint(2, 6), 9),
        make_text(3, 10),
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def accuracy(classifier, seeds):
    pages = [extract_text_blocks(make_div_only_page(seed)) for seed in seeds]
    predictions = classifier.is_main(
        np.vstack([compute_block_features(page) for page in pages])
    )
    return np.mean(
        predictions == [block.text.isupper() for page in pages for block in page]
    )


def test_extracts_only_article_text_from_edge_case_rows(spark, classifier):
    paragraphs = [random_text(seed, 1 + seed * 7 % 400) for seed in range(3000)]
    cases = [
        (FULL_PAGE, FULL_TEXT),
        (
            "<main>" + "".join(f"<div><p>{text}" for text in paragraphs),
            "\n\n".join(paragraphs),
        ),
        (
            "<article></b></p><![odd]>a<br><br>b &#" + "9" * 5000 + ";<a href='cut",
            "a\n\nb \ufffd",
        ),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("", ""),
        (None, ""),
    ]
    rows = [
        (i % 4 or None, None if i % 2 else "u", *case) for i, case in enumerate(cases)
    ] * 2
    result_df = extract_main_text(
        add_conflicting_columns(table(spark, SCHEMA, *(row[:3] for row in rows))),
        classifier,
    )
    assert_same_rows(
        result_df.select("page_id", "url", "text"),
        [(i, url, text) for i, url, _, text in rows],
    )


def test_default_classifier_generalizes_to_pages_without_semantic_markup(classifier):
    assert accuracy(classifier, range(200)) >= 0.95


def test_default_classifier_keeps_article_text_and_drops_boilerplate(classifier):
    rng = random.Random(0)
    word_counts = [rng.choice([1, 2, 5, 12, 40, 500]) for _ in range(5000)]
    blocks = [
        Block(
            rng.choice([ARTICLE, PLAIN, MARGIN]),
            n,
            rng.choice([0, n // 3, n]),
            rng.random() < 0.2,
        )
        for n in word_counts
    ]
    for block, is_main in zip(
        blocks, classifier.is_main(compute_block_features(blocks))
    ):
        assert is_main == (block.zone == ARTICLE) or (
            block.zone == ARTICLE and block.linked_words == block.words
        )


def test_classifier_can_be_trained_on_labelled_blocks(spark):
    blocks_df = extract_page_blocks(
        table(
            spark,
            SCHEMA,
            *((seed, None, make_div_only_page(seed)) for seed in range(15)),
        )
    )
    model = fit_block_classifier(
        blocks_df.withColumn("is_main", upper("text") == col("text"))
    )
    assert accuracy(model, range(100, 300)) >= 0.98


def test_empty_tables(spark, classifier):
    assert extract_main_text(table(spark, SCHEMA), classifier).collect() == []
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_block_classifier(load_default_labels(spark).limit(0))
