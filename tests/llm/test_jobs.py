"""End-to-end tests for the jobs and pipeline on full tables."""

import html
import re

import pytest
from statloom.llm import jobs, quality, sql
from tests.support import table

REFERENCE_QUERIES = {
    jobs.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_passage_removal: sql.REPEATED_PASSAGE_REMOVAL,
    jobs.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small, job):
    small.check(job(spark, small.path), REFERENCE_QUERIES[job])


def test_extracted_main_text_matches_article_content(small):
    extracted = small.run(jobs.page_main_texts).set_index("page_id")
    for page in small.query("from pages").itertuples():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        assert extracted.text[page.page_id] == "\n\n".join(filter(None, texts))
    assert (extracted.n_chars == extracted.text.str.len()).all()


def test_format_heuristics_agree_with_quality_labels(small):
    results = (
        small.run(jobs.quality_verdicts)
        .merge(small.query("from labels"))
        .query("n_words >= 20")
    )
    assert (
        (results.failed_bits & quality.FORM_POLICY.mask == 0) == results.quality
    ).mean() >= 0.95
    assert not (results.kept & results.base_failed).any()
