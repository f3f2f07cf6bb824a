"""Check that operations affecting only a few documents do not shuffle the text of the entire corpus."""

import random

import pytest

from statloom.llm.corpus import deduplicate_by_doc_id
from statloom.llm.decontamination import drop_contaminated
from statloom.session import checkpoint, with_settings
from tests.llm.support import collect_by_id, logged_events, sum_shuffle_write_bytes
from tests.support import table

# Use random hex digits so that shuffle compression cannot hide the data volume.
TEXTS = {i: random.Random(i).randbytes(2_000).hex() for i in range(1_000)}
CORPUS_BYTES = sum(map(len, TEXTS.values()))


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_corpus(spark, *extra_rows):
    return checkpoint(
        table(spark, "doc_id long, text string", *TEXTS.items(), *extra_rows)
    )


def collect_texts_by_id(docs):
    return {doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()}


def test_deduplicate_by_doc_id_avoids_shuffling_unique_documents(spark):
    docs = make_corpus(spark, *[(7, TEXTS[7])] * 500, (8, "!"), (None, "no id"))
    with logged_events(spark) as events:
        assert collect_texts_by_id(deduplicate_by_doc_id(docs)) == TEXTS | {8: "!"}
    assert 0 < sum_shuffle_write_bytes(events) < CORPUS_BYTES / 10


def test_drop_contaminated_avoids_shuffling_clean_documents(spark):
    docs = make_corpus(spark)
    benchmark = table(spark, "item_id long, text string", (1, TEXTS[0]))
    with logged_events(spark) as events:
        assert collect_texts_by_id(drop_contaminated(docs, benchmark)) == {
            i: text for i, text in TEXTS.items() if i
        }
    assert 0 < sum_shuffle_write_bytes(events) < CORPUS_BYTES / 10
