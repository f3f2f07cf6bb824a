"""Synthetic corpora and pure Python helpers for the brute-force reference implementations."""

import os
import random
import re
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "size",
    "start",
    "words",
    "n_words",
    "kept",
    "spans",
    "place",
    "_salt",
    "queue",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count, vocabulary=50_000):
    """Return ``count`` random words."""
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in f"{rng.randrange(vocabulary):05}")
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def replace_random_words(words, seed, count):
    """Replace ``count`` randomly chosen words and return the space-joined text."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        random_words(f"edit {seed}", count),
    ):
        words[index] = word
    return " ".join(words)


def add_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(spark, texts, sources=None):
    """Build documents with ids 0, 1, ..., plus conflicting columns, a duplicate row, a duplicate id and a null id."""
    rows = [(i, text, sources[i] if sources else None) for i, text in enumerate(texts)]
    if rows:
        rows += [rows[0], (0, None, rows[0][2]), (None, rows[0][1], None)]
    random.Random(0).shuffle(rows)
    return add_conflicting_columns(
        table(spark, "doc_id long, text string, source string", *rows).coalesce(2)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@contextmanager
def logged_events(spark):
    """Yield a list that is populated on exit with the Spark event log lines written during the block."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    flush()
    lines = []
    with log_path.open("rb") as log_file:
        log_file.seek(0, os.SEEK_END)
        yield lines
        flush()
        lines += log_file.readlines()


@contextmanager
def without_python(spark):
    """Assert that no plan executed in the block sends rows to Python workers."""
    with logged_events(spark) as lines:
        yield
    assert not re.findall(rb"EvalPython|InArrow|InPandas|PythonRDD", b"".join(lines))


def sum_shuffle_write_bytes(lines):
    return sum(map(int, re.findall(rb'"Shuffle Bytes Written":(\d+)', b"".join(lines))))
