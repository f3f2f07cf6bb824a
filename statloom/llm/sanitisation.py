"""Information-theoretic sanitisation (Sanchez and Batet 2016): mask identifiers and the terms that disclose them.

Masking an address is not enough if a rare surname next to it remains. An entity mentioned in n of N documents has
information content log(N / n), and the amount a term discloses is their pointwise mutual information (PMI) in the
corpus. Terms that disclose too large a fraction are generalised to a safe broader term, or redacted if there is none.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    try_divide,
    xxhash64,
)

from statloom.llm.batches import DictionaryEncodedWords, distinct_pairs, map_chunks
from statloom.llm.corpus import (
    WHITESPACE_CHARS,
    join_on_doc_id,
    select_texts,
    deduplicate_by_doc_id,
)
from statloom.llm.identifiers import (
    DETECTORS,
    Detector,
    Span,
    find_identifiers,
    build_name_detector,
)
from statloom.llm.skew import SaltedGroups
from statloom.session import checkpoint, replace_checkpoint

WORD_PATTERN = re.compile(f"[^{WHITESPACE_CHARS}]+")
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Ages, years and postcodes, which are generalised a digit at a time: 1987, 198x, 19xx, 1xxx.
SHORT_NUMBER_PATTERN = r"^[0-9]{2}[0-9x]{0,3}$"
SANITISED_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, text string"


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for which entities to protect and how strictly.

    ``names`` are protected in addition to the built-in identifiers. A term is risky if it discloses at least the
    fraction ``max_disclosure`` of the information content of an entity in the same document. Terms, entities and their
    pairs are counted by document frequency. To avoid treating one chance co-occurrence as certainty, each term gets
    ``smoothing`` pseudo-documents, which contain the entity at its corpus-wide rate.
    ``taxonomy`` maps lower-case terms to broader terms.

    All pairs are scored by default. Scoring can be limited to pairs that co-occur in ``min_support`` distinct texts,
    or that appear within ``context_words`` words of each other at least once.
    """

    max_disclosure: float = 0.8
    min_support: int = 1
    context_words: int | None = None
    names: Collection[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    smoothing: float = 1.0

    def __post_init__(self):
        TopologicalSorter(
            {term: [broader] for term, broader in self.taxonomy.items()}
        ).prepare()

    @cached_property
    def detectors(self) -> Sequence[Detector]:
        """The detectors for all protected entities."""
        return (
            (*DETECTORS, build_name_detector(self.names)) if self.names else DETECTORS
        )

    @cached_property
    def _broader(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(list(self.taxonomy), pa.string()), pa.array(
            list(self.taxonomy.values()), pa.string()
        )

    def term_levels(self, words: pa.Array) -> list[pa.Array]:
        """Return the normalised terms, then one array per generalisation level, with null where no term exists."""
        child_terms, parent_terms = self._broader
        terms = pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))
        levels = [pc.if_else(pc.equal(terms, ""), None, terms)]
        while True:
            numbers = pc.if_else(
                pc.match_substring_regex(levels[-1], SHORT_NUMBER_PATTERN),
                levels[-1],
                None,
            )
            masked_numbers = pc.replace_substring_regex(numbers, "[0-9](x*)$", r"x\1")
            terms = pc.coalesce(
                parent_terms.take(pc.index_in(levels[-1], child_terms)), masked_numbers
            )
            if terms.null_count == len(terms):
                return levels
            levels.append(terms)


def find_disclosure_risks(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``(entity, term, disclosure)`` for risky terms, for auditing a policy. Entities are not masked."""
    docs = select_texts(deduplicate_by_doc_id(docs))
    return _compute_risks(docs, _find_entity_mentions(docs, policy), policy)[1].select(
        "entity", "term", "disclosure"
    )


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Mask identifiers and the terms that disclose them, returning ``(doc_id, spans, text)`` for every document.

    Spans are ``(kind, start, end)`` in code points of the original text, ordered by kind (email, ip, card, phone, name,
    term) and start. A term that is risky for any entity in a document is masked throughout that document. Counts cover
    the whole corpus. Documents without a protected entity are returned unchanged and are not shuffled.

    Null text is treated as empty. Null and duplicate ids are handled as in :func:`deduplicate_by_doc_id`, other columns
    are ignored, and empty input produces an empty result.
    """
    docs = select_texts(deduplicate_by_doc_id(docs))
    mentions = _find_entity_mentions(docs, policy)
    salted_pairs, risks = _compute_risks(docs, mentions, policy)
    # Checkpoint the risks to release their upstream shuffle files before the pairs are shuffled again.
    risks = checkpoint(risks.select("entity", "term", "_salts"))
    risky_terms = replace_checkpoint(
        risks,
        salted_pairs.join(risks)
        .groupBy("doc_id")
        .agg(collect_set("term").alias("risky")),
    )

    def mask_batch(batch: pa.RecordBatch) -> tuple:
        rows = zip(batch["text"].to_pylist(), batch["risky"].to_pylist())
        return batch["doc_id"], *map(
            list,
            zip(*(_mask_text(text, set(terms or ()), policy) for text, terms in rows)),
        )

    def select_clean_docs(batch: pa.RecordBatch) -> tuple:
        clean = batch.filter(
            [
                not find_identifiers(text, policy.detectors)
                for text in batch["text"].to_pylist()
            ]
        )
        return clean["doc_id"], [[]] * len(clean), clean["text"]

    docs_to_mask = join_on_doc_id(
        mentions.select("doc_id", "text"), risky_terms, "left"
    )
    return map_chunks(docs_to_mask, "text", mask_batch, SANITISED_SCHEMA).union(
        map_chunks(docs, "text", select_clean_docs, SANITISED_SCHEMA)
    )


def _find_entity_mentions(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the documents that mention an entity, with their terms and entities."""

    def extract_mentions(batch: pa.RecordBatch) -> tuple:
        contexts = [
            _extract_entity_contexts(text, policy) for text in batch["text"].to_pylist()
        ]
        matched = batch.filter(list(map(bool, contexts)))
        vocabulary, doc_idx, codes = _extract_document_terms(matched["text"], policy)
        terms = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(matched) + 1)),
            vocabulary.take(codes),
        )
        return *matched.columns, terms, list(filter(None, contexts))

    contexts_ddl = "contexts array<struct<entity: string, nearby: array<string>>>"
    return checkpoint(
        map_chunks(
            docs,
            "text",
            extract_mentions,
            f"doc_id long, text string, terms array<string>, {contexts_ddl}",
        )
    )


def _compute_risks(
    docs: DataFrame, mentions: DataFrame, policy: PrivacyPolicy
) -> tuple[SaltedGroups, DataFrame]:
    """Return the per-document entity-term pairs as salted groups, and summary statistics for the risky pairs."""
    entities = mentions.select(
        "doc_id", xxhash64("text").alias("wording"), "terms", "contexts"
    )
    entities = entities.select("doc_id", "wording", "terms", inline("contexts"))
    pairs = entities.select(
        "doc_id", "wording", "entity", "nearby", explode("terms").alias("term")
    )
    pairs = pairs.withColumn(
        "nearby", coalesce(array_contains("nearby", col("term")), lit(True))
    )
    salted_pairs = SaltedGroups(pairs, ["entity", "term"], ["doc_id"])
    # Counting distinct texts costs an extra shuffle. Every pair has at least one, so skip it when that is enough.
    support = count_distinct("wording") if policy.min_support > 1 else count("*")
    cooccurrences = salted_pairs.summary(
        n_both=count("*"), support=support, in_reach=bool_or("nearby")
    )
    supported = cooccurrences.where(
        col("in_reach") & (col("support") >= policy.min_support)
    )
    pair_counts = supported.join(
        entities.groupBy("entity").agg(count("*").alias("n_entity")), "entity"
    )

    partial_counts = map_chunks(
        docs,
        "text",
        lambda batch: _count_document_frequencies(batch["text"], policy),
        "term string, n long",
    )
    pair_counts = pair_counts.join(
        partial_counts.groupBy("term").agg(F.sum("n").alias("n_term")), "term"
    )
    prior = col("n_entity") / docs.count()
    information_content = -log(prior)
    posterior = (col("n_both") + policy.smoothing * prior) / (
        col("n_term") + policy.smoothing
    )
    pmi = information_content + log(posterior)
    scored = pair_counts.withColumn("disclosure", try_divide(pmi, information_content))
    return salted_pairs, scored.where(col("disclosure") >= policy.max_disclosure)


def _count_document_frequencies(texts: pa.Array, policy: PrivacyPolicy) -> tuple:
    """Return the vocabulary and, for each term, the number of texts containing it or a narrower term."""
    vocabulary, _, codes = _extract_document_terms(texts, policy)
    return vocabulary, np.bincount(codes, minlength=len(vocabulary))


def _extract_document_terms(
    texts: pa.Array, policy: PrivacyPolicy
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, including broader terms, and the distinct (text index, term index) pairs."""
    words = DictionaryEncodedWords.of(texts)
    levels = policy.term_levels(words.vocabulary)
    encoded = pa.concat_arrays(levels).dictionary_encode()
    codes = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(levels), len(words.vocabulary))[:, words.codes]
    )
    is_valid = codes >= 0
    return encoded.dictionary, *distinct_pairs(
        np.broadcast_to(words.owners, codes.shape)[is_valid], codes[is_valid]
    )


def _find_non_identifier_words(
    text: str, identifiers: Collection[Span]
) -> list[tuple[int, int]]:
    """Return the start and end offsets of each word that does not overlap an identifier."""
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    excluded = set()
    for _, start, end in identifiers:
        excluded.update(
            range(
                bisect_right(word_spans, start, key=lambda span: span[1]),
                bisect_left(word_spans, (end,)),
            )
        )
    return [span for i, span in enumerate(word_spans) if i not in excluded]


def _build_term_hierarchies(
    words: Collection[str], policy: PrivacyPolicy
) -> dict[str, list[str]]:
    """Map each word to its normalised term and generalisations, from most to least specific."""
    levels = [
        level.to_pylist()
        for level in policy.term_levels(pa.array(list(words), pa.string()))
    ]
    return {
        word: [term for term in terms if term] for word, *terms in zip(words, *levels)
    }


def _extract_entity_contexts(
    text: str, policy: PrivacyPolicy
) -> list[tuple[str, list[str] | None]]:
    """Return each entity with the distinct terms near its mentions, or with None if no context window is set."""
    identifiers = find_identifiers(text, policy.detectors)
    if not identifiers or policy.context_words is None:
        return list(dict.fromkeys(identifiers.values()).items())
    word_spans = _find_non_identifier_words(text, identifiers)
    radius = policy.context_words
    nearby: dict[str, set[str]] = {}
    for span, entity in identifiers.items():
        word_idx = bisect_left(word_spans, (span.start,))
        nearby.setdefault(entity, set()).update(
            text[start:end]
            for start, end in word_spans[max(word_idx - radius, 0) : word_idx + radius]
        )
    hierarchies = _build_term_hierarchies(set().union(*nearby.values()), policy)
    return [
        (entity, sorted({term for word in words for term in hierarchies[word]}))
        for entity, words in nearby.items()
    ]


def _mask_text(
    text: str, risky_terms: set[str], policy: PrivacyPolicy
) -> tuple[list[Span], str]:
    """Return the sensitive spans and the masked text. Overlapping spans share a single replacement."""
    replacements = {
        span: f"[{span.kind}]" for span in find_identifiers(text, policy.detectors)
    }
    if risky_terms:
        words = [
            (start, text[start:end])
            for start, end in _find_non_identifier_words(text, replacements)
        ]
        hierarchies = _build_term_hierarchies({word for _, word in words}, policy)
        for start, word in words:
            if risky_terms.intersection(hierarchies[word][:1]):
                start += len(word) - len(word.lstrip(PUNCTUATION))
                safe_term = next(
                    (term for term in hierarchies[word] if term not in risky_terms),
                    "redacted",
                )
                replacements[
                    Span("term", start, start + len(word.strip(PUNCTUATION)))
                ] = f"[{safe_term}]"

    pieces, cursor = [], 0
    for span in sorted(replacements, key=lambda span: span.start):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return list(replacements), "".join(pieces) + text[cursor:]
