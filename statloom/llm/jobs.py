"""Jobs that run each operator on a directory of tables, with digests for comparing runs without the full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from statloom.llm import quality
from statloom.llm.chat import ChatTemplate, format_conversations
from statloom.llm.corpus import WHITESPACE_CHARS
from statloom.llm.decontamination import detect_contamination
from statloom.llm.html_text import extract_main_text
from statloom.llm.identifiers import DETECTORS
from statloom.llm.lines import dedup_lines
from statloom.llm.minhash import find_near_duplicates
from statloom.llm.packing import pack_documents
from statloom.llm.reply_trees import turns_to_messages
from statloom.llm.sanitisation import sanitise
from statloom.llm.substrings import dedup_substrings
from statloom.llm.token_files import read_tokens, write_tokens
from statloom.llm.tokens import Encoder
from statloom.session import new_run_dir
from statloom.sources.tables import read_table


def _digest(parts: Column, separator: str = "") -> Column:
    return sha2(array_join(parts, separator), 256)


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first document of each group as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def materialize_quality_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Compute quality metrics for all documents once, write them to the output directory and read them back."""
    path = f"{output_dir or new_run_dir(spark, 'quality')}/ledger"
    metrics = quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    metrics.write.parquet(path)
    return spark.read.schema(metrics.schema).parquet(path)


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store each document's quality metrics and failed rules, then apply the current policy."""
    evaluated = quality.apply_policy(
        materialize_quality_metrics(spark, data_dir, output_dir)
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~quality.BASE_POLICY.accepts()).alias("base_failed")
    return evaluated.select(
        "doc_id", *base_columns, base_failed, "kept", "failed_bits", "policy"
    )


def quality_rule_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the documents and words that each quality policy would keep with each of its rules disabled in turn."""
    return quality.compute_rule_ablations(
        materialize_quality_metrics(spark, data_dir, output_dir)
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = 2048,
    end_id: int = 1,
    tokenizer_file: str = "",
) -> DataFrame:
    """Pack all documents into sequences that each match the corpus's source distribution, and list the pieces."""
    docs = read_table(spark, data_dir, "documents")
    return piece_checksums(
        pack_documents(docs, Encoder(spark, end_id, tokenizer_file), window)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) as n_chars",
        "n_blocks",
        "n_kept",
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and hash the remaining words."""
    cleaned = dedup_substrings(read_table(spark, data_dir, "documents"), min_words)
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and mask each document's personal identifiers and the terms that disclose them."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds)), ",").alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        _array_size(filter_spans("term")).alias("n_term"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversation turns, then hash the turns and the loss-span text parsed back from the result."""
    formatted = format_conversations(turns_to_messages(turns), template=template)
    text, newline = col("text"), lit("\n")
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        template.turns(text).alias("turns"),
        array_join(template.masked_texts(text, col("loss_spans")), "").alias("learned"),
        length(text).cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        _digest(
            transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
        ).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    return format_conversations(
        turns_to_messages(read_table(spark, data_dir, "conversations"))
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 2,
    tokenizer_file: str = "",
) -> DataFrame:
    """Write all documents to compressed token files, then read them back and checksum each document's token ids."""
    tokens_dir = f"{output_dir or new_run_dir(spark, 'corpus')}/tokens"
    write_tokens(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        Encoder(spark, end_id, tokenizer_file),
    )
    return read_tokens(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_line_removal(
    spark: SparkSession, data_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and hash the remaining text."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"), similarity)
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, n: int = 13, max_share: float = 0.05
) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark, n, max_share).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )
