"""Format conversations as training text with a loss mask, using native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from statloom.llm.corpus import let
from statloom.llm.reply_trees import BRANCH_KEY, select_best_branches

# Indexing UTF-8 by code point requires a scan, so long texts are split into chunks before extracting many spans.
CHUNK = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Escaping prevents turn injection: a control string inside a role or text gets a backslash after its first
    character, and an already escaped one gets an additional backslash. This is reversible and changes no other text.
    ``controls`` are the model's special tokens, and each of the three delimiters must contain one.
    """

    turn_start: str = "<s>[INST] "
    role_end: str = " [/INST]\n"
    turn_end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        delimiters = (self.turn_start, self.role_end, self.turn_end)
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in delimiters
        ):
            raise ValueError("Each mark of a turn must contain a control string.")
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no other's opener inside it."
            )

    def _gap(self) -> str:
        """A pattern for the first character of a control string, escaped or not."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string; null becomes empty."""
        return regexp_replace(coalesce(text, lit("")), self._gap(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._gap()})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""
        start, middle, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        roles, texts = (
            regexp_extract_all(formatted, lit(f"(?s){start}(.*?){middle}(.*?){end}"), i)
            for i in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span in a loss mask."""

        def extract_span(chunks: Column, span: Column) -> Column:
            first, last = (
                floor(span[bound] / CHUNK).cast("int") for bound in ("start", "end")
            )
            chunk_text = array_join(
                transform(sequence(first, last), lambda i: get(chunks, i)), ""
            )
            return self.unescape(
                substring(
                    chunk_text, span["start"] % CHUNK + 1, span["end"] - span["start"]
                )
            )

        chunked = regexp_extract_all(formatted, lit(f"(?s).{{1,{CHUNK}}}+"), 0)
        return let(
            chunked,
            lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
        )


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Format the best reply-tree branches as ``(tree_id, leaf_id, branch, branch_score, text, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` code point offsets of ``target_role`` texts, excluding template
    delimiters. Null roles and texts are formatted as empty strings, and texts are never truncated. Each conversation
    must fit in a single row, but a whole tree need not. Ties, duplicates, null ids, extra columns and empty input are
    handled as in :func:`select_best_branches`.
    """
    turn_prefix = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turns = select_best_branches(messages, branches).withColumns(
        {"opening": turn_prefix, "text": template.escape(col("text"))}
    )
    running_window = (
        Window.partitionBy(*BRANCH_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    formatted_turn = concat("opening", "text", lit(template.turn_end))
    with_offsets = turns.withColumn(
        "end",
        F.sum(length(formatted_turn)).over(running_window) - len(template.turn_end),
    )
    span = when(
        col("role") == target_role,
        struct((col("end") - length("text")).alias("start"), "end"),
    )
    return with_offsets.groupBy(*BRANCH_KEY, "branch", "branch_score").agg(
        array_join(
            sort_array(collect_list(struct("position", formatted_turn.alias("piece"))))[
                "piece"
            ],
            "",
        ).alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )
