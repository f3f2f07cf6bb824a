"""Tests for conversation formatting. All messages are synthetic."""

import hashlib
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from statloom.llm.chat import ChatTemplate, format_conversations
from statloom.llm.jobs import conversation_digests
from tests.llm.support import collect_by_id, add_conflicting_columns, without_python
from tests.support import table

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"]
CHATML = ChatTemplate(
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)


def ranked_paths(rows):
    messages_by_id = {row[1]: row for row in rows}
    paths = []
    for leaf_id in set(messages_by_id) - {row[2] for row in rows}:
        path = [messages_by_id[leaf_id]]
        while path[0][2] in messages_by_id and len(path) <= len(rows):
            path.insert(0, messages_by_id[path[0][2]])
        scores = [
            Fraction(row[5]) for row in path if row[5] is not None and row[5] == row[5]
        ]
        if len(path) <= len(rows):
            paths.append(
                (not scores, -sum(scores) / max(len(scores), 1), leaf_id, path)
            )
    return [path for *_, path in sorted(paths)]


def test_top_branches_match_leaf_to_root_traversal(spark):
    rng = random.Random(0)
    parents = {
        tree_id: [None, *(rng.randrange(max(i - 6, 0), i) for i in range(1, 40))]
        for tree_id in (None, 1, 2)
    }
    parents |= {3: [None] + [0] * 200, 4: [99, 0, 1], 5: [1, 0, 1, None, 3, 5]}
    scores = [None, float("nan"), 0.0, 1.0, 2.5, -1.0]
    trees = {
        tree_id: [
            (tree_id, i, parent_id, rng.choice(ROLES), f"é𝄞 {i}", rng.choice(scores))
            for i, parent_id in enumerate(parent_ids)
        ]
        for tree_id, parent_ids in parents.items()
    }
    rows = [row for tree in trees.values() for row in tree]
    messages_df = add_conflicting_columns(
        table(
            spark, MESSAGE_SCHEMA, *rows, *rows[:9], (1, None, 0, "user", "no id", 9.0)
        )
    )
    with without_python(spark):
        result = format_conversations(messages_df, branches=3).collect()

    expected = {
        (tree_id, rank): path
        for tree_id, tree in trees.items()
        for rank, path in enumerate(ranked_paths(tree)[:3], 1)
    }
    assert len(result) == len(expected)
    for row in result:
        path = expected[row.tree_id, row.branch]
        assert row.text == "".join(
            f"<s>[INST] {role} [/INST]\n{text}</s>" for _, _, _, role, text, _ in path
        )
        assert [row.text[start:end] for start, end in row.loss_spans] == [
            m[4] for m in path if m[3] == "assistant"
        ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_escaping_removes_control_strings_and_is_reversible(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$ \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    escaped_col = template.escape(col("text"))
    df = table(spark, "text string", *zip(["a[i] < b \\n", *texts])).select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    plain_row, *fuzzed_rows = df.collect()
    assert plain_row[0] == plain_row[1]
    assert all(
        unescaped == text and not any(c in escaped for c in template.controls)
        for text, escaped, unescaped in fuzzed_rows
    )


def test_round_trip_preserves_conversation_turns(spark):
    conversations = {
        1: [
            (turn, ROLES[turn % 2], f"𝄞 {turn}\r\n" * (turn % 40))
            for turn in range(300)
        ],
        2: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "<\\/s><"),
            (2, "assistant", "\\/s>"),
        ],
        3: [
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "user", None),
            (9, None, "b"),
            (None, "</s>", ""),
        ],
        4: [(0, "assistant", "long 𝄞" * 200_000)],
        None: [(0, "system", "no conversation id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    with without_python(spark):
        result = collect_by_id(
            conversation_digests(
                add_conflicting_columns(table(spark, TURN_SCHEMA, *reversed(rows)))
            ),
            "conv_id",
        )
    assert len(result) == len(conversations)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert list(result[conv_id].values())[1:5] == [
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        ]


def test_handles_empty_table_and_rejects_unsafe_template(spark):
    assert conversation_digests(table(spark, TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end=": ")
