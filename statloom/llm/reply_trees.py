"""Select conversations from reply trees using native Spark operations.

Messages are rows of ``(tree_id, message_id, parent_id, role, text, score)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct

from statloom.operators.joins import anti_join, inner_join
from statloom.operators.ordering import descending, first_k_per_group, sort_keys
from statloom.session import checkpoint, keeps_only_result

MESSAGE_KEY = ("tree_id", "message_id")
BRANCH_KEY = ("tree_id", "leaf_id")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``(conv_id, turn, role, text)`` to messages, each replying to the previous turn.

    All rows are preserved: ties on ``turn`` are ordered by role and text, null turns sort last, and rows with a null
    ``conv_id`` form a single conversation.
    """
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*sort_keys(["turn", "role", "text"]))
    )
    numbered = turns.select(
        col("conv_id").alias("tree_id"), row_number.alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) as parent_id", "double(null) as score"
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message, dropping null message ids and keeping the duplicate that sorts first."""
    content = F.min(struct("parent_id", "score", "role", "text")).alias("content")
    return (
        messages.where("message_id is not null")
        .groupBy(*MESSAGE_KEY)
        .agg(content)
        .select(*MESSAGE_KEY, "content.*")
    )


@keeps_only_result
def leaf_paths(links: DataFrame) -> DataFrame:
    """Return ``(tree_id, leaf_id, message_id, distance)`` for every message on each leaf-to-root path.

    ``links`` are unique ``(tree_id, message_id, parent_id)`` rows. Uses pointer jumping: each self-join doubles the
    ancestor distance and extends all paths, so depth d takes log2(d) joins and no tree has to fit in one task. A path
    ends at a root or at the id of a missing parent. Leaves that descend from a cycle have no root and produce no path.
    """
    ancestors = links.where("parent_id is not null").selectExpr(
        "tree_id", "message_id as origin", "parent_id as message_id"
    )
    leaves = anti_join(links, ancestors, MESSAGE_KEY)
    paths = [
        checkpoint(
            leaves.selectExpr(
                "tree_id", "message_id as origin", "message_id", "0L as distance"
            )
        )
    ]
    hops = 1
    remaining = ancestors.count()
    prev_remaining = None
    # In a forest, the ancestor table shrinks on every iteration. If it does not, the remaining rows lead to cycles.
    while remaining and remaining != prev_remaining:
        to_extend = reduce(
            DataFrame.union,
            paths,
            ancestors.withColumn("distance", lit(None).cast("long")),
        )
        ancestor_lookup = ancestors.selectExpr(
            "tree_id", "origin as message_id", "message_id as ancestor"
        )
        extended = inner_join(to_extend, ancestor_lookup, MESSAGE_KEY)
        extended = checkpoint(
            extended.selectExpr(
                "tree_id",
                "origin",
                "ancestor as message_id",
                f"distance + {hops} as distance",
            )
        )
        paths.append(extended.where("distance is not null"))
        ancestors = extended.where("distance is null").drop("distance")
        hops, remaining, prev_remaining = 2 * hops, ancestors.count(), remaining
    all_paths = reduce(DataFrame.union, paths)
    rooted_paths = (
        anti_join(all_paths, ancestors, ["tree_id", "origin"])
        if remaining
        else all_paths
    )
    return rooted_paths.withColumnRenamed("origin", "leaf_id")


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the turns of each tree's best paths: ``(tree_id, leaf_id, branch, branch_score, position, role, text)``.

    Root-to-leaf paths are ranked by mean message score. Null and NaN scores are ignored, unscored paths rank last,
    and ties go to the smaller leaf id. ``branch`` and ``position`` are one-based. Paths are built and ranked without
    the text, which is joined only to the selected paths.

    A message with a missing parent is a root, messages that lead into a cycle are excluded, and a null ``tree_id`` is
    a valid tree key. Duplicate rows and ids are handled as in :func:`deduplicate_messages`, other columns are ignored,
    and empty input produces an empty result.
    """
    messages = deduplicate_messages(messages)
    turns = inner_join(
        _select_branch_turns(messages, branches),
        messages.select(*MESSAGE_KEY, "role", "text"),
        MESSAGE_KEY,
    )
    return turns.select(
        *BRANCH_KEY, "branch", "branch_score", "position", "role", "text"
    )


@keeps_only_result
def _select_branch_turns(messages: DataFrame, branches: int) -> DataFrame:
    links = checkpoint(messages.select(*MESSAGE_KEY, "parent_id", "score"))
    paths = checkpoint(
        inner_join(leaf_paths(links), links.drop("parent_id"), MESSAGE_KEY)
    )
    # Decimal sums are independent of row order, which keeps tie-breaking between branches deterministic.
    mean_score = avg(col("score").try_cast("decimal(28, 12)")).cast("double")
    scored = paths.groupBy(*BRANCH_KEY).agg(
        mean_score.alias("branch_score"), count("*").alias("length")
    )
    top_branches = first_k_per_group(
        scored, branches, [descending("branch_score"), "leaf_id"], ["tree_id"], "branch"
    )
    return inner_join(paths, top_branches, BRANCH_KEY).withColumn(
        "position", col("length") - col("distance")
    )
