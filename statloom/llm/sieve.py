"""Bloom filter joins between the corpus and a lookup table that avoid shuffling the text of unmatched documents.

The lookup keys are inserted into a blocked Bloom filter (Putze et al. 2007), stored as a table of 64-bit blocks. Its
size is bounded, so it can be broadcast to the scan. Only rows that pass the filter take part in the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from statloom.session import checkpoint

# Up to MAX_BLOCKS rows of 16 bytes are broadcast. At KEYS_PER_BLOCK, the false positive rate is about 1%.
# At MAX_FILTER_LOAD keys per block it reaches 50%, and the filter is no longer worth its cost.
MAX_BLOCKS = 1 << 21
BITS_PER_KEY = 3
KEYS_PER_BLOCK = 4
MAX_FILTER_LOAD = 32


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup``, without shuffling them.

    Keys must be integers and ``lookup`` must be materialised. Rows with the same key end up on the same side. If
    ``lookup`` exceeds the filter's capacity, all rows are returned as possible matches.
    """
    num_keys = lookup.count()
    if num_keys > MAX_BLOCKS * MAX_FILTER_LOAD:
        return rows, rows.where(lit(False))
    block, mask = _probe(on, min(num_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    bloom_filter = broadcast(
        checkpoint(
            lookup.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (block == col("_block")) & (mask.bitwiseAND(col("_bits")) == mask)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a narrow, materialised ``lookup`` table on integer keys ("inner", "left" or "left_anti").

    The result matches a regular join. If ``lookup`` exceeds the filter's capacity, all rows are shuffled. A shuffle
    hash join is used to avoid sorting the text. For joins other than "inner", ``rows`` may be scanned twice.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"A {how} join cannot be sieved.")
    candidates, unmatched = split_by_bloom_filter(rows, lookup, on)
    joined = candidates.join(lookup.hint("shuffle_hash"), list(on), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _probe(on: Sequence[str], num_blocks: int) -> tuple[Column, Column]:
    """Return a key's block index and bit mask, derived from different bits of a single hash."""
    hash_expr = f"xxhash64({', '.join(f'bigint(`{key}`)' for key in on)})"
    bit_positions = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (expr(f"shiftleft(1L, {position})") for position in bit_positions),
    )
    return (
        expr(f"shiftrightunsigned({hash_expr}, {6 * BITS_PER_KEY}) % {num_blocks}"),
        mask,
    )
