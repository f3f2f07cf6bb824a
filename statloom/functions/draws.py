"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, results are independent of partitioning, row order and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from statloom.functions import ColumnOrName
from statloom.functions.conditions import case_when
from statloom.numerics.draws import POISSON_CDF


def key_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash of the key columns."""
    return xxhash64(lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform pseudorandom number in [0, 1) for each key."""
    return shiftrightunsigned(key_hash(seed, *keys), 11) / float(2**53)


def poisson_weight(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count, used as the row's weight in a bootstrap resample."""
    return case_when(
        ((draw < bound, count) for count, bound in enumerate(POISSON_CDF)),
        len(POISSON_CDF),
    )


def md5_hash32(key: ColumnOrName) -> Column:
    """Return the first 32 bits of the key's MD5 hash, for fold assignments that other tools must reproduce."""
    return conv(substring(md5(key), 1, 8), 16, 10).cast("long")
