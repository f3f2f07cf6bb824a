"""Executor-side random sampling, seeded by row key hash so results are stable across retries and partitionings."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np

from statloom.numerics.blocks import Block, Blocks, elementwise_merge, take

# Poisson(1) CDF, truncated where the tail probability falls below 1e-9.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def uniforms_from_keys(keys: np.ndarray, *stream: int) -> np.ndarray:
    """Return a uniform (0, 1) value per 64-bit key, independent across streams (SplitMix64, Steele et al. 2014)."""
    state = keys.astype(np.uint64)
    for stream_id in stream:
        state = state + np.uint64((stream_id + 1) * 0x9E3779B97F4A7C15 % 2**64)
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return ((state >> 12) + 0.5) / 2.0**52


def resample_counts(keys: np.ndarray, resample: int) -> np.ndarray:
    """Return each row's count in a Poisson bootstrap resample, whose expected size equals the input size."""
    return np.searchsorted(POISSON_CDF, uniforms_from_keys(keys, resample)).astype(
        np.float64
    )


def equal_chances(block: Block) -> list[np.ndarray]:
    """Return a single weight vector for uniform sampling."""
    return [np.ones(len(block.key))]


def sample_weighted_rows(
    blocks: Blocks,
    weight_fn: Callable[[Block], Iterable[np.ndarray]],
    size: int,
    stream: int,
) -> list[Block]:
    """Sample ``size`` rows without replacement for each weight vector, in one pass.

    Uses weighted reservoir sampling (Efraimidis and Spirakis 2006): each row gets an exponentially distributed
    score with its weight as the rate, and the lowest scores are selected. Blocks must have a ``key`` field.
    Zero-weight rows rank last and are selected only if there are too few other rows.
    """

    def select_lowest(scores: np.ndarray, block: Block) -> tuple[np.ndarray, Block]:
        kth = min(size, len(scores)) - 1
        candidates = np.flatnonzero(scores <= np.partition(scores, kth)[kth])
        selected = candidates[np.lexsort((block.key[candidates], scores[candidates]))][
            :size
        ]
        return scores[selected], take(block, selected)

    def sample_block(block: Block) -> list[tuple[np.ndarray, Block]]:
        with np.errstate(divide="ignore", over="ignore"):
            return [
                select_lowest(
                    -np.log(uniforms_from_keys(block.key, stream, index)) / weights,
                    block,
                )
                for index, weights in enumerate(weight_fn(block))
            ]

    def merge_samples(
        a: tuple[np.ndarray, Block], b: tuple[np.ndarray, Block]
    ) -> tuple[np.ndarray, Block]:
        combined = Block(
            **{
                name: np.concatenate([values, vars(b[1])[name]])
                for name, values in vars(a[1]).items()
            }
        )
        return select_lowest(np.concatenate([a[0], b[0]]), combined)

    return [
        sample
        for _, sample in blocks.fold(sample_block, elementwise_merge(merge_samples))
        or []
    ]
