"""Word-level edit (Levenshtein) similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FIRST_BAND = 64


@dataclass(frozen=True)
class EditSimilarity:
    """Match two sequences if ``1 - edit_distance / max_length`` is at least the threshold."""

    threshold: Fraction

    def possible(
        self, shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether ``shared`` common words allow a match. Each unshared word of the longer one costs an edit."""
        return (
            shared * self.threshold.denominator
            >= np.maximum(size, other_size) * self.threshold.numerator
        )

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether two sequences meet the similarity threshold."""
        distance_numerator = self.threshold.denominator - self.threshold.numerator
        return is_within_edit_distance(
            a, b, max(len(a), len(b)) * distance_numerator // self.threshold.denominator
        )


def max_allowed_edits(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the maximum edit distance allowed between a sequence of each size and one of equal or shorter length."""
    return (
        sizes.astype(np.int64)
        * (similarity.denominator - similarity.numerator)
        // similarity.denominator
    )


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether two sequences differ by at most ``max_edits`` insertions, deletions and substitutions.

    The alignment band is widened only as needed, so long, nearly identical sequences take linear time.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > max_edits:
        return False
    # Hamming distance plus the length difference is an upper bound, and is often already within the limit.
    if np.count_nonzero(a[: len(b)] != b) + len(a) - len(b) <= max_edits:
        return True
    for _ in ("start", "end"):
        mismatches = np.flatnonzero(a[: len(b)] != b)
        prefix_length = mismatches[0] if len(mismatches) else len(b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    if len(a) <= max_edits:
        return True
    longer = a.tolist()
    shorter = b.tolist()
    band = FIRST_BAND
    if _greedy_distance(longer, shorter, max_edits) <= max_edits:
        return True
    # Lower bound: each word missing from the shorter sequence costs an edit.
    if len(longer) - sum(map(set(shorter).__contains__, longer)) > max_edits:
        return False
    while _banded_distance(longer, shorter, band) > max_edits:
        if band >= max_edits:
            return False
        band = min(4 * band, max_edits)
    return True


def _greedy_distance(a: Sequence[int], b: Sequence[int], max_edits: int) -> int:
    """Upper-bound the edit distance by greedy alignment with two-word lookahead, stopping once past ``max_edits``."""
    i = j = edits = 0
    len_a, len_b = len(a), len(b)
    while i < len_a and j < len_b and edits <= max_edits:
        if a[i] != b[j]:
            edits += 1
            if a[i + 1 : i + 3] == b[j : j + 2]:
                j -= 1
            elif a[i : i + 2] == b[j + 1 : j + 3]:
                i -= 1
        i, j = i + 1, j + 1
    return edits + len_a - i + len_b - j


def _banded_distance(longer: Sequence[int], shorter: Sequence[int], band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, and an upper bound otherwise.

    Each column of the distance matrix is stored as bit vectors ``vp`` and ``vn`` of positive and negative vertical
    deltas (Myers 1999). They cover rows ``top`` to ``bottom`` along the diagonal, and ``score`` is the value above them.
    """
    top = bottom = score = vp = vn = 0
    for start in range(0, len(shorter), band):
        columns = shorter[start : start + band]
        low = max(start - band, 0)
        high = min(start + 2 * band, len(longer))
        vp |= ((1 << (high - bottom)) - 1) << (bottom - top)
        dropped_mask = (1 << (low - top)) - 1
        score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(columns)
        )
        vp = vp >> (low - top)
        vn = vn >> (low - top)
        top = low
        bottom = high
        band_mask = (1 << (high - low)) - 1
        match_masks: dict[int, int] = {}
        for row, word in enumerate(longer[low:high]):
            match_masks[word] = match_masks.get(word, 0) | 1 << row
        for word in columns:
            eq = match_masks.get(word, 0)
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((d0 & vp) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return score + vp.bit_count() - vn.bit_count() + len(longer) - bottom
