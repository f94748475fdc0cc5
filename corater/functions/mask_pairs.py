"""Divide-and-conquer counting of overlapping bitmask pairs.

All masks with a given bit set overlap, so their pair count is the product of two weight sums. The remaining pairs split
into smaller subproblems of the same form, which together never have more pairs than the original problem.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many masks on the smaller side, brute force is cheaper than recursing. The limit never affects the result.
BRUTE_FORCE_MAX_MASKS = 128
_MASKS_PER_BATCH = 1024


class WeighedMasks(NamedTuple):
    """Bitmasks of up to 63 bits, each weighted by the number of owners it represents."""

    masks: np.ndarray
    weights: np.ndarray

    def total(self) -> int:
        """Return the total weight, i.e. the number of owners."""
        return int(self.weights.sum())

    def n_holders(self) -> np.ndarray:
        """Count the masks that have each bit set."""
        bits = np.unpackbits(self.masks.astype("<i8").view(np.uint8), bitorder="little")
        return bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)

    def where(self, bit: int, value: int) -> "WeighedMasks":
        """Filter to the masks in which ``bit`` equals ``value``."""
        matches = self.masks >> bit & 1 == value
        return WeighedMasks(self.masks[matches], self.weights[matches])

    def below(self, bit: int) -> "WeighedMasks":
        """Return the masks with ``bit`` and all higher bits cleared."""
        return WeighedMasks(self.masks & (1 << bit) - 1, self.weights)


def count_overlapping_pairs(left: WeighedMasks, right: WeighedMasks) -> int:
    """Count the pairs of a left and a right owner whose masks share at least one set bit."""
    small, large = sorted((left, right), key=lambda side: len(side.masks))
    if len(small.masks) <= BRUTE_FORCE_MAX_MASKS:
        return count_overlaps_brute_force(small, large)
    pairs_per_bit = small.n_holders() * large.n_holders()
    if pairs_per_bit.sum() < len(small.masks) * len(large.masks):
        return sum(
            _count_first_overlaps_at_bit(bit, small, large)
            for bit in np.flatnonzero(pairs_per_bit).tolist()
        )
    pivot = int(pairs_per_bit.argmax())
    with_pivot = large.where(pivot, 1)
    n_remaining = count_overlapping_pairs(
        large.where(pivot, 0), small
    ) + count_overlapping_pairs(with_pivot, small.where(pivot, 0))
    return with_pivot.total() * small.where(pivot, 1).total() + n_remaining


def count_overlaps_brute_force(small: WeighedMasks, large: WeighedMasks) -> int:
    """Compute :func:`count_overlapping_pairs` by comparing every pair of masks."""
    total = 0
    for start in range(0, len(large.masks), _MASKS_PER_BATCH):
        batch = slice(start, start + _MASKS_PER_BATCH)
        overlaps = small.masks[:, None] & large.masks[batch] != 0
        total += int(small.weights @ (overlaps @ large.weights[batch]))
    return total


def _count_first_overlaps_at_bit(bit: int, *sides: WeighedMasks) -> int:
    left, right = (side.where(bit, 1).below(bit) for side in sides)
    return left.total() * right.total() - count_overlapping_pairs(left, right)
