"""Choose how many documents of each size fit a word budget: a bounded knapsack seeded by a proportional allocation.

A budget may be trillions of words, far too large for a DP table. However, from an allocation that is less than one
document short, the optimum is reached by adding and removing few documents (Pisinger, Journal of Algorithms, 1999).
The DP therefore runs over the net change in words. Its table is an integer bitset with one bit per reachable delta.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class _Bundle(NamedTuple):
    """``n`` documents of the size at ``index`` to add (remove if negative), and the resulting delta in ``words``."""

    index: int
    n: int
    words: int


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of size ``sizes[i]`` to select to get closest to ``budget``.

    The result is optimal, with ties going to the smaller sum. Each size is selected roughly in proportion to its
    count. The table starts at four bits per word of the longest document and grows only while no exact fit is
    found, up to about the square of that length.
    """
    size_gcd = int(np.gcd.reduce(sizes[counts > 0], initial=0))
    if not size_gcd:
        return np.zeros_like(counts)
    sizes = sizes * (counts > 0) // size_gcd
    target = min((budget + (size_gcd - 1) // 2) // size_gcd, int(sizes @ counts))
    selected = _allocate_proportionally(sizes, counts, target)
    allocated = int(sizes @ selected)
    max_size = int(sizes.max())
    totals = sizes * counts
    # The optimal delta removes about as many words as it adds, never both for one size, in at most 2 * max_size steps.
    max_radius = 2 * max_size + int(
        min(
            max_size**2,
            totals.sum() - totals.max(),
            allocated,
            totals.sum() - allocated,
        )
    )
    radius = 2 * max_size
    while True:
        table = _SubsetSumTable(radius, target - allocated)
        table.fill(_iter_bundles(sizes, counts - selected, selected, radius))
        if table.is_exact() or radius == max_radius:
            break
        radius = min(4 * radius, max_radius)
    best_delta = min(
        table.nearest(), key=lambda delta: abs(size_gcd * (allocated + delta) - budget)
    )
    for bundle in table.bundles_for(best_delta):
        selected[bundle.index] += bundle.n
    return selected


class _SubsetSumTable:
    """Bitset of the deltas reachable with partial sums within ``radius`` of zero, used to search for ``wanted``."""

    def __init__(self, radius: int, wanted: int):
        self.reach, self.wanted = radius, wanted
        self.reached = 1 << radius
        self.window = (1 << 2 * radius + 1) - 1
        self.useful: list[_Bundle] = []

    def fill(self, bundles: Iterator[_Bundle]) -> None:
        """Apply bundles one at a time, stopping once the target delta is reachable."""
        while not self.is_exact() and (bundle := next(bundles, None)):
            previous, self.reached = self.reached, self._after(self.reached, [bundle])
            if self.reached != previous:
                self.useful.append(bundle)

    def is_exact(self) -> bool:
        return self._holds(self.reached, self.wanted)

    def nearest(self) -> Iterator[int]:
        """Yield the largest reachable delta at or below the target, then the smallest above it, where they exist."""
        n_bits = self.reach + self.wanted + 1
        below = self.reached & (1 << n_bits) - 1
        above = self.reached >> n_bits
        if below:
            yield below.bit_length() - 1 - self.reach
        if above:
            yield self.wanted + (above & -above).bit_length()

    def bundles_for(self, delta: int) -> list[_Bundle]:
        """Return bundles that sum to ``delta``, which must be reachable."""
        return self._trace(1 << self.reach, self.useful, delta)

    def _trace(
        self, bitset: int, bundles: Sequence[_Bundle], delta: int
    ) -> list[_Bundle]:
        """Backtrack by divide and conquer, keeping O(log n) bitsets in memory instead of one per bundle."""
        if self._holds(bitset, delta):
            return []
        if len(bundles) == 1:
            return list(bundles)
        left = bundles[: len(bundles) // 2]
        right = bundles[len(bundles) // 2 :]
        from_right = self._trace(self._after(bitset, left), right, delta)
        return (
            self._trace(
                bitset, left, delta - sum(bundle.words for bundle in from_right)
            )
            + from_right
        )

    def _after(self, bitset: int, bundles: Sequence[_Bundle]) -> int:
        for *_, delta in bundles:
            bitset |= bitset << delta & self.window if delta > 0 else bitset >> -delta
        return bitset

    def _holds(self, bitset: int, delta: int) -> bool:
        return bool(bitset >> self.reach + delta & 1)


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, target: int
) -> np.ndarray:
    """Select the same fraction of every size, ending less than one document short of ``target`` overall."""
    selected = np.zeros_like(counts)
    total = int(sizes @ counts)
    cumulative = 0
    allocated = 0
    # Carry the rounding remainder over to the next smaller size, so long documents get their share too.
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        cumulative += int(sizes[index] * counts[index])
        selected[index] = min(
            counts[index], (cumulative * target // total - allocated) // sizes[index]
        )
        allocated += int(selected[index] * sizes[index])
    return selected


def _iter_bundles(
    sizes: np.ndarray, unselected: np.ndarray, selected: np.ndarray, radius: int
) -> Iterator[_Bundle]:
    """Yield bundles of 1, 2, 4, ... documents per size to add or remove, covering every count within ``radius``."""
    for index in np.flatnonzero(sizes).tolist():
        size = int(sizes[index])
        for sign, available in ((1, unselected), (-1, selected)):
            remaining = min(int(available[index]), radius // size)
            n = 1
            while remaining > 0:
                yield _Bundle(
                    index, sign * min(n, remaining), sign * min(n, remaining) * size
                )
                remaining, n = remaining - n, 2 * n
