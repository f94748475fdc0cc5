"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of each word's adjacent pairs.

Leaf ``i`` packs the rank of the pair starting at position ``i`` together with ``i`` itself, and each internal node
holds the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge
updates three leaves and their paths to the root, so a word of ``n`` bytes takes ``O(n log n)`` time.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from corater.llm.batches import lengths_to_offsets

# With at least this many words of similar length, vectorized merging is faster than looping over each word.
WORDS_IN_STEP = 32

_ID_BITS = 31
_TOMBSTONE_ID = 2**_ID_BITS - 1
_NO_MERGE = 2**62


class MergeRules:
    """BPE merge rules, built from ``left, right, merged`` rows of token ids in rank order."""

    def __init__(self, rules: np.ndarray):
        self.pairs = pd.Index(rules[:, 0].astype(np.int64) << _ID_BITS | rules[:, 1])
        self.merged = np.ascontiguousarray(rules[:, 2], np.int64)

    @cached_property
    def ranks(self) -> dict[int, int]:
        """Mapping from packed pair to rank, for scalar lookups."""
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word (a slice of ``symbols``) until no rule applies. Return the token ids and per-word offsets."""
        depths = np.frexp(np.maximum(lengths - 1, 0))[1]
        n_ids = np.zeros(len(lengths), np.int64)
        ids_by_depth = []
        for depth in np.unique(depths).tolist():
            word_indices = np.flatnonzero(depths == depth)
            positions = np.arange(2**depth + 1)
            padded = symbols.take(
                starts[word_indices, None] + positions, mode="clip"
            ).astype(np.int64)
            padded[positions >= lengths[word_indices, None]] = _TOMBSTONE_ID
            forest = MergeForest(padded, self)
            merged = (
                forest.merge_in_step()
                if len(word_indices) >= WORDS_IN_STEP
                else forest.merge_in_turn()
            )
            n_ids[word_indices] = (merged != _TOMBSTONE_ID).sum(axis=1)
            ids_by_depth.append((depth, merged[merged != _TOMBSTONE_ID]))
        ids = np.empty(n_ids.sum(), np.uint32)
        id_depths = np.repeat(depths, n_ids)
        for depth, merged_ids in ids_by_depth:
            ids[id_depths == depth] = merged_ids
        return ids, lengths_to_offsets(n_ids)


class MergeForest:
    """One segment tree per row of ``symbols``. Each row has a power-of-two number of positions plus an empty sentinel.

    Rows are stored in one flat array; ``before`` and ``after`` form a doubly linked list of the remaining symbols.
    """

    def __init__(self, symbols: np.ndarray, rules: MergeRules):
        self.rules = rules
        self.n_words = symbols.shape[0]
        self.width = symbols.shape[1] - 1
        self.depth = self.width.bit_length() - 1
        self.symbols = symbols.ravel()
        positions = np.arange(symbols.size)
        self.before = positions - (positions % (self.width + 1) > 0)
        self.after = positions + 1
        trees = np.full((self.n_words, 2 * self.width), _NO_MERGE)
        trees[:, self.width :] = self._leaves(
            symbols[:, :-1], symbols[:, 1:], np.arange(self.width)
        )
        for level in reversed(range(self.depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        self.nodes = trees.ravel()

    def merge_in_step(self) -> np.ndarray:
        """Apply one merge per unfinished tree in each vectorized step until all finish, and return the merged rows."""
        symbols = self.symbols
        before = self.before
        after = self.after
        nodes = self.nodes
        active_words = np.arange(self.n_words)
        while len(
            active_words := active_words[
                nodes[active_words * 2 * self.width + 1] != _NO_MERGE
            ]
        ):
            tree_start = active_words * 2 * self.width
            row_start = active_words * (self.width + 1)
            root = nodes[tree_start + 1]
            left = row_start + (root & self.width - 1)
            right = after[left]
            symbols[left], symbols[right] = (
                self.rules.merged[root >> self.depth],
                _TOMBSTONE_ID,
            )
            after[left] = after[right]
            before[after[left]] = left
            for pos in (before[left], left, right):
                node = self.width + pos - row_start
                nodes[tree_start + node] = min_key = self._leaves(
                    symbols[pos], symbols[after[pos]], pos - row_start
                )
                for _ in range(self.depth):
                    min_key = np.minimum(min_key, nodes[tree_start + (node ^ 1)])
                    node = node >> 1
                    nodes[tree_start + node] = min_key
        return symbols.reshape(self.n_words, -1)

    def merge_in_turn(self) -> np.ndarray:
        """Apply all merges sequentially, one tree at a time, and return the merged rows."""
        arrays = self.symbols, self.before, self.after, self.nodes, self.rules.merged
        symbols, before, after, nodes, merged = map(memoryview, arrays)
        ranks = self.rules.ranks
        width = self.width
        depth = self.depth
        for word_index in range(self.n_words):
            tree_start = word_index * 2 * width
            row_start = word_index * (width + 1)
            while (root := nodes[tree_start + 1]) != _NO_MERGE:
                left = row_start + (root & width - 1)
                right = after[left]
                symbols[left], symbols[right] = merged[root >> depth], _TOMBSTONE_ID
                after[left] = after[right]
                before[after[left]] = left
                for pos in (before[left], left, right):
                    rank = ranks.get(symbols[pos] << _ID_BITS | symbols[after[pos]])
                    min_key = (
                        _NO_MERGE if rank is None else rank << depth | pos - row_start
                    )
                    node = width + pos - row_start
                    while node and nodes[tree_start + node] != min_key:
                        nodes[tree_start + node] = min_key
                        min_key = min(min_key, nodes[tree_start + (node ^ 1)])
                        node = node >> 1
        return self.symbols.reshape(self.n_words, -1)

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self.rules.pairs.get_indexer(
            (left << _ID_BITS | right).ravel()
        ).reshape(left.shape)
        return np.where(ranks < 0, _NO_MERGE, ranks << self.depth | positions)
