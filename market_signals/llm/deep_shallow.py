"""Deep-shallow suffix sorting of the buckets within a single task.

Multikey quicksort orders suffixes by their first few bytes, and blind tries resolve the groups that
are still tied (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004). Both are vectorized over all unresolved groups, one recursion level per step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
SHALLOW_DEPTH = 16


def as_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte window as a big-endian uint64, which preserves sort order."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), ">u8", data, strides=(1,))


def group_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    is_group_start = np.ones(len(values), bool)
    is_group_start[1:] = values[1:] != values[:-1]
    return is_group_start


def non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in groups of two or more, given a mask of group starts."""
    return ~(is_group_start & np.roll(is_group_start, -1))


class SuffixArray:
    """The suffixes of ``data`` at ``starts``, sorted by bucket and then by ``depth`` leading bytes.

    ``order`` holds the sorted indices into ``starts``. ``differs`` marks the positions in that
    order where the bucket or the leading bytes differ from those of the previous suffix.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
    ):
        self._starts = starts
        self.order = np.argsort(buckets, kind="stable")
        self.differs = group_start_mask(buckets[self.order])
        shallow_depth = min(SHALLOW_DEPTH, depth // WORD_BYTES * WORD_BYTES)
        if len(starts) and shallow_depth:
            self._multikey_quicksort(as_uint64_windows(data), shallow_depth)
        if len(starts) and depth > shallow_depth:
            self._blind_tries(
                sliding_window_view(data[shallow_depth:], depth - shallow_depth)
            )

    def ranks(self) -> np.ndarray:
        """Return each suffix's dense rank: the number of distinct suffixes that sort before it."""
        ranks = np.empty(len(self.order), np.int64)
        ranks[self.order] = np.cumsum(self.differs) - 1
        return ranks

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of ``values`` over the suffixes of each rank."""
        return np.minimum.reduceat(values[self.order], np.flatnonzero(self.differs))

    def _multikey_quicksort(self, words: np.ndarray, shallow_depth: int) -> None:
        """Partition each group three ways around a pivot word; ties advance to the next word."""
        rng = np.random.default_rng(0)
        positions = np.flatnonzero(non_singleton_mask(self.differs))
        depths = np.zeros(len(positions), np.int8)
        while len(positions):
            group_starts, sizes = self._groups(positions)
            keys = words[self._starts[self.order[positions]] + depths].astype(np.uint64)
            pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
            branches = self._split(
                positions, sizes, (keys >= pivots).astype(np.int8) + (keys > pivots)
            )
            depths[branches == 1] += WORD_BYTES
            is_unresolved = non_singleton_mask(self.differs[positions]) & (
                depths < shallow_depth
            )
            positions = positions[is_unresolved]
            depths = depths[is_unresolved]

    def _blind_tries(self, tails: np.ndarray) -> None:
        """Sort each tied group by building its blind trie top-down.

        Each node skips the longest common prefix (LCP) of its leaves and branches on the next byte
        only. Leaves that share every byte are equal.
        """
        width = tails.shape[1]
        positions = np.flatnonzero(non_singleton_mask(self.differs))
        while len(positions):
            group_starts, sizes = self._groups(positions)
            leaves = tails[self._starts[self.order[positions]]]
            mismatches = leaves != np.repeat(leaves[group_starts], sizes, axis=0)
            leaf_lcps = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), width
            )
            group_lcps = np.repeat(np.minimum.reduceat(leaf_lcps, group_starts), sizes)
            self._split(
                positions,
                sizes,
                leaves[np.arange(len(positions)), np.minimum(group_lcps, width - 1)],
            )
            positions = positions[
                non_singleton_mask(self.differs[positions]) & (group_lcps < width)
            ]

    def _groups(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_starts = np.flatnonzero(self.differs[positions])
        return group_starts, np.diff(group_starts, append=len(positions))

    def _split(
        self, positions: np.ndarray, sizes: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Partition each group by a one-byte branch key and return the keys in the new order."""
        sort_keys = np.repeat(np.arange(len(sizes)) << 8, sizes) + branches
        permutation = np.argsort(sort_keys, kind="stable")
        self.order[positions] = self.order[positions[permutation]]
        self.differs[positions] = group_start_mask(sort_keys[permutation])
        return branches[permutation]
