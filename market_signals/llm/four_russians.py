"""Exact inner products of integer vectors using lookup tables (the Method of Four Russians).

Candidates are stored as bit planes, with one byte per eight dimensions of a plane. Each byte
encodes a subset of those dimensions, so indexing an anchor's table of all 256 subset sums gives the
anchor's inner product with those bits. The per-plane sums are then shifted and added.
"""

import math
from dataclasses import dataclass

import numpy as np

GROUP_SIZE = 8


@dataclass(frozen=True)
class BitPlanes:
    """Bit-plane encoding of vectors with values from ``low`` to ``high``, offset by ``low``."""

    dimensions: int
    low: int
    high: int

    @property
    def shape(self) -> tuple[int, int]:
        """The number of planes per vector (least significant first) and of bytes per plane."""
        return max(1, (self.high - self.low).bit_length()), math.ceil(
            self.dimensions / GROUP_SIZE
        )

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        offsets = vectors - self.low
        planes = (offsets >> plane & 1 for plane in range(self.shape[0]))
        return np.stack(
            [np.packbits(bits, axis=1, bitorder="little") for bits in planes], axis=1
        )

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed, axis=2, count=self.dimensions, bitorder="little")
        return (bits << np.arange(self.shape[0])[:, None]).sum(axis=1) + self.low


class SubsetSumTables:
    """Subset-sum tables for a batch of anchors, stacked so that one lookup serves all anchors."""

    def __init__(self, anchors: np.ndarray, encoding: BitPlanes):
        n_planes, n_groups = encoding.shape
        max_l1_norm = int(np.abs(anchors).sum(axis=1).max())
        padded = np.pad(
            anchors, [(0, 0), (0, n_groups * GROUP_SIZE - encoding.dimensions)]
        )
        groups = padded.T.reshape(n_groups, GROUP_SIZE, len(anchors)).astype(
            _smallest_int_dtype(max_l1_norm)
        )
        self._tables = np.zeros((n_groups, 1 << GROUP_SIZE, len(anchors)), groups.dtype)
        for bit in range(GROUP_SIZE):
            n_filled = 1 << bit
            self._tables[:, n_filled : 2 * n_filled] = (
                self._tables[:, :n_filled] + groups[:, bit, None]
            )
        score_dtype = _smallest_int_dtype(
            max_l1_norm * ((1 << n_planes) + abs(encoding.low))
        )
        self._floor_products = (encoding.low * anchors.sum(axis=1)).astype(score_dtype)

    def scores(self, packed: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per candidate and one column per anchor."""
        shape = len(packed), len(self._floor_products)
        scores = np.zeros(shape, self._floor_products.dtype)
        for plane in packed.transpose(1, 2, 0)[::-1]:
            plane_sums = np.zeros(shape, self._tables.dtype)
            for table, subsets in zip(self._tables, plane):
                plane_sums += table.take(subsets, axis=0)
            scores <<= 1
            scores += plane_sums
        return scores + self._floor_products


def _smallest_int_dtype(bound: int) -> np.dtype:
    """Return the narrowest signed integer dtype that holds ``bound``, as it is fastest to add."""
    return np.min_scalar_type(-bound - 1)
