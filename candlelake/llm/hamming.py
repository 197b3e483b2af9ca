"""Learned binary codes (Gong and Lazebnik, 2011) and multi-index hashing search (Norouzi et al., 2012)."""

import math
from dataclasses import dataclass

import numpy as np

from candlelake.llm.arrays import sizes_to_offsets, concatenate_ranges

# Roughly log2 of the rows per shard, so that each bucket holds one or two rows.
SUBSTRING_BITS = 12

_VALUES = np.arange(1 << SUBSTRING_BITS)
_MASKS = [
    _VALUES[np.bitwise_count(_VALUES) == distance]
    for distance in range(SUBSTRING_BITS + 1)
]


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as binary codes by centring, rotating and taking the sign of each component."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_substrings: int, num_iterations: int = 30
    ) -> "Quantizer":
        """Fit by iterative quantization (ITQ), alternately updating the sample's codes and the rotation."""
        centre = sample.mean(axis=0)
        target = np.random.default_rng(0).standard_normal(
            (len(centre), num_substrings * SUBSTRING_BITS)
        )
        for _ in range(num_iterations):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = (sample - centre).T @ np.where(
                (sample - centre) @ rotation > 0, 1.0, -1.0
            ) + rotation
        return cls(centre, rotation)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of integer substrings."""
        signs = ((unit_vectors - self.centre) @ self.rotation > 0).reshape(
            len(unit_vectors), -1, SUBSTRING_BITS
        )
        return (signs @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)

    def radius(self, unit_vector: np.ndarray, min_cosine: float, z_score: float) -> int:
        """Estimate the Hamming radius covering vectors with at least ``min_cosine`` similarity to ``unit_vector``.

        Each bit differs with probability angle / pi, where the angle is measured from the centre. The radius is the
        expected number of differing bits plus ``z_score`` standard deviations.
        """
        chord = math.sqrt(max(2 - 2 * min_cosine, 0))
        centred_norm = max(float(np.linalg.norm(unit_vector - self.centre)), 1e-12)
        p_flip = 2 * math.asin(min(chord / (2 * centred_norm), 1)) / math.pi
        return min(
            math.ceil(
                self.bits * p_flip
                + z_score * math.sqrt(self.bits * p_flip * (1 - p_flip))
            ),
            self.bits,
        )


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, codes.shape[1]
        self._bases = np.arange(self.tables) << SUBSTRING_BITS
        buckets = (codes + self._bases).ravel()
        self._members = np.argsort(buckets, kind="stable") // self.tables
        self._sizes = np.bincount(buckets, minlength=self.tables << SUBSTRING_BITS)
        self._starts = sizes_to_offsets(self._sizes)

    def probe(self, code: np.ndarray, distance: int, tables: slice) -> np.ndarray:
        """Return rows whose substring in any of ``tables`` differs from the code's by exactly ``distance`` bits."""
        buckets = ((code + self._bases)[tables, None] ^ _MASKS[distance]).ravel()
        return self._members[
            concatenate_ranges(self._starts[buckets], self._sizes[buckets])
        ]


class HammingBall:
    """An incremental search for indexed codes within an expanding Hamming radius of a query code."""

    def __init__(self, index: MultiIndex, code: np.ndarray):
        self.radius = -1
        self._index, self._code = index, code
        self._distances = np.full(len(index.codes), -1, np.int16)

    def grow(self, radius: int) -> np.ndarray:
        """Expand to ``radius`` and return the rows within it that were outside the previous radius.

        By the pigeonhole principle, a code at distance ``flips * num_tables + extra`` differs by at most ``flips`` bits
        in one of the first ``extra + 1`` substrings, or by fewer bits in one of the others. Each radius increment
        therefore only needs to probe one more substring distance in one table.
        """
        num_tables = self._index.tables
        is_candidate = np.zeros(len(self._distances), bool)
        for flips in range((self.radius + 1) // num_tables, radius // num_tables + 1):
            unprobed = slice(
                max(self.radius + 1 - flips * num_tables, 0),
                radius + 1 - flips * num_tables,
            )
            is_candidate[self._index.probe(self._code, flips, unprobed)] = True
        new_rows = np.flatnonzero(is_candidate & (self._distances < 0))
        self._distances[new_rows] = np.bitwise_count(
            self._index.codes[new_rows] ^ self._code
        ).sum(axis=1)
        previous_radius, self.radius = self.radius, radius
        return np.flatnonzero(
            (self._distances > previous_radius) & (self._distances <= radius)
        )
