"""Random projections of unit vectors: p-stable LSH tables and compact SimHash sketches."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import acos, ceil, comb, erf, exp, log, pi, sqrt
from typing import Self

import numpy as np

from storeloss.llm import arrays

SKETCH_BITS = 256

# This ratio of bucket width to search distance roughly minimizes the number of tables needed.
_RELATIVE_BUCKET_WIDTH = 4.0
_MIN_PROJECTIONS = 4


@dataclass(frozen=True)
class HashTables:
    """``count`` LSH tables, each keyed by several quantized ``projections`` (Datar et al. 2004).

    Each projection is Gaussian, randomly shifted, and quantized into bins of equal ``width``.
    """

    count: int
    projections: int
    width: float
    seed: int

    @classmethod
    def reaching(
        cls,
        cosine_threshold: float,
        false_negative_rate: float,
        false_positive_rate: float,
        seed: int,
    ) -> Self:
        """Create tables sized for a cosine similarity threshold and target error rates.

        A pair at the threshold is missed by all tables with probability at most
        ``false_negative_rate``. Orthogonal vectors collide in a given table with probability at
        most ``false_positive_rate``.
        """
        distance = sqrt(2 - 2 * cosine_threshold)
        width = _RELATIVE_BUCKET_WIDTH * distance
        p_near = _collision_probability(width / distance)
        p_orthogonal = _collision_probability(width / sqrt(2))
        num_projections = max(
            _MIN_PROJECTIONS, ceil(log(false_positive_rate, p_orthogonal))
        )
        return cls(
            ceil(log(false_negative_rate, 1 - p_near**num_projections)),
            num_projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in each table. Buckets are not shared across tables."""
        directions, shifts = _sample_projections(
            self.seed, self.count * self.projections, unit_vectors.shape[1]
        )
        bins = np.floor(unit_vectors @ directions / self.width + shifts).astype(
            np.int64
        )
        return arrays.hash_tuples(
            bins.reshape(len(unit_vectors), self.count, -1), seed=unit_vectors.shape[1]
        )


@dataclass(frozen=True)
class SignSketch:
    """A SimHash sketch that treats vectors as similar within a Hamming distance of ``limit``.

    Each sign bit differs with probability equal to the vectors' angle over pi (Charikar 2002).
    """

    limit: int
    seed: int

    @classmethod
    def reaching(
        cls, cosine_threshold: float, false_negative_rate: float, seed: int
    ) -> Self:
        """Create a sketch with a Hamming distance limit for a cosine similarity threshold.

        A pair at the threshold exceeds the limit with probability at most ``false_negative_rate``.
        """
        p_flip = acos(cosine_threshold) / pi
        distances = range(SKETCH_BITS, 0, -1)
        probabilities = (
            comb(SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (SKETCH_BITS - n)
            for n in distances
        )
        return cls(
            sum(p_tail > false_negative_rate for p_tail in accumulate(probabilities)),
            seed,
        )

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of each vector's projections, packed into 64-bit words."""
        directions, _ = _sample_projections(
            self.seed, SKETCH_BITS, unit_vectors.shape[1]
        )
        return np.packbits(unit_vectors @ directions > 0, axis=1).view(np.int64)

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the (left, right) sketch pairs within the Hamming distance limit."""
        hamming_distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            left.T.view(np.uint64), right.T.view(np.uint64)
        ):
            hamming_distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return hamming_distances <= self.limit


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin ``ratio`` times their distance wide."""
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


@lru_cache(maxsize=8)
def _sample_projections(
    seed: int, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((dimensions, count)), rng.random(count)
