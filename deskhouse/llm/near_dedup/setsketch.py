"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates points with exponential inter-arrival times and assigns them to random
registers. A register stores its earliest arrival time, quantized on a log scale. Arrival times only
increase, so an element can stop once its time exceeds that of every register in its set, usually
after the first point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import substring, xxhash64

from deskhouse.llm.words import GOLDEN_GAMMA, mix64

REGISTER_TYPE = np.dtype("<u2")

# The rate is in points per register per unit time. With this base, two-byte registers support sets
# of up to 10^18 elements.
_RATE, _BASE = 20.0, 1.001
_SEARCH_STEPS = 25


@dataclass(frozen=True)
class SetSketch:
    """A SetSketch whose registers are split into LSH bands.

    Two sets with similarity s match in no band with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults, this is 5e-7 at s = 0.8 and 2e-16 at s = 0.9.
    """

    bands: int = 48
    band_rows: int = 6

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.band_rows) ** self.bands

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
        min_times = np.full((len(sets), self.size), np.inf)
        seeds = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        last_times, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            # Small sets need many points per element, so grow the batch size with each pass.
            point_ids = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
            draws = mix64(seeds + ((point_ids + np.uint64(1)) * GOLDEN_GAMMA)[:, None])
            times = -np.log(((draws >> np.uint64(24)) + 0.5) / 2**40)
            times[0] += last_times
            np.cumsum(times, axis=0, out=times)
            register_ids = (draws & np.uint64(2**24 - 1)).view(
                np.int64
            ) * self.size >> 24
            np.minimum.at(
                min_times.ravel(),
                (set_ids * self.size + register_ids).ravel(),
                times.ravel(),
            )

            is_active = times[-1] < min_times.max(axis=1)[set_ids]
            seeds = seeds[is_active]
            set_ids = set_ids[is_active]
            last_times = times[-1][is_active]
            n_drawn += len(point_ids)
        levels = np.floor(1 - np.log(min_times / (_RATE * self.size)) / np.log(_BASE))
        return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)

    def bucket(self, registers: Column, band: Column) -> Column:
        """Hash one band of the binary ``registers`` column into an LSH bucket key."""
        band_bytes = self.band_rows * REGISTER_TYPE.itemsize
        return xxhash64(band, substring(registers, band * band_bytes + 1, band_bytes))


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers for the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Likelihood model for the Jaccard similarity of set pairs, given their registers and sizes.

    Uses the number of registers in which each side is greater, as well as the number that are equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        self._tallies = np.sum([left > right, left < right, left == right], axis=2)
        self._shares = left_size / (left_size + right_size), right_size / (
            left_size + right_size
        )
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self._shares
        p_greater = _greater_register_probability(u - v * similarity)
        p_less = _greater_register_probability(v - u * similarity)
        probabilities = np.maximum(
            [p_greater, p_less, 1 - p_greater - p_less], np.finfo(float).tiny
        )
        return (self._tallies * np.log(probabilities)).sum(axis=0)

    def most_likely(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search on the concave log-likelihood."""
        low = np.zeros(len(self._ceiling))
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(mid_low) < self.log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, threshold: float, min_ratio: float = 1e-8) -> np.ndarray:
        """Return a mask of the pairs whose similarity could reach ``threshold``.

        A pair is rejected if its set sizes rule this out, or if its estimate is below the threshold
        and the likelihood ratio of threshold to estimate is at most ``min_ratio``.
        """
        mle = self.most_likely()
        log_ratio = self.log_likelihood(
            np.maximum(mle, threshold)
        ) - self.log_likelihood(mle)
        return (self._ceiling >= threshold - 1e-9) & (log_ratio > np.log(min_ratio))


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)
