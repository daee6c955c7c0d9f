"""b-bit MinHash (Li and König, 2010): LSH band keys, packed signatures and similarity estimates."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promolens.errors import InputError
from promolens.llm.words import (
    TokenizedTexts,
    distinct_per_text,
    mix64,
    find_run_starts,
    prefix_sums,
)

_CACHE_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash sketches for finding shingle sets with at least ``percent`` Jaccard similarity.

    The band size and the estimate cutoff are derived from ``miss_rate``. Each has at most that
    false negative rate for a pair exactly at the threshold, and far less for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or not 1 <= self.bits <= 32
        ):
            raise InputError(f"{self} is out of range")
        if self.permutations < 64 or self.permutations % 64:
            raise InputError("permutations must be a multiple of 64")

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_rate``, which minimises false positives."""
        valid_sizes = (
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)
            <= self.miss_rate
        )
        return max(valid_sizes, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for verifying a pair, derived from the binomial tail."""
        trials = self.permutations
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        cdf = accumulate(
            math.comb(trials, k) * match_prob**k * (1 - match_prob) ** (trials - k)
            for k in range(trials + 1)
        )
        return self._corrected(sum(prob <= self.miss_rate for prob in cdf))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text."""
        return distinct_per_text(
            *TokenizedTexts(pc.ascii_lower(texts)).shingles(self.shingle_words)
        )

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's rehashed minimum under each permutation, or zeros for an empty set."""
        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        non_empty = np.flatnonzero(sizes)
        bounds = prefix_sums(sizes[non_empty])
        raw_minima = np.empty((self.permutations, len(non_empty)), np.uint32)
        # Process the sets in small chunks so they stay in the CPU cache across all permutations.
        for first, stop in pairwise(
            [*find_run_starts(bounds[:-1] // _CACHE_SHINGLES), len(non_empty)]
        ):
            values = shingles[bounds[first] : bounds[stop]].astype(np.uint32)
            starts = bounds[first:stop] - bounds[first]
            permuted = np.empty_like(values)
            for row, multiplier in zip(raw_minima, multipliers):
                np.multiply(values, multiplier, out=permuted)
                np.minimum.reduceat(permuted, starts, out=row[first:stop])
        minima = np.zeros((len(sizes), self.permutations), np.uint64)
        minima[non_empty] = mix64(raw_minima.T + seeds)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH key per band of full-width minima. Sets that share a key are candidates."""
        n_bands = self.permutations // self.band_rows
        banded = minima[:, : n_bands * self.band_rows].reshape(
            len(minima), n_bands, self.band_rows
        )
        return np.bitwise_xor.reduce(banded, axis=2).view(np.int64)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` bits of the minima into 64-bit words, one bit plane at a time."""
        planes = [
            (minima >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(self.bits)
        ]
        return np.packbits(np.hstack(planes), axis=1).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of a packed signature to each of ``others`` by popcount."""
        diff_bits = (others ^ signature).view(np.uint64)
        planes = diff_bits.reshape(-1, self.bits, self.permutations // 64)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - n_mismatches)

    def _corrected(self, n_matches):
        """Correct the match rate for unequal minima colliding with probability ``2 ** -bits``."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)
