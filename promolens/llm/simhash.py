"""SimHash fingerprints of sliding windows, and multi-index search by Hamming distance."""

from functools import cache
from itertools import pairwise

import numpy as np

from promolens.llm.words import build_coverage_mask, concat_ranges, prefix_sums

FINGERPRINT_BITS = 64
NUM_BLOCKS = 6

_BLOCK_EDGES = [
    FINGERPRINT_BITS * block // NUM_BLOCKS for block in range(NUM_BLOCKS + 1)
]


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the SimHash (Charikar, 2002) of the ``length`` features at each of ``starts``.

    Each feature adds or subtracts its integer weight at every bit. Prefix sums are computed once
    over the features covered by any window, so a window costs one subtraction at any length.
    """
    offset = starts.min()
    starts = starts - offset
    covered = np.flatnonzero(
        build_coverage_mask(starts, starts + length, starts.max() + length)
    )
    bits = np.unpackbits(hashes[offset + covered].view(np.uint8)).reshape(
        -1, FINGERPRINT_BITS
    )
    bit_sums = np.zeros((len(covered) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[offset + covered, None],
        axis=0,
        out=bit_sums[1:],
    )
    positions = np.searchsorted(covered, starts)
    return np.packbits(bit_sums[positions + length] > bit_sums[positions]).view(
        np.uint64
    )


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit values with at most ``most`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= most)


def _extract_block(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> np.uint64(low)).astype(np.int64) & ((1 << (high - low)) - 1)


class HammingIndex:
    """Finds every indexed fingerprint within ``radius`` bits of a query (Norouzi et al., 2012).

    Fingerprints that differ in at most ``radius`` bits must have a block that differs in at most
    ``radius // NUM_BLOCKS`` bits. Each fingerprint is therefore indexed under all block values
    within that Hamming distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._stored, self._radius = fingerprints, radius
        self._tables = []
        for low, high in pairwise(_BLOCK_EDGES):
            masks = _bit_flip_masks(high - low, radius // NUM_BLOCKS)
            keys = (
                (_extract_block(fingerprints, low, high)[:, None] ^ masks)
                .ravel()
                .astype(np.uint16)
            )
            entries = (np.argsort(keys, kind="stable") // len(masks)).astype(np.int32)
            offsets = prefix_sums(np.bincount(keys, minlength=1 << (high - low)))
            self._tables.append((offsets.astype(np.int32), entries))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and stored fingerprint index of each pair within the radius."""
        pairs = []
        for (low, high), (offsets, entries) in zip(
            pairwise(_BLOCK_EDGES), self._tables
        ):
            keys = _extract_block(queries, low, high)
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            query_ids = np.repeat(np.arange(len(queries)), bucket_sizes)
            stored_ids = entries[concat_ranges(offsets[keys], bucket_sizes)]
            is_match = (
                np.bitwise_count(queries[query_ids] ^ self._stored[stored_ids])
                <= self._radius
            )
            pairs.append(query_ids[is_match] * len(self._stored) + stored_ids[is_match])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._stored))
