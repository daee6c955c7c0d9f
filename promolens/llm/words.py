"""Vectorized tokenization and n-gram hashing over flat arrays. Runs inside executor tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"

# Lookup tables of word bytes: any non-whitespace byte, or only letters, digits and non-ASCII bytes.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``target_bytes`` of text each, to bound task memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from data and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists, where list ``i`` has length ``counts[i]``."""
    return pa.LargeListArray.from_arrays(prefix_sums(counts), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` per text, where text ``t`` has ``counts[t]`` consecutive values."""
    return np.diff(prefix_sums(values)[prefix_sums(counts)])


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, returning them with the new per-text counts."""
    bounds = prefix_sums(counts)
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    run_starts = find_run_starts(values, np.repeat(np.arange(len(counts)), counts))
    return values[run_starts], np.diff(np.searchsorted(run_starts, bounds))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def build_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one order-sensitive hash per row."""
    hashes = columns[0].copy()
    for column in columns[1:]:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return mix64(hashes)


class TokenizedTexts:
    """A batch of texts split into words, with word indices running across the whole batch.

    ``data`` holds text ``t`` at ``offsets[t]``, padded with a space on each side. Word ``w`` is
    ``data[starts[w]:stops[w]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> None:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        padded = pc.binary_join_element_wise(empty, texts, empty, space)
        self.data, self.offsets = flatten_bytes(padded)
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, vectorized across words in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.stops - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending_words = np.arange(len(self))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending_words] - offset
            chunk = (
                uint64_view[self.starts[pending_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_words] = mix64(hashes[pending_words] ^ chunk)
            pending_words = pending_words[remaining > 8]
        for word in pending_words:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.stops[word]]
            )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every window that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each word. Valid only at :meth:`window_starts`."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        return _combine_hashes(
            [padded[offset : offset + len(self)] for offset in range(width)]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text counts. A shorter, non-empty text is one shingle."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = self.window_hashes(width)
        for n_words in np.unique(
            self.counts[(self.counts > 0) & (self.counts < width)]
        ):
            first_words = self.bounds[:-1][self.counts == n_words]
            hashes[first_words] = _combine_hashes(
                [self.hashes[first_words + offset] for offset in range(n_words)]
            )
        return hashes[concat_ranges(self.bounds[:-1], counts)], counts

    def values(self, word_indices: np.ndarray) -> pa.Array:
        """Return the given words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return build_binary_array(self.data, boundaries).take(2 * word_indices)

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the given words into space-separated strings of ``counts[i]`` words each."""
        word_lists = build_list_array(self.values(word_indices), counts)
        joined = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
        return joined.cast(pa.binary()).view(pa.string())
