"""Anchor selection, repeated passage detection and Aho-Corasick matching. Runs on executors."""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from promolens.llm.words import (
    TokenizedTexts,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
    iter_row_slices,
)

AUTOMATON_BYTES = 1 << 20


def find_anchor_runs(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and window count of each run of windows that share an anchor.

    A window's anchor is the minimum hash of its half-length n-grams (winnowing; Schleimer,
    Wilkerson and Aiken, 2003). Identical windows share an anchor, and adjacent ones usually do.
    """
    ngram_size = max(width // 2, 1)
    ngram_hashes = words.window_hashes(ngram_size).view(np.int64)
    min_hashes = ngram_hashes.copy()
    for step in range(1, width - ngram_size + 1):
        np.minimum(min_hashes[:-step], ngram_hashes[step:], out=min_hashes[:-step])
    starts = words.window_starts(width)
    anchors = min_hashes[starts]
    text_indices = np.repeat(np.arange(len(words.counts)), words.window_counts(width))
    run_starts = find_run_starts(anchors, text_indices)
    return (
        anchors[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class WindowIndex:
    """Index of the sliding windows in text regions, grouped into classes by exact word match.

    Window ``w`` starts at word ``starts[w]`` and belongs to class ``classes[w]``. For each class,
    ``example`` is its first window, and ``first_doc`` and ``last_doc`` are the minimum and maximum
    ids of the documents that contain it.
    """

    def __init__(self, words: TokenizedTexts, doc_ids: np.ndarray, width: int) -> None:
        self._words, self._width = words, width
        self.starts = words.window_starts(width)
        # Prefix doubling: encode words, then pairs of codes, so hash collisions cannot occur.
        codes = _dictionary_encode(words.values(np.arange(len(words))))
        span = 1
        while span < width:
            step = min(span, width - span)
            codes = _dictionary_encode(pa.array(codes[:-step] << 32 | codes[step:]))
            span += step
        self.classes = _dictionary_encode(pa.array(codes[self.starts]))
        self.example = np.zeros(self.classes.max() + 1, np.int64)
        self.example[self.classes[::-1]] = np.arange(len(self.classes))[::-1]
        window_doc_ids = np.repeat(doc_ids, words.window_counts(width))
        self.first_doc, self.last_doc = (
            window_doc_ids[self.example],
            window_doc_ids[self.example],
        )
        np.minimum.at(self.first_doc, self.classes, window_doc_ids)
        np.maximum.at(self.last_doc, self.classes, window_doc_ids)

    def texts(self, windows: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the text of ``counts[i]`` consecutive windows starting at each ``windows[i]``."""
        lengths = counts + self._width - 1
        return self._words.joined(concat_ranges(self.starts[windows], lengths), lengths)

    def recurring_passages(self) -> tuple[pa.Array, np.ndarray]:
        """Return the passages shared by multiple documents, and the lowest document id of each.

        A passage is a maximal chain of windows that always occur together. Each repeated window
        therefore belongs to one passage, and the whole passage occurs wherever the window does.
        """
        adjacent = np.flatnonzero(np.diff(self._words.text_of(self.starts)) == 0)
        left = self.classes[adjacent]
        right = self.classes[adjacent + 1]
        pair_codes = _dictionary_encode(pa.array(left << 32 | right))
        pair_freq = np.bincount(pair_codes)[pair_codes]
        class_freq = np.bincount(self.classes)
        is_head = np.ones(len(self.starts), bool)
        is_head[
            adjacent[(pair_freq == class_freq[left]) & (pair_freq == class_freq[right])]
            + 1
        ] = False
        heads = np.flatnonzero(is_head)
        counts = np.diff(heads, append=len(is_head))
        head_classes = self.classes[heads]
        mask = (self.example[head_classes] == heads) & (
            self.first_doc[head_classes] < self.last_doc[head_classes]
        )
        return self.texts(heads[mask], counts[mask]), self.first_doc[head_classes[mask]]


def locate(
    passages: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all passage matches as arrays of passage index, start word and end word (exclusive).

    Both inputs must have single spaces between words. Passages are compiled into Aho-Corasick
    automata in batches of ``AUTOMATON_BYTES``, and each automaton scans all texts.
    """
    # Latin-1 maps each byte to one character, so match positions equal the words' byte offsets.
    haystack = words.data.decode("latin-1")
    for batch in iter_row_slices(passages, AUTOMATON_BYTES) if len(passages) else ():
        data, offsets = flatten_bytes(passages[batch])
        text = data.decode("latin-1")
        bounds = offsets.tolist()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(len(bounds) - 1):
            automaton.add_word(f" {text[bounds[i] : bounds[i + 1]]} ", i)
        automaton.make_automaton()
        ends, passage_indices = np.fromiter(automaton.iter(haystack), (np.int64, 2)).T
        start_words = np.searchsorted(
            words.starts, ends - np.diff(offsets)[passage_indices]
        )
        yield batch.start + passage_indices, start_words, np.searchsorted(
            words.stops, ends
        ) + 1
