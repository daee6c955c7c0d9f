"""Detect benchmark contamination in training documents.

A sliding window of the item's length moves over each document one word at a time. Its SimHash is
looked up in a multi-index of the items of that length, which returns all items within a Hamming
radius. Each candidate is then verified by exact weighted Jaccard similarity of the shingles.
Shingles shared by many items, such as a common prompt, are down-weighted.

Windows with too few benchmark shingles to reach the similarity threshold are pruned before
fingerprinting. Pruning is lossless and offsets the cost of the wide radius that edited items need.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from promolens.core.blocks import iter_bounded_blocks
from promolens.core.frames import (
    aggregate,
    create_literal_df,
    with_columns,
    union_by_name,
)
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join
from promolens.errors import InputError
from promolens.llm.rows import IDENTITY, TEXT, unnest_row, join_findings
from promolens.llm.simhash import HammingIndex, compute_fingerprints
from promolens.llm.tasks import Columns, map_slices
from promolens.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    build_list_array,
    concat_ranges,
    decode_strings,
)

BLOCK_SHINGLES = 1_000_000

_WEIGHT_SCALE = 16
_ITEM_OVERHEAD = 32
_EPSILON = 1e-9
_PAIRS_PER_SEARCH = 1 << 21
_WINDOWS_PER_SEARCH = 1 << 15
_MATCH_SCHEMA = """identity STRUCT<doc_id: BIGINT, text_hash: BIGINT>, item_id BIGINT,
    similarity DOUBLE, first_word BIGINT, n_words BIGINT"""

# Typographic spaces, dashes, quotes and the ellipsis separate words like their ASCII equivalents.
_UNICODE_SEPARATORS = (
    "\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}\N{THIN SPACE}\N{ZERO WIDTH SPACE}"
    "\N{IDEOGRAPHIC SPACE}–—‘’“”„«»…¿¡"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    Fingerprints at similarity 0.8 differ in about 10 of their 64 bits, and in more than 17 for
    under 1% of windows. An exact copy has Hamming distance 0 and is always found.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1 or self.radius < 0:
            raise InputError(f"{self} is out of range")


def normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into case-folded alphanumeric words."""
    normalized = [_normalize_text(text.casefold()) for text in decode_strings(texts)]
    return TokenizedTexts(pa.array(normalized, pa.large_string()), ALPHANUMERIC_TABLE)


def _normalize_text(text: str) -> str:
    if not text.isascii():
        for separator in _UNICODE_SEPARATORS:
            text = text.replace(separator, " ")
    return text


class _ItemLengthGroup:
    """Items with the same shingle count, stored as one matrix row each, with a Hamming index."""

    def __init__(self, items: list[Row], radius: int) -> None:
        self.ids = [item.item_id for item in items]
        self.shingles = np.array([item.shingles for item in items], np.int64).view(
            np.uint64
        )
        self.weights = np.array([item.weights for item in items], np.int8)
        self.length = self.shingles.shape[1]
        self.least_weight = int(self.weights.sum(axis=1).min())
        fingerprints = [
            compute_fingerprints(shingles, weights, np.zeros(1, int), self.length)
            for shingles, weights in zip(self.shingles, self.weights)
        ]
        self._index = HammingIndex(np.concatenate(fingerprints), radius)

    def candidates(
        self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, span: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, item_id, exact similarity)`` for each window-item pair within the radius."""
        chunk_size = max(
            min(_PAIRS_PER_SEARCH // len(self.ids), _WINDOWS_PER_SEARCH), 1
        )
        for chunk in (
            starts[i : i + chunk_size] for i in range(0, len(starts), chunk_size)
        ):
            windows, items = self._index.search(
                compute_fingerprints(hashes, weights, chunk, span)
            )
            for start, item in zip(chunk[windows].tolist(), items.tolist()):
                window = slice(start, start + span)
                similarity = weighted_jaccard(
                    hashes[window],
                    weights[window],
                    self.shingles[item],
                    self.weights[item],
                )
                yield start, self.ids[item], similarity


class ItemIndex:
    """Index of benchmark items with ``width``-word shingles, keyed by length and fingerprint."""

    def __init__(self, items: list[Row], width: int, matching: MatchConfig) -> None:
        self._width, self._matching = width, matching
        items_by_length: dict[int, list[Row]] = {}
        for item in items:
            items_by_length.setdefault(len(item.shingles), []).append(item)
        self._groups = [
            _ItemLengthGroup(group, matching.radius)
            for group in items_by_length.values()
        ]

        shingles = np.concatenate([group.shingles.ravel() for group in self._groups])
        weights = np.concatenate([group.weights.ravel() for group in self._groups])
        self._known, first_indices = np.unique(shingles, return_index=True)
        self._known_weights = weights[first_indices]
        self._spare_bits = np.uint64(64 - max(len(self._known).bit_length() + 4, 20))
        self._maybe_known = np.zeros(1 << (64 - int(self._spare_bits)), bool)
        self._maybe_known[self._known >> self._spare_bits] = True

    def matches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(start, n_words, item_id, similarity)`` for every matching window."""
        hashes = words.window_hashes(self._width)
        weights, shared = self._weigh(hashes, words.window_starts(self._width))
        spans = words.window_counts(self._width)
        shared_weight = np.bincount(words.text_of(shared), weights[shared], len(spans))
        for group in self._groups:
            starts_by_span = {
                group.length: self._possible_windows(words, shared, group.length)
            }
            # Treat a text shorter than the items as a single window if it shares enough weight.
            min_weight = self._matching.similarity * group.least_weight * (1 - _EPSILON)
            short_texts = np.flatnonzero(
                (spans < group.length) & (shared_weight >= min_weight)
            )
            for span in set(spans[short_texts].tolist()):
                starts_by_span[span] = words.bounds[
                    short_texts[spans[short_texts] == span]
                ]
            for span, starts in starts_by_span.items():
                for start, item_id, similarity in group.candidates(
                    hashes, weights, starts, span
                ):
                    if similarity >= self._matching.similarity:
                        yield start, span + self._width - 1, item_id, similarity

    def _weigh(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every shingle's weight and the positions of shingles that occur in any item."""
        candidates = starts[
            self._maybe_known[(hashes[starts] >> self._spare_bits).view(np.int64)]
        ]
        indices = np.searchsorted(self._known, hashes[candidates]) % len(self._known)
        is_known = self._known[indices] == hashes[candidates]
        weights = np.full(len(hashes), _WEIGHT_SCALE, np.int8)
        weights[candidates[is_known]] = self._known_weights[indices[is_known]]
        return weights, candidates[is_known]

    def _possible_windows(
        self, words: TokenizedTexts, shared: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the starts of windows that lie within one text and have enough ``shared`` positions.

        Unshared shingles have full weight, so the shared fraction is an upper bound on similarity.
        """
        min_shared = max(math.ceil(self._matching.similarity * length - _EPSILON), 1)
        run_ends = shared[min_shared - 1 :]
        dense_runs = np.flatnonzero(run_ends - shared[: len(run_ends)] < length)
        text_idx = words.text_of(shared[dense_runs])
        after_previous = np.append(0, shared + 1)[dense_runs]
        low = np.maximum.reduce(
            [run_ends[dense_runs] - length + 1, after_previous, words.bounds[text_idx]]
        )
        high = np.minimum(
            shared[dense_runs], words.bounds[text_idx + 1] - length - self._width + 1
        )
        return concat_ranges(low, np.maximum(high - low + 1, 0))


def weighted_jaccard(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Return the intersection weight of two shingle multisets divided by their union weight."""
    shared = Counter(zip(left.tolist(), left_weights.tolist()))
    shared &= Counter(zip(right.tolist(), right_weights.tolist()))
    shared_weight = sum(weight * count for (_, weight), count in shared.items())
    return shared_weight / (
        int(left_weights.sum()) + int(right_weights.sum()) - shared_weight
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document and ``(item_id, text)`` of ``benchmark`` that it contains.

    Each row has the ``similarity``, ``first_word`` and ``n_words`` of the best window, with ties
    going to the earliest. An item shorter than a shingle must match word for word, and an item
    without words never matches. A document shorter than an item is compared as a whole. Duplicate
    documents are each reported, duplicate items are deduplicated, and null ids are preserved.

    Documents are never shuffled. The items are broadcast in blocks of ``block_shingles``, with one
    scan of the documents per block.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr(f"{IDENTITY} AS identity", f"{TEXT} AS text")
    items = _build_weighted_shingles(benchmark, matching.shingle_words)
    match_dfs = [create_literal_df(spark, [], _MATCH_SCHEMA)]
    for block in iter_bounded_blocks(
        items, f"size(shingles) + {_ITEM_OVERHEAD}", block_shingles
    ):
        indexes = spark.sparkContext.broadcast(
            [
                ItemIndex(
                    [item for item in block if item.width == width], width, matching
                )
                for width in {item.width for item in block}
            ]
        )
        matches = map_slices(
            texts,
            lambda batch, bc=indexes: _search_batch(bc.value, batch),
            _MATCH_SCHEMA,
        )
        match_dfs.append(materialize(matches, "benchmark-matches"))
        indexes.unpersist()
    return union_by_name(match_dfs).select("identity.doc_id", "*")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``similarity`` and ``item_id`` of the best match.

    Ties go to the smallest item id. Clean rows, including those with null or empty text, have
    similarity 0 and a null ``item_id``. ``options`` are passed to :func:`find_benchmark_items`.
    """
    return unnest_row(
        _join_best_match(docs, benchmark, options),
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        similarity="coalesce(-best.rank, 0)",
        item_id="best.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark item, unchanged. Null and empty texts are kept."""
    return unnest_row(
        _join_best_match(docs, benchmark, options).where("n_items IS NULL")
    )


def _join_best_match(docs: DataFrame, benchmark: DataFrame, options: dict) -> DataFrame:
    best_matches = aggregate(
        find_benchmark_items(docs, benchmark, **options).distinct(),
        ["identity"],
        n_items="count(*)",
        best="min(struct(-similarity AS rank, item_id))",
    )
    return join_findings(docs, materialize(best_matches, "contaminated"))


def _search_batch(indexes: list[ItemIndex], batch: pa.RecordBatch) -> Columns:
    words = normalized_words(batch["text"])
    best_matches = {}
    for index in indexes:
        for start, n_words, item_id, similarity in index.matches(words):
            row = int(words.text_of(start))
            match = (similarity, int(words.bounds[row]) - start, n_words)
            best_matches[row, item_id] = max(
                match, best_matches.get((row, item_id), match)
            )
    return [
        batch["identity"].take(pa.array([row for row, _ in best_matches], pa.int64())),
        [item_id for _, item_id in best_matches],
        [similarity for similarity, _, _ in best_matches.values()],
        [-neg_offset for _, neg_offset, _ in best_matches.values()],
        [n_words for _, _, n_words in best_matches.values()],
    ]


def _build_weighted_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(item_id, width, shingles, weights)``, weighting a shingle in n items by 1 / (1 + ln n)."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = normalized_words(batch["text"])
        hashes, counts = words.shingles(shingle_words)
        widths = np.minimum(words.counts, shingle_words)
        return [batch["item"], widths, build_list_array(hashes.view(np.int64), counts)]

    item_expr = f"struct(CAST(item_id AS BIGINT) AS item_id, xxhash64({TEXT}) AS text_hash) AS item"
    shingled = map_slices(
        benchmark.selectExpr(item_expr, f"{TEXT} AS text").distinct(),
        shingle_batch,
        "item STRUCT<item_id: BIGINT, text_hash: BIGINT>, width INT, shingles ARRAY<BIGINT>",
    )
    occurrences = materialize(
        shingled.selectExpr(
            "item", "width", "posexplode(shingles) AS (place, shingle)"
        ),
        "shingles",
    )
    weight_expr = (
        f"greatest(int(round({_WEIGHT_SCALE} / (1 + ln(count(DISTINCT item))))), 1)"
    )
    weighted = lookup_join(
        occurrences, aggregate(occurrences, ["shingle"], weight=weight_expr), "shingle"
    )
    sorted_parts_expr = "sort_array(collect_list(struct(place, shingle, weight)))"
    items = aggregate(weighted, ["item", "width"], parts=sorted_parts_expr)
    flattened = with_columns(
        items, item_id="item.item_id", shingles="parts.shingle", weights="parts.weight"
    )
    return materialize(flattened.drop("item", "parts"), "items")
