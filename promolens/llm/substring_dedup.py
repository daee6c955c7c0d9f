"""Cross-document substring deduplication using sharded Aho-Corasick automata.

1. Compute an *anchor* for each word window; identical windows have the same anchor. Drop anchors
   that occur in only one document and assign each remaining anchor to a shard.
2. Scan all documents and route each region to the shard of its anchors. Each shard receives every
   occurrence of its windows, and no text is sent to an automaton that cannot match it.
3. Within each shard, verify duplicate passages by exact word comparison, build an automaton from
   them, and find all occurrences. Remove occurrences outside a passage's first document.

Anchors with the same first document go to the same shard so that long passages are not split. If
that would exceed the shard size limit, the regions are partitioned by document across *hot* shards
instead. An aggregation across the hot shards verifies their duplicate windows before each shard
runs its own automaton.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join, bloom_prefilter
from promolens.errors import InputError
from promolens.llm.passages import WindowIndex, locate, find_anchor_runs
from promolens.llm.rows import DOC_ID, TEXT, nest_row, unnest_row
from promolens.llm.tasks import Columns, map_groups, map_slices, apply_text_udf
from promolens.llm.words import (
    TokenizedTexts,
    build_coverage_mask,
    build_list_array,
    concat_ranges,
    find_run_starts,
    sum_per_text,
)

WINDOW_WORDS = 13
ANCHORS_PER_SHARD = 100_000

# Sentinel shard ids for anchors that are routed to the hot shards or not routed at all.
_CROWDED, _NOWHERE = -1, -2

# Join key between a document and its intermediate results. Hash collisions are harmless.
_ROW_KEY = f"xxhash64({DOC_ID}, {TEXT})"
_REGION_SCHEMA = (
    "shard BIGINT, row_key BIGINT, doc_id BIGINT, first_word INT, text STRING"
)
_SPAN_SCHEMA = "row_key BIGINT, doc_id BIGINT, start INT, stop INT"
_REMOVAL_SCHEMA = """n_words BIGINT, n_removed BIGINT, kept_text STRING,
    removed_spans ARRAY<STRUCT<start: INT, stop: INT>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_anchors: int = ANCHORS_PER_SHARD,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (as word offsets) and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window_words`` consecutive words that also appear in the original text of a
    document with a smaller id. ``kept_text`` holds the remaining words, joined by single spaces.

    Null text has no words. Duplicates within a document or between rows with the same id are
    ignored. Rows with a null id have no words removed and cause no removals in other rows.
    ``shard_anchors`` limits the work per task and does not affect the result.
    """
    if window_words < 1 or shard_anchors < 1:
        raise InputError("window_words and shard_anchors must be positive")
    texts = docs.selectExpr(
        f"{_ROW_KEY} AS row_key", f"{DOC_ID} AS doc_id", f"{TEXT} AS text"
    )
    spans = _find_duplicate_spans(
        texts.where("doc_id IS NOT NULL"), window_words, shard_anchors
    )
    spans_by_key = materialize(
        aggregate(spans, ["row_key"], spans="collect_set(struct(doc_id, start, stop))"),
        "spans",
    )
    nested_df = nest_row(docs, row_key=_ROW_KEY)
    joined_df = with_columns(
        lookup_join(nested_df, spans_by_key, "row_key", "left"), text="row.text"
    )
    doc_spans = expr("filter(spans, span -> span.doc_id = bigint(row.doc_id))")
    deduped_df = joined_df.select(
        "row",
        apply_text_udf(docs, _remove_spans, _REMOVAL_SCHEMA, doc_spans).alias("cut"),
    )
    output_columns = ("n_words", "n_removed", "removed_spans", "kept_text")
    return unnest_row(deduped_df, **{name: f"cut.{name}" for name in output_columns})


def _find_duplicate_spans(
    texts: DataFrame, window_words: int, shard_anchors: int
) -> DataFrame:
    """Return the word ranges to remove. Ranges from different shards may overlap."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        anchors, anchor_starts, _ = find_anchor_runs(words, window_words)
        anchor_counts = np.diff(np.searchsorted(anchor_starts, words.bounds))
        return [
            batch["row_key"],
            batch["doc_id"],
            build_list_array(anchors, anchor_counts),
        ]

    doc_anchors = map_slices(
        texts, extract_anchors, "row_key BIGINT, doc_id BIGINT, anchors ARRAY<BIGINT>"
    )
    occurrences = doc_anchors.selectExpr(
        "row_key", "doc_id", "explode(anchors) AS anchor"
    )
    routes, num_hot_shards = _assign_anchor_shards(occurrences, shard_anchors)
    candidates = bloom_prefilter(occurrences.drop("doc_id"), routes, "anchor")
    routed_anchors = lookup_join(candidates, routes, "anchor", facts_per_key="load")
    routes_by_key = aggregate(
        routed_anchors, ["row_key"], routes="collect_set(struct(anchor, shard))"
    )
    routed_texts = lookup_join(texts, routes_by_key, "row_key")
    regions = map_slices(
        routed_texts,
        lambda batch: _extract_regions(batch, window_words, num_hot_shards),
        _REGION_SCHEMA,
    )
    if num_hot_shards:
        regions = materialize(regions, "regions")
        regions = union_by_name(
            [
                regions,
                _find_hot_shard_duplicates(regions.where("shard < 0"), window_words),
            ]
        )
    return map_groups(
        regions,
        ["shard"],
        lambda shard: _search_shard(shard, window_words),
        _SPAN_SCHEMA,
    )


def _assign_anchor_shards(
    occurrences: DataFrame, shard_anchors: int
) -> tuple[DataFrame, int]:
    """Return the routing table and the number of hot shards needed. The table lists each ``anchor``
    found in multiple documents, with its ``load`` and ``shard`` (``_CROWDED`` for hot shards).
    """
    anchor_stats = aggregate(
        occurrences,
        ["anchor"],
        owner="min(doc_id)",
        last="max(doc_id)",
        load="count(*)",
    )
    duplicate_anchors = materialize(
        anchor_stats.where("owner < last").drop("last"), "anchors"
    )
    owner_loads, load_metrics = materialize_with_metrics(
        aggregate(duplicate_anchors, ["owner"], load="sum(load)"),
        "owners",
        plain=f"coalesce(sum(load) FILTER (WHERE load <= {shard_anchors}), 0)",
        crowded=f"coalesce(sum(load) FILTER (WHERE load > {shard_anchors}), 0)",
    )
    # Hash partitioning by owner is uneven, so target 50% of each shard's capacity.
    num_regular_shards = 2 * load_metrics["plain"] // shard_anchors + 1
    owner_shards = owner_loads.selectExpr(
        "owner",
        f"if(load > {shard_anchors}, {_CROWDED}, pmod(xxhash64(owner), {num_regular_shards})) AS shard",
    )
    routes = lookup_join(duplicate_anchors, owner_shards, "owner").drop("owner")
    return materialize(routes, "routes"), 2 * load_metrics["crowded"] // shard_anchors


def _extract_regions(
    batch: pa.RecordBatch, window_words: int, num_hot_shards: int
) -> Columns:
    """Extract each run of windows routed to the same shard. Hot shards have negative ids."""
    words = TokenizedTexts(batch["text"])
    anchors, first_words, window_counts = find_anchor_runs(words, window_words)
    routes = batch["routes"].flatten()
    matched_shards = routes.field("shard").take(
        pc.index_in(anchors, routes.field("anchor"))
    )
    rows = words.text_of(first_words)
    shard_ids = matched_shards.fill_null(_NOWHERE).to_numpy()
    run_starts = find_run_starts(rows, shard_ids)
    lengths = (
        sum_per_text(window_counts, np.diff(run_starts, append=len(rows)))
        + window_words
        - 1
    )
    is_routed = shard_ids[run_starts] != _NOWHERE
    run_starts = run_starts[is_routed]
    lengths = lengths[is_routed]
    rows = rows[run_starts]
    shard_ids = shard_ids[run_starts]
    first_words = first_words[run_starts]
    row_keys = batch["row_key"].to_numpy()[rows]
    return [
        np.where(
            shard_ids == _CROWDED, -1 - row_keys % max(num_hot_shards, 1), shard_ids
        ),
        row_keys,
        batch["doc_id"].take(rows),
        first_words - words.bounds[rows],
        words.joined(concat_ranges(first_words, lengths), lengths),
    ]


def _find_hot_shard_duplicates(hot_regions: DataFrame, window_words: int) -> DataFrame:
    """Return each hot shard's globally duplicated windows, with their first ``doc_id``."""

    def get_distinct_windows(shard: pa.RecordBatch) -> Columns:
        windows = WindowIndex(
            TokenizedTexts(shard["text"]), shard["doc_id"].to_numpy(), window_words
        )
        texts = windows.texts(windows.example, np.ones_like(windows.example))
        shard_ids = np.full(len(texts), shard["shard"][0].as_py())
        return [shard_ids, texts, windows.first_doc, windows.last_doc]

    shard_windows = map_groups(
        hot_regions,
        ["shard"],
        get_distinct_windows,
        "shard BIGINT, text STRING, first BIGINT, last BIGINT",
    )
    shard_windows = materialize(shard_windows, "windows")
    doc_id_ranges = aggregate(
        shard_windows, ["text"], doc_id="min(first)", latest="max(last)"
    )
    duplicates = lookup_join(
        shard_windows, doc_id_ranges.where("doc_id < latest"), "text"
    )
    return duplicates.where("doc_id < last").select("shard", "doc_id", "text")


def _search_shard(shard: pa.RecordBatch, window_words: int) -> Columns:
    """Return the spans to remove from a shard's regions. Null-key rows hold verified duplicates."""
    regions, known_duplicates = (
        shard.filter(predicate(shard["row_key"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    words = TokenizedTexts(regions["text"])
    doc_ids = regions["doc_id"].to_numpy()
    if shard["shard"][0].as_py() < 0:
        passages = known_duplicates["text"]
        first_doc_ids = known_duplicates["doc_id"].to_numpy()
    else:
        passages, first_doc_ids = WindowIndex(
            words, doc_ids, window_words
        ).recurring_passages()
    removal_mask = np.zeros(len(words), bool)
    for passage_ids, starts, stops in locate(passages, words):
        is_duplicate = doc_ids[words.text_of(starts)] > first_doc_ids[passage_ids]
        removal_mask |= build_coverage_mask(
            starts[is_duplicate], stops[is_duplicate], len(words)
        )
    rows, starts, stops = _extract_marked_runs(removal_mask, words)
    region_offsets = regions["first_word"].to_numpy()[rows]
    return [
        regions["row_key"].take(rows),
        doc_ids[rows],
        starts + region_offsets,
        stops + region_offsets,
    ]


def _extract_marked_runs(
    mask: np.ndarray, words: TokenizedTexts
) -> Iterator[np.ndarray]:
    """Return the text index and text-relative start and stop of each run of marked words."""
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = find_run_starts(mask, rows)
    stops = np.append(starts, len(words))[1:]
    text_offsets = words.bounds[rows[starts]]
    return (
        column[mask[starts]]
        for column in (rows[starts], starts - text_offsets, stops - text_offsets)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    text_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    span_bounds = (
        spans.flatten().field(name).to_numpy() + text_offsets
        for name in ("start", "stop")
    )
    removal_mask = build_coverage_mask(*span_bounds, len(words))
    n_removed = sum_per_text(removal_mask, words.counts)
    rows, starts, stops = _extract_marked_runs(removal_mask, words)
    merged_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return [
        words.counts,
        n_removed,
        words.joined(np.flatnonzero(~removal_mask), words.counts - n_removed),
        build_list_array(merged_spans, np.bincount(rows, minlength=len(texts))),
    ]
