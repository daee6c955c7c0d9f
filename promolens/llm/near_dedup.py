"""Near-duplicate clustering with b-bit MinHash, without materialising all pairs in a cluster.

Documents with the same shingle set form one *node*. Each LSH bucket uses its smallest node as a
pivot, and all buckets with the same pivot form a *cell*, so every candidate pair shares a cell.
Each task processes a bounded block of a cell. It selects the pairs that share a band, filters them
by their b-bit estimate, verifies them on the full sets, and returns only a spanning forest.

A cell larger than one block is first partitioned into random blocks, twice, which merges most of it
into one component in linear time. Most remaining nodes have so many exclusive shingles that they
provably cannot match a node of the cell's typical size. Only the rest, and the few smaller nodes,
are then compared with the whole cell, block by block, so no edge is missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.graphs import connected_components
from promolens.core.ranking import top_n_per_group
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join, bloom_prefilter
from promolens.llm.minhash import MinHash
from promolens.llm.rows import IDENTITY, TEXT, filter_kept_rows
from promolens.llm.tasks import Columns, map_groups, map_slices
from promolens.llm.words import (
    build_list_array,
    concat_ranges,
    prefix_sums,
    sum_per_text,
)

BLOCK_BYTES = 2 << 20

_NODE_BYTES = 2048
_SMALL_NODES = 256
_EDGE_SCHEMA = "a BIGINT, b BIGINT"
_SKETCH_SCHEMA = """identity STRUCT<doc_id: BIGINT, text_hash: BIGINT>, bytes BIGINT, n_shingles BIGINT,
    digest BINARY, bands ARRAY<BIGINT>, signature ARRAY<BIGINT>"""


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, identity)`` for every row of ``docs``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms
    one shingle, and a text without words has none and never matches. ``component_id`` is the
    smallest id in the connected component, with null ids ranked last, and rows with that id are
    kept. Duplicate rows get the same result, and other columns are ignored.
    """
    texts = docs.selectExpr(f"{IDENTITY} AS identity", f"{TEXT} AS text")
    sized = with_columns(texts, bytes=f"bigint(octet_length(text)) + {_NODE_BYTES}")
    sketches = materialize(
        map_slices(sized, partial(_sketch_batch, minhash), _SKETCH_SCHEMA), "sketches"
    )
    non_empty = sketches.where("n_shingles > 0")
    representatives = top_n_per_group(
        non_empty, ["digest"], "identity.doc_id NULLS LAST", 1
    )
    nodes = materialize(
        with_columns(representatives, node="monotonically_increasing_id()"), "nodes"
    )

    members = nodes.selectExpr("digest", "identity.doc_id", "node AS component")
    for mapping in _build_component_mappings(texts, nodes, minhash, block_bytes):
        members = _apply_component_mappings(members, mapping)
    members = materialize(members, "members")
    component_ids = aggregate(members, ["component"], component_id="min(doc_id)")
    digest_components = lookup_join(members, component_ids, "component").select(
        "digest", "component_id"
    )
    rows = sketches.select("identity", "n_shingles", "digest")
    labelled = with_columns(
        lookup_join(rows, digest_components, "digest", "left"),
        component_id="coalesce(component_id, identity.doc_id)",
    )
    return labelled.selectExpr(
        "identity.doc_id",
        "n_shingles",
        "component_id",
        "identity.doc_id <=> component_id AS kept",
        "identity",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Texts without words are all kept. Duplicate rows are kept once, and different texts that tie on
    the smallest id are all kept.
    """
    return filter_kept_rows(docs, find_near_duplicates(docs, minhash))


def _sketch_batch(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = minhash.shingle_sets(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(prefix_sums(sizes))
    ]
    minima = minhash.minima(shingles, sizes)
    bands, signatures = (
        build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
        for matrix in (minhash.band_keys(minima), minhash.pack(minima))
    )
    return [batch["identity"], batch["bytes"], sizes, digests, bands, signatures]


def _build_component_mappings(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, block_bytes: int
) -> list[DataFrame]:
    """Return ``(node, component)`` mappings that, applied in order, give connected nodes one label."""
    assignments = materialize(_assign_lsh_buckets(nodes), "seats")
    candidate_texts = bloom_prefilter(texts, assignments, "identity").dropDuplicates(
        ["identity"]
    )
    sketches = nodes.select("node", "identity", "bands", "signature")
    candidates = materialize(
        sketches.join(candidate_texts, "identity").drop("identity"), "candidates"
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        joined = lookup_join(tiles, candidates, "node", hot_keys_from=assignments)
        find_edges = partial(_find_tile_edges, minhash)
        return connected_components(
            map_groups(joined, ["cell", "x", "y"], find_edges, _EDGE_SCHEMA)
        )

    cells = aggregate(
        assignments,
        ["cell"],
        size="count(*)",
        blocks=f"ceil(sum(bytes) / {block_bytes})",
    )
    large_cells, metrics = materialize_with_metrics(
        cells.where("blocks > 1"), "cells", cells="count(*)"
    )
    sized = lookup_join(assignments, large_cells, "cell", "left", facts_per_key="size")
    random_tiles = with_columns(
        sized, x="explode(if(blocks > 1, array(0L, 1L), array(0L)))"
    ).selectExpr(
        "cell",
        "x",
        "pmod(xxhash64(cell, x, node), coalesce(blocks, 1)) AS y",
        "node",
        "node AS component",
        "true AS asks",
        "true AS answers",
    )
    if not metrics["cells"]:
        return [find_components(random_tiles)]
    initial_components = materialize(find_components(random_tiles), "components")
    large_cell_nodes = sized.where("blocks > 1")
    exclusive_counts = _count_exclusive_shingles(
        candidates.join(large_cell_nodes, "node", "left_semi"), minhash
    )
    unresolved = _find_unresolved_buckets(
        large_cell_nodes, initial_components, exclusive_counts, minhash.percent
    )
    return [initial_components, find_components(_tiles(unresolved, block_bytes))]


def _apply_component_mappings(members: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        members, mapping.toDF("component", "merged"), "component", "left"
    )
    return with_columns(joined, component="coalesce(merged, component)").drop("merged")


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``cell`` that it belongs to."""
    band_keys = nodes.selectExpr(
        "node", "identity", "bytes", "n_shingles", "explode(bands) AS band"
    )
    buckets = aggregate(band_keys, ["band"], cell="min(node)", size="count(*)")
    buckets = materialize(buckets.where("size > 1"), "buckets")
    prefiltered = bloom_prefilter(band_keys, buckets, "band")
    assignments = lookup_join(prefiltered, buckets, "band", facts_per_key="size")
    return assignments.drop("band", "size").distinct()


def _count_exclusive_shingles(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the shingles exclusive to each ``node`` as ``private``, omitting nodes with none."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = minhash.shingle_sets(batch["text"])
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return [
            distinct.view(np.int64),
            np.repeat(batch["node"].to_numpy(), sizes)[first_indices],
            counts,
        ]

    schema = "shingle BIGINT, node BIGINT, uses BIGINT"
    partial_counts = map_slices(
        candidates.select("node", "text"), count_shingles, schema
    )
    totals = aggregate(partial_counts, ["shingle"], node="min(node)", uses="sum(uses)")
    return aggregate(totals.where("uses = 1"), ["node"], private="count(*)")


def _find_unresolved_buckets(
    seats: DataFrame, components: DataFrame, private: DataFrame, percent: int
) -> DataFrame:
    """Return the node assignments of cells with multiple components, flagging probe nodes as ``asks``.

    Every edge between components has a probe endpoint. One endpoint is outside the largest
    component. The other is either among the cell's few small nodes or at least of its typical size,
    in which case the first must have enough non-exclusive shingles to reach the threshold.
    """
    node_stats = with_columns(
        seats.join(private, "node", "left"),
        component="node",
        shareable="n_shingles - coalesce(private, 0)",
    )
    labelled = materialize(_apply_component_mappings(node_stats, components), "seats")
    component_sizes = aggregate(labelled, ["cell", "component"], nodes="count(*)")
    size_histogram = with_columns(
        aggregate(labelled, ["cell", "n_shingles"], alike="count(*)"),
        smaller="sum(alike) OVER (PARTITION BY cell ORDER BY n_shingles) - alike",
    )
    cell_stats = aggregate(
        union_by_name(
            [component_sizes, size_histogram.where(f"smaller < {_SMALL_NODES}")]
        ),
        ["cell"],
        parts="count(nodes)",
        largest="max(struct(nodes, component)).component",
        usual_size="max(n_shingles)",
    )
    can_match_expr = (
        f"shareable * {100 + percent} >= {percent} * (n_shingles + usual_size)"
    )
    is_probe_expr = (
        f"n_shingles < usual_size OR (component != largest AND {can_match_expr})"
    )
    unresolved = lookup_join(labelled, cell_stats.where("parts > 1"), "cell")
    return materialize(with_columns(unresolved, asks=is_probe_expr), "seats")


def _tiles(seats: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each probe node (``asks``) with every other node in its cell.

    Probe nodes fill a cell's first blocks and the other nodes fill the rest. In tile ``(x, y)``,
    where ``x <= y``, block ``x`` is the probe side and block ``y`` the target side (``answers``).
    """
    block_counts = aggregate(
        seats,
        ["cell"],
        asking=f"ceil(sum(if(asks, bytes, 0)) / {block_bytes})",
        silent=f"ceil(sum(if(asks, 0, bytes)) / {block_bytes})",
    )
    node_blocks = with_columns(
        lookup_join(seats, block_counts.where("asking > 0"), "cell"),
        block="if(asks, pmod(xxhash64(node), asking), asking + pmod(xxhash64(node), silent))",
    )
    partner_expr = "explode(sequence(0, asking + if(asks, silent, 0) - 1))"
    return with_columns(node_blocks, partner=partner_expr).selectExpr(
        "cell",
        "least(block, partner) AS x",
        "greatest(block, partner) AS y",
        "node",
        "component",
        "block <= partner AS asks",
        "block >= partner AS answers",
    )


def _find_tile_edges(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Return edges that merge the components of a tile connected by verified matches."""
    bands, signatures = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    is_probe, is_target = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    initial_labels = tile["component"].to_numpy()
    labels, shingle_sets = initial_labels.copy(), None
    for node in np.flatnonzero(is_probe):
        is_target[node] = False
        candidates = np.flatnonzero(is_target & (labels != labels[node]))
        candidates = candidates[(bands[candidates] == bands[node]).any(axis=1)]
        estimates = minhash.estimate(signatures[node], signatures[candidates])
        candidates = candidates[estimates >= minhash.least_estimate]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or _ShingleSets(*minhash.shingle_sets(tile["text"]))
        to_merge = np.append(
            labels[shingle_sets.similar(node, candidates, minhash.percent)],
            labels[node],
        )
        if len(to_merge) > 1:
            labels[np.isin(labels, to_merge)] = to_merge.min()
    changed = initial_labels != labels
    return [initial_labels[changed], labels[changed]]


class _ShingleSets:
    """The full shingle sets of a tile, dictionary-encoded so that a set fits in a bitmap."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        encoded = pa.array(shingles).dictionary_encode()
        self._members = encoded.indices.to_numpy()
        self._sizes = sizes
        self._bounds = prefix_sums(sizes)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def similar(self, node: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``node`` is at least ``percent``."""
        node_shingles = self._members[self._bounds[node] : self._bounds[node + 1]]
        sizes = self._sizes[candidates]
        self._marked[node_shingles] = True
        candidate_shingles = self._members[
            concat_ranges(self._bounds[candidates], sizes)
        ]
        n_shared = sum_per_text(self._marked[candidate_shingles], sizes)
        self._marked[node_shingles] = False
        return candidates[
            100 * n_shared >= percent * (len(node_shingles) + sizes - n_shared)
        ]
