"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. A leaf covers a run of complete pre-tokens, and each node stores
the character and token counts of its subtree. An edit finds the affected leaves, including one
character of context on each side, re-encodes only those leaves, and updates their ancestors.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from promolens.core.frames import aggregate
from promolens.core.skew import lookup_join
from promolens.llm.rows import DOC_ID, nest_row, unnest_row
from promolens.llm.tasks import Columns, apply_text_udf
from promolens.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    SegmentEncoder,
    make_encoder_factory,
)
from promolens.llm.words import find_run_starts, decode_strings

LEAF_BYTES = 256

# A task that both counts and edits runs two Python workers, each with its own encoder cache.
_ENCODER_BYTES = 32 << 20
_TREE_TYPE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"
_EDITS_EXPR = """transform(edits, edit -> struct(
    bigint(edit.start) AS start, bigint(edit.length) AS length,
    string(edit.replacement) AS replacement))"""

type Leaves = tuple[list[int], list[int]]
"""Character counts and token counts of consecutive leaves."""


class CountTree:
    """Array-backed segment tree of character and token counts. Node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Leaves) -> "CountTree":
        return cls(*map(_range_sums, leaves))

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace leaves ``first`` through ``last`` with ``leaves`` and update their ancestors.

        Up to two new leaves are merged into each slot. If there are more, the tree is rebuilt from
        its leaf counts.
        """
        num_slots = last - first + 1
        num_new_leaves = len(leaves[0])
        for sums, values in zip((self.chars, self.tokens), leaves):
            if num_new_leaves > 2 * num_slots:
                leaf_values = sums[len(sums) // 2 : first] + values + sums[last + 1 :]
                sums[:] = _range_sums([value for value in leaf_values if value])
                continue
            slot_ranges = pairwise(
                num_new_leaves * slot // num_slots for slot in range(num_slots + 1)
            )
            sums[first : last + 1] = [
                sum(values[start:stop]) for start, stop in slot_ranges
            ]
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


def _range_sums(values: list[int]) -> list[int]:
    leaf_capacity = 1 << max(len(values) - 1, 0).bit_length()
    sums = [0] * leaf_capacity + values + [0] * (leaf_capacity - len(values))
    for node in range(leaf_capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def count_leaf_tokens(encoder: SegmentEncoder, texts: Sequence[str]) -> list[Leaves]:
    """Encode each text and count characters and tokens per leaf of about ``LEAF_BYTES`` bytes."""
    encoded = encoder.encode(pa.array(texts, pa.large_string()))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(encoded.bounds))
    segment_offsets = encoded.cuts[:-1] - encoded.cuts[encoded.bounds][text_indices]
    leaf_bounds = np.append(
        find_run_starts(text_indices, segment_offsets // LEAF_BYTES), len(text_indices)
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(encoded.data, np.uint8) >> 6 == 2)
    char_offsets = encoded.cuts[leaf_bounds] - np.searchsorted(
        continuation_bytes, encoded.cuts[leaf_bounds]
    )
    char_counts = np.diff(char_offsets).tolist()
    token_counts = np.diff(encoded.tokens_before[leaf_bounds]).tolist()
    text_bounds = np.searchsorted(leaf_bounds, encoded.bounds).tolist()
    return [
        (char_counts[start:stop], token_counts[start:stop])
        for start, stop in pairwise(text_bounds)
    ]


def edit_texts(
    encoder: SegmentEncoder,
    texts: list[str],
    trees: list[CountTree],
    edits: list[list[dict]],
) -> list[int]:
    """Edit ``texts`` and ``trees`` in place and return the re-encoded character count per text.

    Encoding is batched by step: the first edit of every text, then the second, and so on.
    """
    encoded_chars = [0] * len(texts)
    active_rows, step = range(len(texts)), 0
    while active_rows := [row for row in active_rows if step < len(edits[row])]:
        regions, leaf_ranges = [], []
        for row in active_rows:
            text = texts[row]
            tree = trees[row]
            edit = edits[row][step]
            start = min(max(edit["start"], 0), len(text))
            stop = min(start + max(edit["length"] or 0, 0), len(text))
            texts[row] = text[:start] + (edit["replacement"] or "") + text[stop:]
            # A leaf boundary stays valid as long as the characters on both sides are unchanged.
            first_leaf, region_start = tree.locate(start - 1)
            last_leaf, last_leaf_start = tree.locate(stop)
            region_stop = (
                last_leaf_start + tree.chars[last_leaf] + len(texts[row]) - len(text)
            )
            regions.append(texts[row][region_start:region_stop])
            leaf_ranges.append((first_leaf, last_leaf))
            encoded_chars[row] += region_stop - region_start
        for row, (first_leaf, last_leaf), leaves in zip(
            active_rows, leaf_ranges, count_leaf_tokens(encoder, regions)
        ):
            trees[row].replace(first_leaf, last_leaf, leaves)
        step += 1
    return encoded_chars


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` used by :func:`apply_edits`, without a shuffle.

    Each row is counted independently, regardless of its id. Null or empty text has zero tokens.
    """
    get_encoder = make_encoder_factory(
        docs.sparkSession, tokenizer_path, _ENCODER_BYTES
    )

    def count_batch(texts: pa.Array) -> Columns:
        trees = [
            CountTree.over(leaves)
            for leaves in count_leaf_tokens(get_encoder(), decode_strings(texts))
        ]
        return [[tree.n_tokens for tree in trees], list(map(vars, trees))]

    schema = f"n_tokens BIGINT, tree {_TREE_TYPE}"
    counts_df = nest_row(
        docs,
        counts=apply_text_udf(
            docs, count_batch, schema, slice_bytes=ENCODING_SLICE_BYTES
        ),
    )
    return unnest_row(counts_df, n_tokens="counts.n_tokens", token_tree="counts.tree")


def attach_edits(counted: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array from a table of ``(doc_id, step, start, length, replacement)``.

    Edits are sorted by step, with ties broken by the remaining fields. Edits with a null id are
    ignored, and documents without edits get null.
    """
    sorted_edits_expr = (
        "sort_array(collect_list(struct(step, start, length, replacement)))"
    )
    edits_by_doc = aggregate(
        edits.where("doc_id IS NOT NULL"),
        [f"{DOC_ID} AS doc_id"],
        edits=sorted_edits_expr,
    )
    joined_df = lookup_join(
        nest_row(counted, doc_id=DOC_ID), edits_by_doc, "doc_id", "left"
    )
    return unnest_row(joined_df, edits="edits")


def apply_edits(counted: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``(start, length, replacement)`` with zero-based character offsets.
    Each edit applies to the result of the previous one. ``encoded_chars`` reports how many
    characters were re-encoded.

    Ranges are clamped to the text. A null text, length or replacement is treated as empty, and a
    null array, edit or start is a no-op. If a row's tree is null or does not match the text length,
    the row is fully recounted. No shuffle is needed, and the result can be edited again.
    """
    get_encoder = make_encoder_factory(
        counted.sparkSession, tokenizer_path, _ENCODER_BYTES
    )

    def edit_batch(
        old_texts: pa.Array, old_trees: pa.Array, edit_lists: pa.Array
    ) -> Columns:
        texts = decode_strings(old_texts)
        trees = [tree and CountTree(**tree) for tree in old_trees.to_pylist()]
        stale_rows = [
            row
            for row, tree in enumerate(trees)
            if not tree or tree.chars[1] != len(texts[row])
        ]
        recounted_chars = np.zeros(len(texts), np.int64)
        for row, leaves in zip(
            stale_rows,
            count_leaf_tokens(get_encoder(), [texts[row] for row in stale_rows]),
        ):
            trees[row], recounted_chars[row] = CountTree.over(leaves), len(texts[row])
        edits = [
            [edit for edit in row_edits or [] if edit and edit["start"] is not None]
            for row_edits in edit_lists.to_pylist()
        ]
        encoded_chars = recounted_chars + edit_texts(get_encoder(), texts, trees, edits)
        return [
            texts,
            [tree.n_tokens for tree in trees],
            list(map(vars, trees)),
            encoded_chars,
        ]

    schema = f"text STRING, n_tokens BIGINT, tree {_TREE_TYPE}, encoded_chars BIGINT"
    edited_col = apply_text_udf(
        counted, edit_batch, schema, col("token_tree"), expr(_EDITS_EXPR)
    )
    return unnest_row(
        nest_row(counted, edited=edited_col),
        text="edited.text",
        n_tokens="edited.n_tokens",
        token_tree="edited.tree",
        encoded_chars="edited.encoded_chars",
    ).drop("edits")
