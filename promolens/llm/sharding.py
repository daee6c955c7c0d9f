"""Byte-balanced sharding that clusters similar metadata with a k-d tree. Spark built-ins only.

A node that covers ``n`` shards is split along its widest dimension at the byte-weighted median, or
for an odd ``n`` at the quantile that divides its shards most evenly. All nodes of a level are split
together. Medians are exact: histograms repeatedly narrow the search range until a single point
remains, so the search shuffles only aggregates, never rows.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from promolens.core.frames import aggregate, create_literal_df, with_columns
from promolens.core.ranking import add_group_row_numbers, top_n_per_group
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join
from promolens.errors import InputError
from promolens.llm.rows import nest_row, unnest_row

# Capped because the tree has one split per shard and is broadcast level by level.
MAX_SHARDS = 1 << 20

# A position is a coordinate followed by hash bits that break ties between equal coordinates.
_COORDINATE_BITS, _TIE_BITS = 22, 40
_BINS = 1024
_HEAVY_GROUP_SHARE = 0.02
_SPLIT_SCHEMA = "node INT, shards INT, dimension INT, position BIGINT"
_SEARCH_SCHEMA = "node INT, dimension INT, low BIGINT, high BIGINT, wanted DOUBLE"


@dataclass(frozen=True)
class TreeSplit:
    """A split of the ``shards`` shards starting at index ``node``. Rows at or above ``position``
    along ``dimension`` go to the upper half."""

    node: int
    shards: int
    dimension: int
    position: int


def assign_shards(
    df: DataFrame,
    size: str,
    dimensions: Sequence[str],
    key: str = "doc_id",
    group: str | None = None,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by ``key``.

    Pass either ``target_bytes`` per shard or the number of ``shards``. ``size``, ``dimensions``,
    ``key`` and ``group`` are SQL expressions. Numeric dimensions keep their order, and others are
    categorical. Rows of a ``group`` are co-located unless it is large enough to skew the shards.

    Null or negative sizes count as 0. Null or infinite numbers map to the minimum of their
    dimension, and null is a valid category, key and group. Ties in every dimension are broken by a
    hash of the key, so duplicate rows share a shard but not a slot. Rows are never split, so shard
    sizes can differ by a few times the largest row, and small inputs may leave some shards empty.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise InputError(
            "give at least one dimension, and either target_bytes or shards"
        )
    nested_df = nest_row(
        df,
        size=f"greatest(bigint({size}), 0)",
        key=key,
        group=f"xxhash64({group or key})",
        **{f"value_{i}": _to_numeric(df, sql) for i, sql in enumerate(dimensions)},
    )
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    groups_df, metrics = materialize_with_metrics(
        aggregate(
            nested_df,
            ["group"],
            copies="count(*)",
            group_bytes="sum(size)",
            largest="max(size)",
            **{col: f"min({col})" for col in value_cols},
        ),
        "groups",
        bytes="coalesce(sum(group_bytes), 0)",
        largest="coalesce(max(largest), 0)",
        **{col: f"array(nvl(min({col}), 0), nvl(max({col}), 0))" for col in value_cols},
    )
    if shards is None:
        shards = max(math.ceil(metrics["bytes"] / target_bytes), 1)
    if not 1 <= shards <= MAX_SHARDS:
        raise InputError(
            f"{shards} shards were asked for; choose between 1 and {MAX_SHARDS}"
        )

    points_df = _add_coordinates(nested_df, groups_df, metrics, value_cols, shards)
    tree = fit_kd_tree(
        materialize(points_df.select("size", "at"), "points"), len(value_cols), shards
    )
    assigned_df = assign_tree_nodes(points_df, tree).selectExpr(
        "row", "key", "group", "node AS shard"
    )
    numbered_df = add_group_row_numbers(assigned_df, ["shard"], "key", "group")
    return unnest_row(numbered_df, shard="shard", slot="row_no - 1")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard, in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def fit_kd_tree(
    points_df: DataFrame, dimensions: int, shards: int
) -> list[list[TreeSplit]]:
    """Return the splits of each tree level, given rows with ``size`` and position array ``at``."""
    tree: list[list[TreeSplit]] = []
    node_shards = {0: shards}
    while node_shards := {
        node: count for node, count in node_shards.items() if count > 1
    }:
        routed_df = assign_tree_nodes(points_df, tree)
        splits = _find_median_splits(
            routed_df,
            _find_widest_ranges(routed_df, node_shards, dimensions),
            node_shards,
        )
        tree.append(splits)
        node_shards = {}
        for split in splits:
            n_lower = split.shards // 2
            node_shards |= {
                split.node: n_lower,
                split.node + n_lower: split.shards - n_lower,
            }
    return tree


def assign_tree_nodes(points_df: DataFrame, tree: list[list[TreeSplit]]) -> DataFrame:
    """Add ``node``, the first shard index of the deepest tree node that contains each point."""
    # Every point starts at node 0. A literal join key would prevent Spark from using a hash join.
    routed_df = with_columns(points_df, node="int(least(size, 0))")
    for level in tree:
        splits_df = create_literal_df(
            points_df.sparkSession, list(map(asdict, level)), _SPLIT_SCHEMA
        )
        routed_df = with_columns(
            routed_df.join(broadcast(splits_df), "node", "left"),
            node="node + if(at[dimension] >= position, int(shards DIV 2), 0)",
        ).drop("shards", "dimension", "position")
    return routed_df


def _to_numeric(df: DataFrame, dimension: str) -> str:
    if isinstance(df.selectExpr(dimension).schema[0].dataType, NumericType):
        return (
            f"if(abs(double({dimension})) < double('inf'), double({dimension}), NULL)"
        )
    return f"double(xxhash64({dimension}))"


def _add_coordinates(
    nested_df: DataFrame,
    groups_df: DataFrame,
    metrics: dict,
    value_cols: list[str],
    shards: int,
) -> DataFrame:
    """Add ``at``, the row's position in each dimension, min-max scaled to a common range."""
    max_group_bytes = max(
        2 * metrics["largest"], _HEAVY_GROUP_SHARE * metrics["bytes"] / shards
    )
    colocated_df = groups_df.where(f"copies > 1 AND group_bytes <= {max_group_bytes}")
    group_values_df = colocated_df.selectExpr(
        "group", f"struct({', '.join(value_cols)}) AS shared"
    )
    tiebreaker = f"shiftrightunsigned(if(shared IS NULL, xxhash64(group, key), group), {64 - _TIE_BITS})"
    positions = []
    for col in value_cols:
        low, high = metrics[col]
        scale = (2**_COORDINATE_BITS - 1) / (high / 2 - low / 2 or 1)
        offset = f"coalesce(shared.{col}, {col}, {low!r}D) / 2 - {low / 2!r}D"
        positions.append(
            f"shiftleft(bigint(round(({offset}) * {scale!r}D)), {_TIE_BITS}) + tie"
        )
    joined_df = with_columns(
        lookup_join(nested_df, group_values_df, "group", "left"), tie=tiebreaker
    )
    return with_columns(joined_df, at=f"array({', '.join(positions)})")


def _find_widest_ranges(
    routed_df: DataFrame, node_shards: dict[int, int], dimensions: int
) -> list[dict]:
    """Return the widest dimension, its range and the lower half's target bytes for each node.

    Only non-empty nodes in ``node_shards`` are included.
    """
    extents = ", ".join(f"array(min(at[{i}]), max(at[{i}]))" for i in range(dimensions))
    node_stats = aggregate(
        routed_df, ["node"], bytes="sum(size)", box=f"array({extents})"
    ).collect()
    searches = []
    for node, size, bounds in node_stats:
        if node in node_shards:
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds]
            widest = widths.index(max(widths))
            low, high = bounds[widest]
            target_bytes = size * (node_shards[node] // 2) / node_shards[node]
            searches.append(
                {
                    "node": node,
                    "dimension": widest,
                    "low": low,
                    "high": high,
                    "wanted": target_bytes,
                }
            )
    return searches


def _find_median_splits(
    routed_df: DataFrame, searches: list[dict], node_shards: dict[int, int]
) -> list[TreeSplit]:
    """Narrow each search range to the point where cumulative bytes reach ``wanted``, and split."""
    splits = []
    while searches:
        ranges_df = broadcast(
            create_literal_df(routed_df.sparkSession, searches, _SEARCH_SCHEMA)
        )
        joined_df = with_columns(
            routed_df.join(ranges_df, "node"), position="at[dimension]"
        )
        bins_df = aggregate(
            joined_df.where("position BETWEEN low AND high"),
            [
                "node",
                "dimension",
                "wanted",
                f"(position - low) DIV ((high - low) DIV {_BINS} + 1)",
            ],
            bytes="sum(size)",
            low="min(position)",
            high="max(position)",
        )
        bins_df = with_columns(
            bins_df, reached="sum(bytes) OVER (PARTITION BY node ORDER BY low)"
        )
        median_bins_df = top_n_per_group(
            bins_df.where("reached >= wanted"), ["node"], "low", 1
        ).selectExpr(
            "struct(node, dimension, low, high, wanted - (reached - bytes) AS wanted)",
            "bytes",
        )
        searches = []
        for search, size in median_bins_df.collect():
            if search.low < search.high:
                searches.append(search.asDict())
            else:
                position = search.low + (search.wanted >= size / 2)
                splits.append(
                    TreeSplit(
                        search.node,
                        node_shards[search.node],
                        search.dimension,
                        position,
                    )
                )
    return splits
