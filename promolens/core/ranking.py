"""Skew-aware ranking and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from promolens.core.frames import aggregate, with_columns, join_null_safe
from promolens.core.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL ``order_by``, with their rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a hot group
    shuffles at most ``n`` rows per partition.
    """
    return _top_n_rows(df, group_cols, order_by, n, "place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` per key, limiting rows before the shuffle."""
    order_by = ", ".join(f"{column} DESC" for column in order_cols)
    return _top_n_rows(df, key_cols, order_by, 1, "_place").drop("_place")


def _top_n_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS {rank_col}").where(f"{rank_col} <= {n}")


def add_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, along with the ``group_size``.

    A window function would sort each group in a single task. Instead, rows are range-partitioned
    and sorted across the cluster. A row's number is its position among the group's rows in its
    partition, plus the group's row count in earlier partitions.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    indexed_df = materialize(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        ),
        "ordered",
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    partition_stats_df = aggregate(
        indexed_df, [*group_cols, "_range"], _rows="count(*)", _first="min(_place)"
    )
    offsets_df = partition_stats_df.selectExpr(
        *group_cols,
        "_range",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _rows - _first + 1 AS _shift",
        f"sum(_rows) OVER ({partition_clause}) AS group_size",
    )
    joined_df = join_null_safe(indexed_df, offsets_df, [*group_cols, "_range"], "left")
    return with_columns(joined_df, row_no="_place + _shift").drop(
        "_range", "_place", "_shift"
    )
