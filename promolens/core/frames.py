"""Helpers for DataFrame transformations that take SQL expression strings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from promolens.functions.sql import complex_literal, quote_identifier


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a SQL literal, so reading it needs no Python worker."""
    array_literal = complex_literal(rows, f"ARRAY<STRUCT<{schema}>>")
    return spark.sql(f"SELECT inline({array_literal})")


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute named aggregates."""
    grouped = df.groupBy(*map(expr, keys))
    return grouped.agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Predicate pushdown copies a projected expression into every filter pushed below the projection.
    Wrapping the expressions in a generator prevents this: filters on its output stay above it.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result by key gives a full outer join of the inputs in a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())
