"""Skew-aware joins for data in which a hot key accounts for a large share of the rows.

Adaptive query execution splits a skewed join partition only when both sides come directly from a
shuffle and no aggregate reuses the join's partitioning, which is rarely the case here. The size
thresholds in this module only affect the query plan, never the result of an exact join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from promolens.core.frames import aggregate, create_literal_df, with_columns
from promolens.functions.sql import quote_identifier

ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 16_384
MAX_HOT_KEYS = 16_384
SMALL_INPUT_BYTES = 128 << 20
TINY_INPUT_BYTES = 256 << 10

# Up to 200 partitions, Spark's bypass-merge shuffle writes straight to disk without sorting.
# Tasks may grow from ROWS_PER_TASK to MAX_ROWS_PER_TASK to stay within that threshold.
ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 4_000_000
UNSORTED_SHUFFLE_TASKS = 200

# Each key sets four bits in one 64-bit word. Eight keys per word gives about 3% false positives.
FILTER_KEYS_PER_WORD = 8
BLOOM_WORDS_PER_ROW = 1024
MAX_FILTER_BYTES = 128 << 20

_HOT_KEY_SCHEMA = "_hot_key BIGINT, _slices BIGINT"
_HOT_KEY_CACHE_SIZE = 64
_hot_key_cache: dict[tuple, list[dict]] = {}


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to the default parallelism, since its scan has too few splits."""
    if df.isStreaming or _estimated_bytes(df) > SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` into bounded-size partitions before a high-cardinality aggregation.

    Otherwise, Spark runs a partial hash aggregation on each input split, and one split of a highly
    compressed log can hold tens of millions of groups. All rows with the same key go to one
    partition, so choose keys that are not skewed.

    If given, ``row_count_df`` is counted instead of ``df``: pass the scan that ``df`` derives from.
    """
    if df.isStreaming:
        return df.repartition(*keys)
    row_count = (df if row_count_df is None else row_count_df).count()
    num_partitions = max(
        min(math.ceil(row_count / ROWS_PER_TASK), UNSORTED_SHUFFLE_TASKS),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys_from: DataFrame | None = None,
    facts_per_key: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``facts_df`` to a ``lookup_df`` with few rows per key.

    A small lookup table is left for Spark to broadcast. Otherwise, fact rows with hot keys are
    salted, their lookup rows are replicated per salt bucket, and the join runs on key and salt.
    Either way, the result matches a plain inner, left, semi or anti join.

    Hot keys are detected in ``hot_keys_from`` if given: pass the underlying scan when ``facts_df``
    is expensive to compute. If the lookup table already has per-key fact counts, pass that
    column's name as ``facts_per_key``.
    """
    if facts_df.isStreaming or fits_broadcast(lookup_df):
        return facts_df.join(lookup_df, key, how)
    if facts_per_key:
        frequent_keys_df = lookup_df.where(f"{facts_per_key} > {ROWS_PER_SLICE}")
        hot_keys = _find_hot_keys(frequent_keys_df, key, f"max({facts_per_key})")
    else:
        hot_keys = _find_hot_keys(
            facts_df if hot_keys_from is None else hot_keys_from, key
        )
    if not hot_keys:
        return facts_df.join(lookup_df, key, how)
    bucket_counts_df = broadcast(
        create_literal_df(facts_df.sparkSession, hot_keys, _HOT_KEY_SCHEMA)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            bucket_counts_df, expr(f"xxhash64({key}) = _hot_key"), "left"
        )
        return with_columns(joined_df, _slice=salt_expr).drop("_hot_key", "_slices")

    # Hashing the partition id spreads duplicate rows and, unlike rand(), is stable on task retry.
    hashable_cols = [
        quote_identifier(name) for name, dtype in facts_df.dtypes if "map<" not in dtype
    ]
    row_hash_expr = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
    salted_df = add_salt(facts_df, f"pmod({row_hash_expr}, coalesce(_slices, 1))")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return salted_df.join(replicated_df, [key, "_slice"], how).drop("_slice")


def _find_hot_keys(
    facts_df: DataFrame, key: str, rows: str | None = None
) -> list[dict]:
    """Return the hash of each hot key and the number of salt buckets it needs.

    A key outside the top ``MAX_HOT_KEYS`` holds less than ``1 / MAX_HOT_KEYS`` of the rows, which
    is no more than one salt bucket of a key that holds every row. Results are cached by query
    plan to avoid recounting a table.
    """
    if rows is None and _estimated_bytes(facts_df) <= TINY_INPUT_BYTES:
        return []
    bucket_counts_df = aggregate(
        facts_df,
        [f"xxhash64({key}) AS _hot_key"],
        _slices=f"least(ceil({rows or 'count(*)'} / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})",
    )
    cache_key = (bucket_counts_df.semanticHash(), _estimated_bytes(facts_df))
    hot_keys = _hot_key_cache.get(cache_key)
    if hot_keys is None:
        hot_key_rows = (
            bucket_counts_df.where("_slices > 1")
            .orderBy(desc("_slices"))
            .take(MAX_HOT_KEYS)
        )
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[cache_key] = [row.asDict() for row in hot_key_rows]
    return hot_keys


def bloom_prefilter(facts_df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``wanted``, without shuffling ``facts_df``.

    False positives are possible, so follow this with an exact join. See :func:`add_bloom_flag`.
    """
    if fits_broadcast(wanted.select(key)):
        key_hashes_df = wanted.selectExpr(f"xxhash64({key}) AS _hash")
        return facts_df.join(
            key_hashes_df, expr(f"xxhash64({key}) = _hash"), "left_semi"
        )
    return (
        add_bloom_flag(facts_df, wanted, key, "_likely")
        .where("_likely")
        .drop("_likely")
    )


def add_bloom_flag(
    facts_df: DataFrame, wanted: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for all keys in ``wanted`` and a few false positives.

    Equal keys always get the same flag. The Bloom filter is sized from the key count, capped at
    ``MAX_FILTER_BYTES`` and broadcast. If the keys would saturate it, every row is flagged instead.
    """
    required_words = wanted.count() // FILTER_KEYS_PER_WORD + 1
    num_words = min(required_words, MAX_FILTER_BYTES // 8)
    if required_words > 4 * num_words:
        return with_columns(facts_df, **{flag_col: "true"})
    num_rows = math.ceil(num_words / BLOOM_WORDS_PER_ROW)
    word_index_expr = f"pmod(xxhash64({key}), {num_words})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    zero_words_df = wanted.sparkSession.range(num_words).selectExpr("id", "0L")
    bitmasks_df = wanted.selectExpr(
        f"{word_index_expr} AS word", f"{bitmask_expr} AS bits"
    ).union(zero_words_df)
    bloom_df = aggregate(
        aggregate(bitmasks_df, ["word"], bits="bit_or(bits)"),
        [f"word % {num_rows} AS _filter_row"],
        _words="sort_array(collect_list(struct(word, bits))).bits",
    )
    joined_df = facts_df.join(
        broadcast(bloom_df),
        expr(f"{word_index_expr} % {num_rows} = _filter_row"),
        "left",
    )
    flagged_df = with_columns(
        joined_df,
        **{
            flag_col: f"(({bitmask_expr}) & ~_words[int({word_index_expr} DIV {num_rows})]) = 0"
        },
    )
    return flagged_df.drop("_filter_row", "_words")
