import random
import zlib
from collections import Counter, defaultdict

import pytest

from promolens.errors import InputError
from promolens.llm import queries
from promolens.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset, create_df, collect_sorted_rows
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

POINT_SCHEMA = (
    "doc_id BIGINT, size BIGINT, x DOUBLE, y DOUBLE, source STRING, text STRING"
)


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def brute_force_kd_partition(points, num_shards):
    """Return the IDs in each leaf of a k-d tree split closest to the weighted quantiles."""
    if num_shards == 1:
        return [sorted(point[0] for point in points)]
    axis = max(
        (2, 3), key=lambda a: max(p[a] for p in points) - min(p[a] for p in points)
    )
    points = sorted(points, key=lambda point: point[axis])
    target_weight = sum(point[1] for point in points) * (num_shards // 2) / num_shards
    split_index = min(
        range(len(points), 0, -1),
        key=lambda n: abs(sum(p[1] for p in points[:n]) - target_weight),
    )
    return brute_force_kd_partition(
        points[:split_index], num_shards // 2
    ) + brute_force_kd_partition(points[split_index:], num_shards - num_shards // 2)


def test_shards_match_brute_force_kd_partition(spark):
    rng = random.Random(8)
    points = [
        (n, rng.randint(1, 99), rng.random() ** 3, rng.random()) for n in range(300)
    ]
    points += [(300, 1, 0.0, 0.0), (301, 1, 1.0, 1.0)]
    target_bytes = sum(point[1] for point in points) // 5 + 1
    shards = group_by_shard(
        assign_shards(
            create_df(spark, POINT_SCHEMA, points),
            "size",
            ["x", "y"],
            target_bytes=target_bytes,
        )
    )
    assert [
        sorted(row.doc_id for row in shards[n]) for n in range(5)
    ] == brute_force_kd_partition(points, 5)


def test_splits_skewed_source_and_oversized_group_but_not_small_groups(
    spark_without_broadcast,
):
    points = [
        (
            n,
            10,
            None,
            None,
            "hot" if n % 2 else f"s{n % 7}",
            f"t{n // 3}" if n % 3 else "heavy",
        )
        for n in range(1200)
    ]
    points_df = create_df(spark_without_broadcast, POINT_SCHEMA, points)
    shards = group_by_shard(
        assign_shards(points_df, "size", ["source"], group="text", shards=4)
    )
    assert all(abs(len(shards[shard_id]) - 300) <= 2 for shard_id in range(4))
    shards_per_group = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert [text for text, count in shards_per_group.items() if count > 1] == ["heavy"]


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    edge_case_rows = [
        (None,),
        (1, -5, float("nan")),
        (2, 10**12, float("inf")),
        (3, 1, -1e308),
        (4, 1, 1e308),
    ]
    points_df = with_conflicting_columns(
        create_df(spark, POINT_SCHEMA, edge_case_rows * 2)
    )
    assigned_df = assign_shards(points_df, "size", ["x", "y", "source"], shards=3)
    assert assigned_df.columns == [*points_df.columns, "shard", "slot"]
    assert group_by_shard(assigned_df).keys() <= {0, 1, 2}
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard", "slot"
    )
    assert written_rows == collect_sorted_rows(assigned_df, "doc_id", "shard", "slot")
    assert len(written_rows) == 10


def test_empty_input_has_no_shards_and_missing_target_raises(spark):
    assert (
        collect_sorted_rows(
            assign_shards(create_df(spark, POINT_SCHEMA, []), "size", ["x"], shards=2)
        )
        == []
    )
    with pytest.raises(InputError, match="either target_bytes or shards"):
        assign_shards(create_df(spark, POINT_SCHEMA, []), "size", ["x"])


def test_sample_shards_are_balanced_by_byte_size(spark, sample_dir):
    shards = group_by_shard(queries.shard_placement(spark, sample_dir))
    texts = run_duckdb_query("SELECT doc_id, encode(text) FROM documents", sample_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert to_multiset(
        row[:4] for shard_rows in shards.values() for row in shard_rows
    ) == to_multiset(expected)
    shard_sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(8)]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        size for _, size, _, _ in expected
    )
