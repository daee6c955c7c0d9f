import hashlib
from collections import defaultdict

import pytest

from promolens.llm import queries
from promolens.llm.exact_dedup import (
    Directory,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import to_multiset, collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    text_of,
    with_conflicting_columns,
)


def brute_force_exact_dedup(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def build_skewed_rows():
    """Build rows where a third share one text and many of the rest are duplicate pairs."""
    return [(n, text_of(n // 4 if n % 3 else "hot", 20)) for n in range(600)]


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory.fitted([1, 1, 1, 1, 9, 2, 2, 2], capacity=4)
    assert directory.depth == 3
    assert directory.local_depths == [1, 1, 1, 1, 3, 3, 2, 2]
    assert directory.buckets() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert Directory.fitted([1, 1, 1, 1], capacity=4).buckets() == [0]


@pytest.mark.parametrize("key_bits", [64, 4])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark_without_broadcast, key_bits
):
    docs = build_skewed_rows() + build_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_documents_df(spark_without_broadcast, docs)
    )
    index = build_index(docs_df, bucket_bytes=200_000, key_bits=key_bits)
    assert to_multiset(
        find_exact_duplicates(index).drop("identity").collect()
    ) == to_multiset(brute_force_exact_dedup(docs))
    assert (collect_sorted_rows(index.chains, "link")[-1] > (1,)) == (key_bits == 4)


def test_index_spreads_hot_key_across_buckets_and_omits_unique_content(spark, tmp_path):
    index = build_index(
        create_documents_df(spark, build_skewed_rows()),
        str(tmp_path / "index"),
        bucket_bytes=20_000,
    )
    chain_sizes_df = index.chains.selectExpr(
        "bucket", "input_file_name() AS file", "size(members) AS n"
    )
    bucket_sizes = collect_sorted_rows(
        chain_sizes_df.groupBy("bucket", "file").sum("n")
    )
    assert len(bucket_sizes) == len({bucket for bucket, _, _ in bucket_sizes}) > 4
    assert max(size for _, _, size in bucket_sizes) < 150
    directory_df = spark.read.parquet(str(tmp_path / "index/directory"))
    assert collect_sorted_rows(directory_df) == list(
        enumerate(index.directory.buckets())
    )

    unique_docs_index = build_index(
        create_documents_df(spark, [(n, text_of(n, 20)) for n in range(50)])
    )
    assert unique_docs_index.chains.where("content IS NOT NULL").isEmpty()


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = [
        (1, "Ab"),
        (2, "aB"),
        (2, "aB"),
        (3, None),
        (4, ""),
        (None, "ab"),
        (None, "é"),
        (5, "É"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "é"),
        (2, "aB"),
        (4, ""),
        (5, "É"),
    ]


def test_sample_results_match_reference_sql(spark, sample_dir):
    actual = queries.exact_copy_groups(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        run_duckdb_query(queries.EXACT_COPY_GROUPS_SQL, sample_dir)
    )
    assert not all(row.kept for row in actual)
