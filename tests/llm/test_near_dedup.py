import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from promolens.llm import near_dedup, queries
from promolens.llm.minhash import MinHash
from promolens.llm.near_dedup import (
    BLOCK_BYTES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import to_multiset, collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    text_of,
    with_conflicting_columns,
    words_of,
)


def shingles(text):
    words = words_of(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(docs, threshold_percent):
    shingle_sets = [shingles(text) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    for (doc_id, _), doc_shingles, component in zip(docs, shingle_sets, components):
        min_id = min(
            (docs[i][0] for i in component if docs[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


def build_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def build_near_threshold_rows():
    """Build a cluster straddling the similarity threshold, a transitive chain and boundary pairs."""
    rng = random.Random(2)
    base_words = generate_text("crowd", 110)
    cluster = []
    for _ in range(150):
        words = list(base_words)
        for position in rng.sample(range(5, 110, 10), rng.randint(1, 4)):
            words[position] = rng.choice(["this", "that"])
        cluster.append(" ".join(words))
    chain = [build_numbered_words(6 * step, 6 * step + 104) for step in range(25)]
    at_threshold = [build_numbered_words(1000, 1104), build_numbered_words(1000, 1089)]
    below_threshold = [
        build_numbered_words(2000, 2104),
        build_numbered_words(2000, 2088),
    ]
    texts = (
        cluster
        + chain
        + at_threshold
        + below_threshold
        + [text_of(n, 40) for n in range(30)]
    )
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash, errors = MinHash(bits=bits), []
    for pair_index in range(60):
        start, shift = 1000 * pair_index, 3 * pair_index
        texts = [
            build_numbered_words(start, start + 204),
            build_numbered_words(start + shift, start + shift + 204),
        ]
        signatures = minhash.pack(
            minhash.minima(*minhash.shingle_sets(pa.array(texts)))
        )
        errors.append(
            minhash.estimate(signatures[0], signatures[1:])[0]
            - (200 - shift) / (200 + shift)
        )
    assert signatures[0].nbytes == 256 * bits // 8
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.08


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 30_000])
def test_connected_components_match_brute_force(spark_without_broadcast, block_bytes):
    docs = build_near_threshold_rows() + build_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_documents_df(spark_without_broadcast, docs)
    )
    actual = (
        find_near_duplicates(docs_df, MinHash(percent=85), block_bytes)
        .drop("identity")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(docs, 85))


def test_near_misses_in_large_bucket_are_compared_only_with_short_documents(
    spark, monkeypatch
):
    template = generate_text("template", 150)

    def fill_template(doc_id):
        words = list(template)
        for position in random.Random(doc_id).sample(range(5, 130, 10), 3):
            words[position] = f"own{doc_id}at{position}"
        return words

    # No two variants are near-duplicates, but each one with a unique suffix matches the prefix-only document.
    docs = [(doc_id, " ".join(fill_template(doc_id))) for doc_id in range(300)]
    docs += [
        (300 + n, " ".join(template[:135] + generate_text(f"ending {n}", 15)))
        for n in range(20)
    ]
    docs.append((320, " ".join(template[:135])))

    probe_counts = []
    original_tiles = near_dedup._tiles

    def spy_tiles(members_df, block_bytes):
        probe_counts.append(members_df.where("asks").select("node").distinct().count())
        return original_tiles(members_df, block_bytes)

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    actual_df = find_near_duplicates(
        create_documents_df(spark, docs), MinHash(percent=85), 30_000
    ).drop("identity")
    expected = list(brute_force_near_dedup(docs, 85))
    assert to_multiset(actual_df.collect()) == to_multiset(expected)
    assert sum(not is_kept for *_, is_kept in expected) == 20
    assert probe_counts == [1]


def test_dedup_keeps_one_row_with_min_id_per_group(spark):
    text = text_of("base", 60)
    docs = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, None),
        (5, " "),
        (6, "other"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [(2,), (4,), (5,), (6,)]


def test_sample_results_match_reference_sql(spark, sample_dir):
    actual = queries.near_copy_groups(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        run_duckdb_query(queries.NEAR_COPY_GROUPS_SQL, sample_dir)
    )
    assert not all(row.kept for row in actual)
