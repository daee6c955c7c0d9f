import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from promolens.llm import queries
from promolens.llm.decontamination import (
    BLOCK_SHINGLES,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from promolens.llm.simhash import HammingIndex, compute_fingerprints
from tests.helpers import to_multiset, create_df, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    text_of,
    with_conflicting_columns,
)


def create_benchmark_df(spark, texts):
    return create_df(spark, "item_id BIGINT, text STRING", list(enumerate(texts)))


def brute_force_decontaminate(docs, items):
    """Compare each item with every same-length window of each document, or all of a shorter one."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    item_frequency = Counter(
        shingle for item in items for shingle in count_shingles(tokenize(item))
    )

    def total_weight(counts):
        return sum(
            n * round(16 / (1 + math.log(item_frequency[s] or 1)))
            for s, n in counts.items()
        )

    for doc_id, text in docs:
        words = tokenize(text)
        for item_id, item in enumerate(map(tokenize, items)):
            item_shingles = count_shingles(item)
            window_size = min(len(item), len(words))
            windows = [
                count_shingles(words[i : i + window_size])
                for i in range(len(words) - window_size + 1)
            ]
            scores = [
                total_weight(item_shingles & window)
                / total_weight(item_shingles | window)
                for window in windows
            ]
            if item and max(scores, default=0) >= 0.8:
                yield doc_id, item_id, max(scores), scores.index(
                    max(scores)
                ), window_size


@pytest.mark.parametrize("radius", [0, 5, 6, 17])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flipped_bits = [rng.permutation(64)[: radius + i % 2] for i in range(300)]
    probes = fingerprints ^ np.array(
        [sum(1 << int(bit) for bit in bits) for bits in flipped_bits], np.uint64
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(probes), expected)
    assert len(expected[0]) >= 150


def test_sliding_fingerprint_matches_weighted_simhash_of_window():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 90, np.uint64)
    weights = rng.integers(1, 17, 90, np.int8)
    starts = np.array([3, 4, 9, 60, 80])
    for start, fingerprint in zip(
        starts, compute_fingerprints(hashes, weights, starts, 10)
    ):
        window = list(
            zip(
                hashes[start : start + 10].tolist(),
                weights[start : start + 10].tolist(),
            )
        )
        votes = [sum(w if h >> bit & 1 else -w for h, w in window) for bit in range(64)]
        assert fingerprint == sum(1 << bit for bit in range(64) if votes[bit] > 0)


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 400])
def test_detection_of_copied_and_edited_items_matches_brute_force(
    spark, block_shingles
):
    rng = random.Random(4)
    prompt = "read the question and choose the best answer"
    items = [text_of(f"item {n}", 15 + 9 * n) for n in range(9)]
    items += [f"{prompt} {text_of(f'asked {n}', 30)}" for n in range(3)]
    items += ["just three words", "?", None]
    docs = [
        (100, prompt),
        (101, items[0][:40]),
        (102, items[0][40:]),
        (103, "just three"),
    ]
    for doc_id in range(52):
        words = items[doc_id % 13].split()
        for _ in range(doc_id // 13):
            replacement = rng.choice(["", "so", "so so"])
            words[rng.choice([0, -1, rng.randrange(len(words))])] = replacement
        injected = rng.choice([" ", ", ", "\n", " — "]).join(words)
        filler = [
            " ".join(generate_text(rng.random(), rng.choice([0, 25]))) for _ in range(2)
        ]
        docs.append(
            (
                doc_id,
                f"{filler[0]} “{rng.choice([injected, injected.upper()])}” {filler[1]}",
            )
        )

    matches_df = find_benchmark_items(
        create_documents_df(spark, docs, 1),
        create_benchmark_df(spark, items),
        block_shingles=block_shingles,
    )
    expected = list(brute_force_decontaminate(docs, items))
    assert to_multiset(matches_df.drop("identity").collect()) == to_multiset(expected)
    assert 10 < sum(match[2] < 1 for match in expected) < len(expected) < 52


def test_detects_document_that_is_a_truncated_item(spark):
    prompt = text_of("prompt", 20)
    items = [
        text_of("long item", 54),
        *(f"{prompt} {text_of(n, 40)}" for n in range(8)),
    ]
    words = items[0].split()
    docs = [
        (trim, " ".join(words[trim // 2 : 54 - (trim + 1) // 2]))
        for trim in (1, 4, 8, 11, 52)
    ]
    # Common shingles are down-weighted, so a question without its prompt still scores 576/720.
    docs += [
        (100, text_of(3, 40)),
        (101, items[4].split(maxsplit=16)[-1]),
        (102, prompt),
    ]
    matches_df = find_benchmark_items(
        create_documents_df(spark, docs, 1), create_benchmark_df(spark, items)
    )
    assert to_multiset(matches_df.drop("identity").collect()) == to_multiset(
        brute_force_decontaminate(docs, items)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (1, 0),
        (4, 0),
        (8, 0),
        (100, 4),
        (101, 4),
    ]


def test_keeps_edge_case_rows_and_detects_item_at_end_of_long_text(spark):
    item = text_of("leak", 20)
    contaminated_rows = [
        (1, f"{text_of('filler', 250_000)} {item}"),
        (2, item),
        (2, item),
        (None, item),
        (-8, item),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, build_edge_case_rows() + contaminated_rows)
    )
    benchmark_df = create_benchmark_df(spark, [None, "", item, item])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(collect_sorted_rows(clean_df, "doc_id", "text")) == to_multiset(
        build_edge_case_rows()
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df).where("contaminated")
    assert collect_sorted_rows(flagged_df, "n_items", "similarity", "item_id") == [
        (2, 1.0, 2)
    ] * len(contaminated_rows)


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(1, "some text")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flagged_df) == [(1, "some text", False, 0, 0.0, None)]


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample_dir):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged_df = queries.benchmark_contamination(spark, sample_dir).where(
        "contaminated"
    )
    assert (
        collect_sorted_rows(flagged_df, "doc_id")
        == sorted(run_duckdb_query(reference_sql, sample_dir))
        != []
    )
