import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm import passages, queries
from promolens.llm.substring_dedup import ANCHORS_PER_SHARD, remove_repeated_passages
from promolens.llm.words import TokenizedTexts
from tests.helpers import to_multiset, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def find_removed_positions(docs, window_size):
    """Yield each document's words and the positions that deduplication should remove."""
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for pos in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(
                tuple(words[pos : pos + window_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_by_window[tuple(words[pos : pos + window_size])] < doc_id
        ]
        yield words, {
            pos + offset for pos in duplicate_starts for offset in range(window_size)
        }


def generate_overlapping_docs(count):
    """Yield documents that mix slices of shared passages, repeated-word runs and random words."""
    rng = random.Random(9)
    shared_passages = [generate_text(f"passage {n}", 60) for n in range(4)] + [
        ["la"] * 60,
        ["a", "b"] * 30,
    ]
    for doc_id in rng.sample(range(1000), count):
        words = list(shared_passages[0]) if doc_id % 3 == 0 else []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(50)
            words += generate_text(rng.random(), rng.randint(0, 15))
            words += rng.choice(shared_passages)[
                start : start + rng.choice([11, 12, 13, 14, 40])
            ]
        yield doc_id, "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in words
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "aa", "é"]), min_size=3, max_size=14), min_size=1
    )
)
def test_automaton_finds_all_windows_seen_in_earlier_documents(word_lists):
    docs = [(i // 2 * 3 % 5, " ".join(words)) for i, words in enumerate(word_lists)]
    tokenized = TokenizedTexts(pa.array([text for _, text in docs]))
    doc_ids = np.array([n for n, _ in docs])
    repeated_passages, first_doc_ids = passages.WindowIndex(
        tokenized, doc_ids, 3
    ).recurring_passages()
    actual = [set() for _ in docs]
    for occurrences in passages.locate(repeated_passages, tokenized):
        for passage_index, start, stop in zip(*occurrences):
            row = tokenized.text_of(start)
            if doc_ids[row] > first_doc_ids[passage_index]:
                actual[row].update(
                    range(start - tokenized.bounds[row], stop - tokenized.bounds[row])
                )
    assert actual == [positions for _, positions in find_removed_positions(docs, 3)]


def test_locates_all_passages_when_automaton_size_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 300)
    batches = list(
        passages.locate(
            pa.array(["a b", "b c", "x y", "c"]),
            TokenizedTexts(pa.array(["a b c", "bc"])),
        )
    )
    assert len(batches) > 2
    assert sorted(match for batch in batches for match in zip(*batch)) == [
        (0, 0, 2),
        (1, 1, 3),
        (3, 2, 3),
    ]


@pytest.mark.parametrize("shard_anchors", [ANCHORS_PER_SHARD, 100])
def test_dedup_matches_brute_force_for_normal_and_oversized_shards(
    spark_without_broadcast, shard_anchors
):
    docs = [*generate_overlapping_docs(120), *build_edge_case_rows()]
    docs += [(None, docs[0][1]), docs[1], (2**41, "start " + docs[131][1][-900:])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark_without_broadcast, docs)
    )
    result_df = remove_repeated_passages(docs_df, shard_anchors=shard_anchors)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns

    expected = [
        (
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(w for pos, w in enumerate(words) if pos not in removed_positions),
            *sorted(removed_positions),
        )
        for (doc_id, _), (words, removed_positions) in zip(
            docs, find_removed_positions(docs, 13)
        )
    ]
    result_rows = result_df.select(
        "doc_id", "n_words", "n_removed", "kept_text", "removed_spans"
    ).collect()
    actual = [
        (*row[:4], *(pos for span in row.removed_spans for pos in range(*span)))
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_corpus_has_no_full_window(spark, docs):
    result_df = remove_repeated_passages(create_documents_df(spark, docs))
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == [
        (doc_id, text or "") for doc_id, text in docs
    ]


def test_sample_dedup_matches_reference_sql(spark, sample_dir):
    actual = queries.repeated_passage_removal(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        run_duckdb_query(queries.REPEATED_PASSAGE_REMOVAL_SQL, sample_dir)
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)
