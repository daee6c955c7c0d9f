import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.core.frames import with_columns
from promolens.errors import InputError
from promolens.llm import token_counts
from promolens.llm.token_counts import (
    CountTree,
    apply_edits,
    attach_edits,
    count_leaf_tokens,
    count_tokens,
    edit_texts,
)
from promolens.llm.tokenizing import SegmentEncoder, read_tokenizer
from tests.helpers import to_multiset, create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    text_of,
    token_ids,
    with_conflicting_columns,
)

WHITESPACE_CHARS = (
    " \n\t\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{MONGOLIAN VOWEL SEPARATOR}"
)
TEXT_FRAGMENTS = [
    *"ab1 .,'!é漢😀",
    *WHITESPACE_CHARS,
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
EDITS_SCHEMA = "edits ARRAY<STRUCT<start: INT, length: INT, replacement: STRING>>"


@pytest.fixture(scope="module")
def encoder():
    return SegmentEncoder(read_tokenizer())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_segment_encoder_matches_tokenizer_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    offsets = encoded.tokens_before[encoded.bounds]
    assert [
        encoded.ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [*map(token_ids, texts)]


def test_invalid_utf8_is_encoded_as_replacement_character(encoder):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_utf8 = pa.array([b"ab \xff c"]).view(pa.string())
    assert encoder.encode(invalid_utf8).ids.tolist() == token_ids(
        "ab \N{REPLACEMENT CHARACTER} c"
    )


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(InputError, match="not a plain byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_random_edits_preserve_count_tree_invariants(encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_BYTES", 4)
    rng = random.Random(5)

    def generate_random_text(*lengths):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(lengths)))

    texts = [generate_random_text(0, 3, 40) for _ in range(80)]
    trees = list(map(CountTree.over, count_leaf_tokens(encoder, texts)))
    for _ in range(15):
        edits, expected = [[] for _ in texts], list(texts)
        for row in rng.choices(range(len(texts)), k=120):
            start = rng.randint(0, len(expected[row]))
            length = rng.choice([0, 1, 2, 60])
            replacement = generate_random_text(0, 1, 2, 30)
            edits[row].append(
                {"start": start, "length": length, "replacement": replacement}
            )
            expected[row] = (
                expected[row][:start] + replacement + expected[row][start + length :]
            )
        edit_texts(encoder, texts, trees, edits)
        assert texts == expected
        assert [tree.n_tokens for tree in trees] == [
            len(token_ids(text)) for text in texts
        ]
        for sums in (sums for tree in trees for sums in (tree.chars, tree.tokens)):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_counts_edge_case_rows_and_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, build_edge_case_rows())
    )
    counted_df = count_tokens(with_columns(docs_df, N_TOKENS="'stale'"))
    assert counted_df.columns == [*docs_df.columns, "n_tokens", "token_tree"]
    expected = [
        (doc_id, len(token_ids(text))) for doc_id, text in build_edge_case_rows()
    ]
    assert to_multiset(
        collect_sorted_rows(counted_df, "doc_id", "n_tokens")
    ) == to_multiset(expected)


def test_persisted_tree_reencodes_only_the_edited_region(spark, tmp_path):
    text = text_of("edited", 20_000)
    count_tokens(create_documents_df(spark, [(1, text)])).write.parquet(
        str(tmp_path / "counted")
    )
    edit_expr = (
        "array(struct(50000 AS start, 7 AS length, ' new words' AS replacement))"
    )
    edited_df = spark.read.parquet(str(tmp_path / "counted"))
    for _ in range(2):
        edited_df = apply_edits(with_columns(edited_df, edits=edit_expr))
        text = text[:50_000] + " new words" + text[50_007:]
    [(actual_text, n_tokens, encoded_chars)] = collect_sorted_rows(
        edited_df, "text", "n_tokens", "encoded_chars"
    )
    assert (actual_text, n_tokens) == (text, len(token_ids(text)))
    assert encoded_chars < 3 * token_counts.LEAF_BYTES
    assert "Exchange" not in get_physical_plan(edited_df)


def test_edits_are_applied_in_step_order(spark):
    edit_rows = [
        (1, 2, 0, 3, "A"),
        (1, 1, 0, 0, "The "),
        (None, 1, 0, 9, ""),
        (3, 1, 0, 9, ""),
    ]
    edits_df = create_df(
        spark,
        "doc_id BIGINT, step INT, start INT, length INT, replacement STRING",
        edit_rows,
    )
    counted_df = count_tokens(
        create_documents_df(spark, [(1, "cat"), (2, "dog"), (None, "owl")])
    )
    edited_df = apply_edits(attach_edits(counted_df, edits_df))
    assert collect_sorted_rows(edited_df, "text", "n_tokens") == [
        ("A cat", 2),
        ("dog", 1),
        ("owl", 1),
    ]


def test_invalid_edits_are_clamped_or_ignored_and_missing_trees_are_rebuilt(spark):
    cases = [
        (1, "a b c", [(-4, 1, "X"), (99, 5, "!")], "X b c!"),
        (2, "a b c", [None, (None, 1, "X"), (1, None, None), (1, -3, "")], "a b c"),
        (3, None, [(0, 0, "from nothing")], "from nothing"),
        (4, "all goes", [(0, 99, None)], ""),
        (5, "no edits", None, "no edits"),
        (6, "no tree", [(0, 2, "a")], "a tree"),
    ]
    docs_df = create_df(
        spark,
        f"doc_id BIGINT, text STRING, {EDITS_SCHEMA}",
        [case[:3] for case in cases],
    )
    counted_df = with_columns(
        count_tokens(docs_df), token_tree="if(doc_id = 6, NULL, token_tree)"
    )
    expected = [(case[0], case[3], len(token_ids(case[3]))) for case in cases]
    assert (
        collect_sorted_rows(apply_edits(counted_df), "doc_id", "text", "n_tokens")
        == expected
    )
    assert (
        collect_sorted_rows(apply_edits(count_tokens(docs_df.where("doc_id < 0"))))
        == []
    )
