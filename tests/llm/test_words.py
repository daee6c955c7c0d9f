import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm.words import TokenizedTexts, distinct_per_text, iter_row_slices
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    " ",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\x00",
    "a" * 8,
    "b" * 31,
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_splits_on_ascii_whitespace_and_rejoins_words(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts], pa.string())[1:])
    joined = tokenized.joined(np.arange(len(tokenized)), tokenized.counts)
    assert joined.to_pylist() == [" ".join(words_of(text)) for text in texts]


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    expected = [
        [
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    hashes, counts = TokenizedTexts(pa.array(texts, pa.string())).shingles(shingle_size)
    assert counts.tolist() == list(map(len, expected))
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))
    assert distinct_per_text(hashes, counts)[1].tolist() == [
        len(set(text_shingles)) for text_shingles in expected
    ]


def test_row_slices_cover_all_rows_and_stay_near_size_limit():
    texts = pa.array(["x" * 700, None, "x" * 9000, "", *["x" * 700] * 20])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_row_slices(texts, 2000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert max(sum(len(text or "") for text in batch[1:]) for batch in batches) <= 2000
