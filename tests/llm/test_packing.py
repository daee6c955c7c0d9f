import zlib
from collections import defaultdict

import numpy as np
import pytest

from promolens.llm import queries
from promolens.llm.packing import assemble_sequences, pack_documents
from tests.helpers import to_multiset, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    token_ids,
    with_conflicting_columns,
)

END = 1


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_sequences_concatenate_all_documents(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, build_edge_case_rows(), partitions=5)
    )
    segments_df = pack_documents(docs_df, END, sequence_length=500)
    sequences = collect_sorted_rows(
        assemble_sequences(segments_df, pad_id=0, sequence_length=500)
    )
    assert [sequence[0] for sequence in sequences] == list(range(len(sequences)))
    assert {sequence[1] for sequence in sequences[:-1]} == {500}

    unpacked = []
    for _, _, boundaries, packed in sequences:
        ids = unpack_token_ids(packed)
        for offset, length, doc_id, start in boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (doc_id, start) == (unpacked[-1][0], len(unpacked[-1][1]))
            unpacked[-1][1].extend(ids[offset : offset + length])
    expected = [
        (doc_id, *token_ids(text), END) for doc_id, text in build_edge_case_rows()
    ]
    assert to_multiset((doc_id, *ids) for doc_id, ids in unpacked) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "count, expected", [(0, []), (4, [[END] * 4]), (5, [[END] * 5 + [9] * 3])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, expected):
    segments_df = pack_documents(
        create_documents_df(spark, [(n, "") for n in range(count)]), END, 8
    )
    assert [
        unpack_token_ids(ids)
        for (ids,) in collect_sorted_rows(assemble_sequences(segments_df, 9, 8), "ids")
    ] == expected


def test_sample_segment_checksums_match_token_ids(spark, sample_dir):
    docs = run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir)
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), END], "<u4") for doc_id, text in docs
    }
    segments = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, tokens_consumed = 0, defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in segments:
        assert (sequence_id, offset) == divmod(position, 2048)
        assert (start, doc_tokens) == (tokens_consumed[doc_id], len(ids_by_doc[doc_id]))
        assert 0 < length <= 2048 - offset
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        position += length
        tokens_consumed[doc_id] += length
    assert tokens_consumed == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
