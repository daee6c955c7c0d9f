"""Pack documents into training sequences by concatenating all tokens and splitting at a fixed length.

The first pass tokenizes each partition and records every document's offset within it. Prefix sums
over the partition totals convert these to global offsets in the token stream, which the second
pass splits into sequences. No tokens are shuffled before :func:`assemble_sequences`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from promolens.core.frames import aggregate, create_literal_df, with_columns
from promolens.core.scratch import materialize
from promolens.errors import InputError
from promolens.llm.rows import DOC_ID, TEXT
from promolens.llm.tasks import prepare_workers
from promolens.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, make_encoder_factory
from promolens.llm.words import build_binary_array, iter_row_slices

SEQUENCE_LENGTH = 2048

_ID_BYTES = ID_TYPE.itemsize
_ENCODED_SCHEMA = (
    "doc_id BIGINT, part INT, local_offset BIGINT, doc_tokens BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one boundary record for each document segment in a sequence.

    A segment holds ``length`` of the ``doc_tokens`` token ids of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian unsigned
    32-bit integers. The order of ``docs`` is preserved, and every sequence but the last is full.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. A long
    text spans as many sequences as it needs. Duplicate rows and rows with a null id are packed like
    any other, and other columns are ignored.
    """
    if sequence_length < 1:
        raise InputError("sequence_length must be positive")
    encoded = materialize(_tokenize_documents(docs, end_id, tokenizer_path), "encoded")
    with_offsets = with_columns(
        encoded.join(broadcast(_partition_offsets(encoded)), "part"),
        first="part_offset + local_offset",
    )
    start_expr = f"greatest(sequence_id * {sequence_length} - first, 0)"
    length_expr = f"least((sequence_id + 1) * {sequence_length} - first, doc_tokens) - {start_expr}"
    sequence_range = (
        f"first DIV {sequence_length}, (first + doc_tokens - 1) DIV {sequence_length}"
    )
    segments = with_columns(
        with_offsets, sequence_id=f"explode(sequence({sequence_range}))"
    )
    return with_columns(segments, start=start_expr, length=length_expr).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        f"(first + start) % {sequence_length} AS offset",
        f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, boundaries, ids)`` from the output of :func:`pack_documents`.

    A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """
    sequences = aggregate(
        segments,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, length, doc_id, start, ids)))",
    )
    pad_count_expr = (
        f"if(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(pieces, p -> struct(p.offset, p.length, p.doc_id, p.start)) AS boundaries",
        f"""unhex(concat_ws('', transform(pieces, p -> hex(p.ids)), repeat('{pad_hex}', {pad_count_expr})))
            AS ids""",
    )


def _tokenize_documents(
    docs: DataFrame, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    """Return each document's token ids and its token offset within its partition."""
    prepare_workers(docs.sparkSession)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], ENCODING_SLICE_BYTES):
                encoded = get_encoder().encode(batch["text"][row_slice])
                token_bounds = encoded.tokens_before[encoded.bounds]
                ids = np.insert(encoded.ids, token_bounds[1:], end_id)
                doc_offsets = token_bounds + np.arange(len(token_bounds))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": np.full(len(token_bounds) - 1, partition_id, np.int32),
                        "local_offset": tokens_written + doc_offsets[:-1],
                        "doc_tokens": np.diff(doc_offsets),
                        "ids": build_binary_array(ids, doc_offsets * _ID_BYTES).cast(
                            pa.binary()
                        ),
                    }
                )
                tokens_written += len(ids)

    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's global token offset, collecting one small row per first-pass task."""
    offsets, total = [], 0
    for partition_id, n_tokens in sorted(
        aggregate(encoded, ["part"], tokens="sum(doc_tokens)").collect()
    ):
        offsets.append({"part": partition_id, "part_offset": total})
        total += n_tokens
    return create_literal_df(
        encoded.sparkSession, offsets, "part INT, part_offset BIGINT"
    )
