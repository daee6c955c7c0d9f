"""Byte-level BPE encoding that tokenizes each distinct text segment once and caches the result.

A byte-level tokenizer splits text into pre-tokens and never merges across them. Regardless of
context, a pre-token ends where whitespace begins, and between a letter or digit and a comma or
period. The *segments* between these boundaries can be encoded separately, cached and concatenated.
"""

import json
import os
import threading
import time
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from promolens.errors import InputError
from promolens.llm.words import (
    WHITESPACE,
    build_binary_array,
    flatten_bytes,
    prefix_sums,
    decode_strings,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 2 << 20
CACHE_BYTES = 64 << 20
IDLE_TIMEOUT_SECONDS = 5

_CACHE_ENTRY_BYTES = 140
_SEGMENTS_PER_TEXT = 128

# Byte class flags. A boundary occurs where a byte's left flags overlap the next byte's right flags.
_BEFORE_SPACE, _BEFORE_STOP = 1, 2
_LEFT_BOUNDARY_FLAGS = bytes(
    _BEFORE_SPACE * (byte not in WHITESPACE) | _BEFORE_STOP * bytes([byte]).isalnum()
    for byte in range(256)
)
_RIGHT_BOUNDARY_FLAGS = bytes(
    _BEFORE_SPACE * (byte in WHITESPACE) | _BEFORE_STOP * (byte in b".,")
    for byte in range(256)
)

# Non-ASCII whitespace (e.g. no-break space): 2- or 3-byte UTF-8 sequences as big-endian integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()
]


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts. Segment ``s`` is ``data[cuts[s]:cuts[s + 1]]``, with ids
    ``ids[tokens_before[s]:tokens_before[s + 1]]``. Text ``t`` starts at segment ``bounds[t]``.
    """

    data: bytes
    cuts: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    tokens_before: np.ndarray


def find_segment_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all segment boundaries in the texts delimited by ``offsets``."""
    left_flags, right_flags = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_LEFT_BOUNDARY_FLAGS, _RIGHT_BOUNDARY_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = left_flags[:-1] & right_flags[1:]
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    multibyte_boundaries = np.flatnonzero(is_boundary & (padded[2:] > 127))
    last_three_bytes = sum(
        padded[multibyte_boundaries + i].astype(np.int64) << 8 * (2 - i)
        for i in range(3)
    )
    follows_space = np.isin(last_three_bytes, _MULTIBYTE_SPACES) | np.isin(
        last_three_bytes & 0xFFFF, _MULTIBYTE_SPACES
    )
    is_boundary[multibyte_boundaries[follows_space]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Faster, caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, definition: str, memory_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary uses one character per byte, whereas added tokens are plain text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._known: dict[bytes, bytes] = {}
        self._free_bytes = memory_bytes
        self.last_used = time.monotonic()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        self.last_used = time.monotonic()
        data, offsets = flatten_bytes(_to_valid_utf8(texts))
        boundaries = find_segment_boundaries(data, offsets)
        segments = build_binary_array(data, boundaries).dictionary_encode()
        distinct_segment_ids = self._ids_of(_to_bytes_list(segments.dictionary))
        ids, id_offsets = flatten_bytes(
            pa.array(distinct_segment_ids, pa.large_binary()).take(segments.indices)
        )
        return EncodedBatch(
            data=data,
            cuts=boundaries,
            bounds=np.searchsorted(boundaries, offsets),
            ids=np.frombuffer(ids, ID_TYPE),
            tokens_before=id_offsets // ID_TYPE.itemsize,
        )

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        segment_ids = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(segment_ids) if ids is None]
        new_segments = [segments[i] for i in cache_misses]
        new_ids = self._tokenize(new_segments)
        for i, ids in zip(cache_misses, new_ids):
            segment_ids[i] = ids
        # Frequent segments appear early, so stop adding to a full cache instead of evicting.
        if self._free_bytes > 0:
            self._known.update(zip(new_segments, new_ids))
            self._free_bytes -= _CACHE_ENTRY_BYTES * len(cache_misses) + sum(
                map(len, new_segments + new_ids)
            )
        return segment_ids

    def _tokenize(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids, batching adjacent segments that meet at a boundary."""
        data, offsets = flatten_bytes(pa.array(segments, pa.large_binary()))
        split_mask = ~np.isin(offsets, find_segment_boundaries(data, offsets[:0]))
        split_mask[::_SEGMENTS_PER_TEXT] = True
        ids = []
        for start, stop in pairwise(offsets[split_mask].tolist()):
            text = data[start:stop].decode()
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, ID_TYPE)
        token_offsets = np.searchsorted(prefix_sums(self._token_bytes[ids]), offsets)
        return _to_bytes_list(build_binary_array(ids, token_offsets * ID_TYPE.itemsize))


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _to_valid_utf8(texts: pa.Array) -> pa.Array:
    """Sanitize invalid UTF-8, which Spark allows in strings but the tokenizer rejects."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(decode_strings(texts), pa.large_string())
    return texts


def read_tokenizer(path: str | None = None) -> str:
    """Return a tokenizer's JSON definition, raising if it does not support per-segment encoding.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(_spans_segments, config.get("added_tokens", [])))
    ):
        raise InputError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _spans_segments(added_token: dict) -> bool:
    content = added_token["content"].encode()
    boundaries = find_segment_boundaries(content, np.array([0, len(content)]))
    return len(boundaries) > 2 or any(
        added_token[key] for key in ("lstrip", "rstrip", "single_word")
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, memory_bytes: int) -> SegmentEncoder:
    """Return this worker's cached encoder. Workers outlive jobs, so evict it when idle to free memory."""
    encoder = SegmentEncoder(definition, memory_bytes)

    def release_when_idle() -> None:
        while time.monotonic() - encoder.last_used < IDLE_TIMEOUT_SECONDS:
            time.sleep(1)
        _get_worker_encoder.cache_clear()

    threading.Thread(target=release_when_idle, daemon=True).start()
    return encoder


def make_encoder_factory(
    spark: SparkSession, path: str | None, memory_bytes: int = CACHE_BYTES
) -> Callable[[], SegmentEncoder]:
    """Return a function that gets the current worker's encoder.

    The tokenizer definition is broadcast, so executors do not need a copy of the file.
    """
    broadcast_definition = spark.sparkContext.broadcast(read_tokenizer(path))
    return lambda: _get_worker_encoder(broadcast_definition.value, memory_bytes)
