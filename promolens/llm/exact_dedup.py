"""Exact deduplication with an extendible hash index on shared storage, using only Spark built-ins.

1. The first scan sums the bytes per hash key.
2. The directory starts with one bucket. Buckets over capacity split on their next address bit, and
   the directory doubles whenever a bucket's local depth would exceed the global depth.
3. The second scan repartitions rows by bucket. Each task compares the bytes of rows with the same
   key, chains hash collisions, and writes its buckets to the index. A text is shuffled only if its
   key may occur more than once.
4. The rows to keep are determined from the collision chains.

A hot key that is too large for one bucket is salted across overflow pages, each addressed and
assigned to a task independently. Only one copy of each text per page is compared across pages.
"""

import math
import string
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from promolens.core.frames import aggregate, with_columns, with_columns_evaluated_once
from promolens.core.scratch import materialize_with_metrics, new_scratch_path
from promolens.core.skew import add_bloom_flag, lookup_join
from promolens.functions.sql import complex_literal
from promolens.llm.rows import IDENTITY, TEXT, filter_kept_rows

BUCKET_BYTES = 32 << 20
MAX_DEPTH = 20
ASCII_LOWER_CASE = (
    f"translate({TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

_ENTRY_BYTES = 128
_PAGES_PER_BUCKET = 16
_ADDRESS = "if(page = 0, key, xxhash64(key, page))"


class Directory:
    """Extendible hashing directory that maps a slot (the first ``depth`` address bits) to a bucket.

    A bucket of local depth ``d`` holds all addresses with the same ``d``-bit prefix, which is a
    contiguous range of slots. There are at most ``2 ** MAX_DEPTH`` slots.
    """

    def __init__(self) -> None:
        self.depth = 0
        self.local_depths = [0]

    @classmethod
    def fitted(cls, range_bytes: list[int], capacity: int) -> "Directory":
        """Build a directory, splitting each bucket until it fits ``capacity`` or covers one range.

        ``range_bytes`` holds the bytes in equal-width address ranges. Its length is a power of two.
        """
        cumulative_bytes = [0, *accumulate(range_bytes)]
        max_depth = len(range_bytes).bit_length() - 1
        directory, start = cls(), 0
        while start < len(range_bytes):
            slot = start >> (max_depth - directory.depth)
            n_ranges = 1 << (max_depth - directory.local_depths[slot])
            if (
                n_ranges > 1
                and cumulative_bytes[start + n_ranges] - cumulative_bytes[start]
                > capacity
            ):
                directory.split(slot)
            else:
                start += n_ranges
        return directory

    def split(self, first_slot: int) -> None:
        """Split the bucket that starts at ``first_slot``, doubling the directory if necessary."""
        local_depth = self.local_depths[first_slot]
        if local_depth == self.depth:
            self.local_depths = [depth for depth in self.local_depths for _ in range(2)]
            self.depth += 1
            first_slot *= 2
        n_slots = 1 << (self.depth - local_depth)
        self.local_depths[first_slot : first_slot + n_slots] = [
            local_depth + 1
        ] * n_slots

    def buckets(self) -> list[int]:
        """Return the bucket id of each slot, numbered from 0 in address order."""
        is_bucket_start = (
            slot % (1 << (self.depth - local_depth)) == 0
            for slot, local_depth in enumerate(self.local_depths)
        )
        return [count - 1 for count in accumulate(is_bucket_start)]


@dataclass(frozen=True)
class HashIndex:
    """A hash index persisted at ``location``.

    ``chains`` has one row per ``link`` in the collision chain of a ``key`` and ``page``. It holds
    the ``members`` that share a text, its ``text_sha256``, and its ``content`` if it was compared.
    """

    location: str
    directory: Directory
    chains: DataFrame


def build_index(
    docs: DataFrame,
    location: str | None = None,
    normalized: str = ASCII_LOWER_CASE,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 64,
) -> HashIndex:
    """Index the SQL expression ``normalized`` of every row, in a folder that does not exist yet.

    Fewer ``key_bits`` lengthen the chains, and change no verdict.
    """
    spark = docs.sparkSession
    location = location or new_scratch_path(spark, "hash-index")
    rows = with_columns(
        with_columns_evaluated_once(
            docs.select("doc_id", "text"), content=normalized, identity=IDENTITY
        ),
        key=f"shiftleft(xxhash64(content), {64 - key_bits})",
    )
    key_stats, metrics = materialize_with_metrics(
        aggregate(
            rows,
            ["key"],
            copies="count(*)",
            load=f"count(*) * {_ENTRY_BYTES} + if(count(*) > 1, sum(octet_length(content)), 0)",
        ),
        "keys",
        total="coalesce(sum(load), 0)",
    )

    # At most 2 ** MAX_DEPTH keys can exceed a page, which bounds the size of the hot key broadcast.
    page_bytes = (
        max(bucket_bytes // _PAGES_PER_BUCKET, metrics["total"] >> MAX_DEPTH) + 1
    )
    key_stats = with_columns(
        key_stats, pages=f"least(ceil(load / {page_bytes}), copies)"
    )
    directory = Directory.fitted(
        _bytes_per_address_range(key_stats, metrics["total"] / page_bytes), bucket_bytes
    )
    buckets = directory.buckets()
    slot_to_bucket = complex_literal(buckets, "ARRAY<INT>")

    hot_keys = broadcast(key_stats.where("pages > 1").select("key", "pages"))
    flagged = add_bloom_flag(rows, key_stats.where("copies > 1"), "key", "contested")
    entries = with_columns(
        flagged.join(hot_keys, "key", "left"),
        page="pmod(xxhash64(identity, spark_partition_id()), coalesce(pages, 1))",
    ).selectExpr(
        f"{slot_to_bucket}[{_directory_slot(directory.depth)}] AS bucket",
        "key",
        "page",
        "pages IS NOT NULL AS overflows",
        "sha2(content, 256) AS text_sha256",
        "if(contested, binary(content), NULL) AS content",
        "identity",
    )
    chains = _build_collision_chains(entries.repartitionById(buckets[-1] + 1, "bucket"))
    chains.write.parquet(f"{location}/buckets")
    slots = spark.sql(f"SELECT posexplode({slot_to_bucket}) AS (slot, bucket)")
    slots.write.parquet(f"{location}/directory")
    stored_chains = spark.read.schema(chains.schema).parquet(f"{location}/buckets")
    return HashIndex(location, directory, stored_chains)


def find_exact_duplicates(index: HashIndex) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, identity)`` for every indexed row.

    Among equal texts the largest ``doc_id`` is kept, with null ids ranked last. Null and empty
    texts are equal. Duplicate rows all count towards ``group_size`` and get the same ``kept`` value.
    """
    links = with_columns(
        index.chains,
        keep_id="array_max(members.doc_id)",
        group_size="bigint(size(members))",
    )
    groups = links.where("NOT overflows").unionByName(
        _merge_overflow_pages(links.where("overflows"))
    )
    return with_columns(groups, identity="explode(members)").selectExpr(
        "identity.doc_id",
        "keep_id",
        "group_size",
        "identity.doc_id <=> keep_id AS kept",
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ASCII-lowercased text, keeping the row with the largest id.

    Null and empty texts are equal, and duplicate rows are kept once. Rows that tie on the id but
    differ in case are all kept. All columns are passed through.
    """
    return filter_kept_rows(docs, find_exact_duplicates(build_index(docs)))


def _merge_overflow_pages(links: DataFrame) -> DataFrame:
    """Recompute ``keep_id`` and ``group_size`` for each text across all of its overflow pages."""
    totals = aggregate(
        links,
        ["key", "content AS whole"],
        keep_id="max(keep_id)",
        group_size="sum(group_size)",
    )
    join_keys = ["key", "page", "link"]
    matched = lookup_join(links.select(*join_keys, "content"), totals, "key").where(
        "content = whole"
    )
    return links.drop("keep_id", "group_size").join(
        matched.drop("content", "whole"), join_keys
    )


def _directory_slot(depth: int) -> str:
    return f"int(shiftrightunsigned({_ADDRESS}, {64 - depth}))" if depth else "int(0)"


def _bytes_per_address_range(key_stats: DataFrame, min_ranges: float) -> list[int]:
    """Return the bytes in each of at least ``min_ranges`` equal-width address ranges."""
    depth = min(math.ceil(min_ranges).bit_length(), MAX_DEPTH)
    pages = with_columns(key_stats, page="explode(sequence(0, pages - 1))")
    rows = aggregate(
        pages, [f"{_directory_slot(depth)} AS slot"], load="sum(load DIV pages)"
    ).collect()
    bytes_by_slot = dict(rows)
    return [bytes_by_slot.get(slot, 0) for slot in range(1 << depth)]


def _build_collision_chains(entries: DataFrame) -> DataFrame:
    """Group byte-identical rows within each bucket and number the distinct texts that share a key."""
    links = aggregate(
        entries,
        ["bucket", "key", "page", "overflows", "content", "text_sha256"],
        members="collect_list(identity)",
    )
    return with_columns(
        links,
        link="row_number() OVER (PARTITION BY bucket, key, page ORDER BY content)",
    )
