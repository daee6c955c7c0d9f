"""Distributed listing and reading of large numbers of small files on a mounted file system.

Spark's file sources keep an entry for every file in driver memory. Here the listing is a DataFrame
built on the executors, so driver memory does not grow with the number of files.
"""

import math
import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from promolens.core.frames import union_by_name
from promolens.core.scratch import materialize_with_metrics

BYTES_PER_TASK = 16 << 20
FILE_OPEN_COST_BYTES = 1 << 10
ENTRIES_PER_BATCH = 10_000

# Names that Spark's built-in readers skip as hidden or partially written.
_IGNORED_NAME_PATTERN = re.compile(rb"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


def read_mounted_texts(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``(path, n_bytes, text)`` for each file under ``folder`` ending in ``suffix``.

    The directory tree is listed eagerly. A file is opened only if it passes the ``path`` filters.
    """
    root = os.fsencode(folder)

    def read_files(names: pa.Array, sizes: pa.Array) -> pa.Array:
        def read_file(name: bytes) -> bytes:
            with open(os.path.join(root, name), "rb") as file:
                return file.read()

        files = zip(names.to_pylist(), sizes.to_pylist(), strict=True)
        return pa.array(
            [read_file(name) if size else b"" for name, size in files], pa.binary()
        )

    listing_df, read_cost_bytes = _list_tree(spark, root, os.fsencode(suffix))
    num_partitions = max(
        math.ceil(read_cost_bytes / BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    contents_df = listing_df.repartition(num_partitions, "name").withColumn(
        "content", arrow_udf(read_files, "BINARY")("name", "n_bytes")
    )
    return contents_df.selectExpr(
        "make_valid_utf8(string(name)) AS path",
        "n_bytes",
        "make_valid_utf8(string(content)) AS text",
    )


def _list_tree(
    spark: SparkSession, root: bytes, suffix: bytes
) -> tuple[DataFrame, int]:
    """List files breadth-first and return the listing with its estimated read cost in bytes."""

    def iter_entries(
        directories: Iterator[bytes],
    ) -> Iterator[tuple[bytes, int | None]]:
        for directory in directories:
            with os.scandir(os.path.join(root, directory)) as entries:
                for entry in entries:
                    if _IGNORED_NAME_PATTERN.search(entry.name):
                        continue
                    if entry.is_dir():
                        yield os.path.join(directory, entry.name), None
                    elif entry.name.endswith(suffix) and entry.is_file():
                        yield os.path.join(directory, entry.name), entry.stat().st_size

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = (name for batch in batches for name in batch["name"].to_pylist())
        for entry_batch in batched(iter_entries(directories), ENTRIES_PER_BATCH):
            names, sizes = zip(*entry_batch, strict=True)
            yield pa.record_batch(
                {
                    "name": pa.array(names, pa.binary()),
                    "n_bytes": pa.array(sizes, pa.int64()),
                }
            )

    file_dfs, read_cost_bytes = [], 0
    directories_df = spark.range(1, numPartitions=1).selectExpr("binary('') AS name")
    while True:
        level_df, metrics = materialize_with_metrics(
            directories_df.mapInArrow(list_directories, "name BINARY, n_bytes BIGINT"),
            "listing",
            folders="count_if(n_bytes IS NULL)",
            weight=f"coalesce(sum(n_bytes + {FILE_OPEN_COST_BYTES}), 0)",
        )
        file_dfs.append(level_df.where("n_bytes IS NOT NULL"))
        read_cost_bytes += metrics["weight"]
        if not metrics["folders"]:
            return union_by_name(file_dfs), read_cost_bytes
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        directories_df = (
            level_df.where("n_bytes IS NULL").select("name").repartition(num_partitions)
        )
