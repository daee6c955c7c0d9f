"""A folder of Parquet tables with atomic multi-table commits.

Spark cannot safely overwrite a Parquet path that the same plan reads, and a failed overwrite
loses the table. Every write therefore goes to a new folder, and becomes visible when a numbered
JSON commit references that folder::

    <root>/_commits/0000000007.json
    <root>/<table>/<random id>/part-*.parquet

Nothing is overwritten or deleted. A store supports one writer at a time and any number of readers.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promolens.errors import ConcurrentWriteError, InputError
from promolens.session import run_concurrently
from promolens.sources.files import FileSystem

_commit_listeners: defaultdict[str, dict[Hashable, Callable[[], None]]] = defaultdict(
    dict
)


@dataclass(frozen=True)
class Version:
    """A table snapshot: fully written Parquet folders, oldest first, and their schema."""

    folders: tuple[str, ...]
    schema: StructType

    def followed_by(self, other: "Version") -> "Version":
        """Return this version with ``other`` appended and the schemas merged."""
        new_fields = [
            field for field in other.schema if field.name not in self.schema.names
        ]
        return Version(
            self.folders + other.folders, StructType(self.schema.fields + new_fields)
        )


class Store:
    """The tables under ``root`` as of the latest commit when opened, plus this instance's commits.

    ``notes`` is a small metadata dictionary that is committed with the tables. Jobs record their
    progress in it, so that data and progress are always updated atomically.
    """

    def __init__(
        self, spark: SparkSession, root: str, commit_no: int | None = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.versions: dict[str, Version] = {}
        self.notes: dict = {}
        self.commit_no = self._count_commits() if commit_no is None else commit_no
        if self.commit_no:
            manifest = json.loads(
                self._files.read_text(self._commit_path(self.commit_no))
            )
            self.notes = manifest["notes"]
            self.versions = {
                name: Version(
                    tuple(table["folders"]), StructType.fromJson(table["schema"])
                )
                for name, table in manifest["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self.versions

    def as_of(self, commit_no: int) -> "Store":
        """Open the store as of an earlier commit. The files of all commits are retained."""
        return Store(self.spark, self.root, commit_no)

    def folders(self, table: str) -> tuple[str, ...]:
        """Return a table's data folders, or an empty tuple if the table does not exist."""
        return self.versions[table].folders if table in self else ()

    def follow(self, listener_key: Hashable, callback: Callable[[], None]) -> None:
        """Call ``callback`` after each commit to this root by any instance in this process."""
        _commit_listeners[self.root][listener_key] = callback

    def require(self, *tables: str) -> None:
        """Raise an error listing any of ``tables`` that are missing from the store."""
        missing = [table for table in tables if table not in self]
        if missing:
            raise InputError(f"{self.root} has no table {', '.join(missing)}")

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of a table."""
        self.require(table)
        return self.scan(self.versions[table])

    def read_parts(self, table: str) -> list[DataFrame]:
        """Return one DataFrame per append to a table, oldest first."""
        self.require(table)
        version = self.versions[table]
        return [
            self.scan(Version((folder,), version.schema)) for folder in version.folders
        ]

    def scan(self, version: Version) -> DataFrame:
        """Read a version, whether or not it has been committed."""
        return self.spark.read.schema(version.schema).parquet(*version.folders)

    def new_folder(self, table: str) -> str:
        """Return a unique path for new data files of ``table``."""
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Version:
        """Stage rows for ``table``. They are not visible to readers until :meth:`commit`."""
        folder = self.new_folder(table)
        df.write.parquet(folder, partitionBy=partition_by)
        return Version((folder,), df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, Version]:
        """Write several tables concurrently, without committing them."""
        writes = [
            partial(self.write, table, df, partition_by) for table, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def partition(self, version: Version, column: str, value: object) -> Version:
        """Return one partition of a partitioned version, without the partition column."""
        folders = [f"{folder}/{column}={value}" for folder in version.folders]
        fields = [field for field in version.schema if field.name != column]
        return Version(tuple(filter(self._files.exists, folders)), StructType(fields))

    def save(
        self, tables: Mapping[str, DataFrame], notes: Mapping | None = None
    ) -> None:
        """Write and commit tables, replacing their previous contents."""
        self.commit(replace=self.write_all(tables), notes=notes)

    def commit(
        self,
        replace: Mapping[str, Version] | None = None,
        append: Mapping[str, Version] | None = None,
        drop: Iterable[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically publish staged versions and updated notes."""
        versions = {**self.versions, **(replace or {})}
        for table, appended in (append or {}).items():
            versions[table] = (
                versions[table].followed_by(appended) if table in versions else appended
            )
        for table in drop:
            versions.pop(table, None)
        manifest = {
            "notes": {**self.notes, **(notes or {})},
            "tables": {
                table: {
                    "folders": version.folders,
                    "schema": version.schema.jsonValue(),
                }
                for table, version in versions.items()
            },
        }
        path = self._commit_path(self.commit_no + 1)
        if not self._files.create_atomically(path, json.dumps(manifest)):
            raise ConcurrentWriteError(
                f"{self.root} changed since it was opened; run again"
            )
        self.commit_no, self.versions, self.notes = (
            self.commit_no + 1,
            versions,
            manifest["notes"],
        )
        for callback in list(_commit_listeners.get(self.root, {}).values()):
            callback()

    def _commit_path(self, commit_no: int) -> str:
        return f"{self.root}/_commits/{commit_no:010d}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(commit_no: int) -> bool:
            return not self._files.exists(self._commit_path(commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
