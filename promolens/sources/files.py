"""Lightweight metadata operations on any file system that Spark supports."""

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Hadoop's local file system keeps a checksum file next to each file. Disable this, since it rejects
# sheets that were edited in place and fails on file names containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of segments in the absolute form of ``path``."""
        return self._fs.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def mounted_folder(self, path: str) -> str | None:
        """Return the OS path if ``path`` is a directory on a mounted file system, else None."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return (
            uri.getPath()
            if uri.getScheme() == "file" and os.path.isdir(uri.getPath())
            else None
        )

    def holds_parquet(self, path: str) -> bool:
        """Return whether ``path`` is a Parquet table, based on its name or first data file."""
        if path.rstrip("/").endswith(".parquet"):
            return True
        mounted_dir = self.mounted_folder(path)
        for name in (
            _iter_mounted_file_names(mounted_dir)
            if mounted_dir
            else self._file_names(path)
        ):
            if not name.startswith(("_", ".")):
                return name.endswith(".parquet")
        return False

    def _file_names(self, path: str) -> Iterator[str]:
        file_statuses = self._fs.listFiles(self._path(path), True)
        while file_statuses.hasNext():
            yield file_statuses.next().getPath().getName()

    def walk(self, root: str) -> Iterator[tuple[str, int]]:
        """Yield ``(relative path, size)`` for all files under ``root``, even those Spark ignores."""
        pending_dirs = [("", self._path(root))]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in self._fs.listStatus(directory):
                path = entry.getPath()
                if entry.isDirectory():
                    pending_dirs.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), entry.getLen()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a file that does not exist yet."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str) -> bool:
        """Atomically create ``path`` containing ``text``. Return False if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.create(temp_path, text.encode())
        return not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        )


def _iter_mounted_file_names(directory: str) -> Iterator[str]:
    """Lazily yield file names in a tree. Hadoop would load each directory listing in full."""
    with os.scandir(directory) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _iter_mounted_file_names(entry.path)
            elif entry.is_file():
                yield entry.name


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``scan_df``, even empty files that yield no rows."""
    spark = scan_df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(scan_df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def relative_file_path_expr(
    spark: SparkSession, root: str, uri_column: str = "_metadata.file_path"
) -> str:
    """Build a SQL expression for the path of a row's source file, relative to ``root``."""
    fs = FileSystem(spark, root)
    root_depth = fs.depth(root) - fs.is_file(root)
    root_prefix_pattern = rf"\A[^/]*(//[^/]*)?/([^/]+/){{{root_depth}}}"
    relative_path_expr = f"regexp_replace({uri_column}, r'{root_prefix_pattern}', '')"
    return f"url_decode(replace({relative_path_expr}, '+', '%2B'))"
