"""Helpers for creating a Spark session, shipping code to workers and running concurrent actions."""

import functools
import io
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from promolens.core.scratch import new_scratch_path
from promolens.sources.files import FileSystem

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates hundreds of codegen classes. Cache and share them with streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, so let Spark split such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Creatives are small files. The default 4 MB open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults.

    If ``master`` is omitted, it is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("promolens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers so they can import it without installing it.

    Call this before defining a function that runs on executors. It is a no-op if the package was
    imported from an archive, since ``spark-submit --py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = FileSystem(spark, zip_path)
    fs.create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(zip_path))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Results are returned in the order of ``actions``. Any exception is raised only after all
    actions have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
