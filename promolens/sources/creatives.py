"""Readers for email creatives, stored as ``<market>/<campaign key>.txt`` files or as a table."""

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.text import (
    normalize_text,
    extract_path_folder,
    extract_path_key,
)
from promolens.sources.files import (
    NO_CHECKSUM_OPTIONS,
    FileSystem,
    list_scan_files,
    relative_file_path_expr,
)
from promolens.sources.mounted import read_mounted_texts
from promolens.sources.tables import is_table, read_validated

TEXT_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.txt",
    **NO_CHECKSUM_OPTIONS,
}


def read_creative_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read non-empty text files under ``root`` as ``(creative_path, n_bytes, text)``."""
    return _read_all_text_files(spark, root).where("n_bytes > 0")


def _read_all_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all text files under ``root``, including empty ones.

    Mounted directories are listed on the executors. Other locations require Spark's file source.
    """
    if mounted_dir := FileSystem(spark, root).mounted_folder(root):
        return read_mounted_texts(spark, mounted_dir, ".txt").withColumnRenamed(
            "path", "creative_path"
        )
    files_df = spark.read.load(root, format="binaryFile", **TEXT_FILE_OPTIONS)
    texts_df = files_df.where("length > 0").selectExpr(
        f"{relative_file_path_expr(spark, root)} AS creative_path",
        "length AS n_bytes",
        "make_valid_utf8(string(content)) AS text",
    )
    listing_df = list_scan_files(texts_df).selectExpr(
        f"{relative_file_path_expr(spark, root, 'uri')} AS creative_path",
        "0L AS n_bytes",
        "'' AS text",
    )
    return texts_df.union(listing_df.join(texts_df, "creative_path", "left_anti"))


def scan_creative_folder(
    spark: SparkSession, root: str, delete_cr: bool = False
) -> DataFrame:
    """Return each creative's normalized text, with the market and key parsed from its path.

    Files that do not follow the naming convention are skipped.
    """
    return (
        read_creative_files(spark, root)
        .selectExpr(
            "creative_path",
            f"{extract_path_folder('creative_path')} AS market_folder",
            f"{extract_path_key('creative_path')} AS campaign_key",
            "n_bytes",
            f"{normalize_text('text', delete_cr)} AS text",
        )
        .where("campaign_key IS NOT NULL")
    )


def read_creatives(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(creative_path, text)`` from a table or directory tree. Empty files yield ``''``."""
    if is_table(spark, location):
        return read_validated(spark, location, "creatives").select(
            "creative_path", "text"
        )
    return _read_all_text_files(spark, location).select("creative_path", "text")
