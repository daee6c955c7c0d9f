"""Streaming sources that read new files as they arrive at a location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from promolens.core.frames import with_columns
from promolens.schemas import get_table_schema
from promolens.sources.creatives import TEXT_FILE_OPTIONS
from promolens.sources.files import FileSystem, relative_file_path_expr
from promolens.sources.report_folder import CSV_FILE_OPTIONS, RUN_DATE_EXPR
from promolens.sources.tables import is_table_name

MAX_BYTES_PER_BATCH = 64 << 30

# By default Spark silently skips a file that is moved in a week after it was written.
_MAX_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def stream_table(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a catalog table, or Parquet files with the declared schema of ``table``."""
    if is_table_name(spark, location):
        return _build_stream_reader(spark, files_per_batch).table(location)
    if FileSystem(spark, location).is_file(location):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(get_table_schema(table))
        .parquet(location)
    )


def _stream_whole_text_files(
    spark: SparkSession, folder: str, file_options: dict, files_per_batch: int | None
) -> DataFrame:
    texts = (
        _build_stream_reader(spark, files_per_batch)
        .options(**file_options)
        .text(folder, wholetext=True)
    )
    return texts.selectExpr(
        relative_file_path_expr(spark, folder), "make_valid_utf8(value)"
    )


def stream_report_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV exports under ``<run date>/`` as ``file_path``, ``content`` and ``run_date``."""
    files = _stream_whole_text_files(
        spark, folder, CSV_FILE_OPTIONS, files_per_batch
    ).toDF("file_path", "content")
    return with_columns(files, run_date=RUN_DATE_EXPR)


def stream_creative_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream email text files as rows of ``creative_path`` and ``text``."""
    return _stream_whole_text_files(
        spark, folder, TEXT_FILE_OPTIONS, files_per_batch
    ).toDF("creative_path", "text")
