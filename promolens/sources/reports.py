"""Load campaign reports from tables or CSV exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import materialize
from promolens.errors import InputError
from promolens.sources.report_csv import (
    FILE_COLUMNS,
    ReportFiles,
    parse_report_contents,
)
from promolens.sources.report_folder import read_report_folder
from promolens.sources.tables import is_table, read_validated


@dataclass(frozen=True)
class Report:
    """Raw report lines with their ``src_order``, and any files that were skipped as unreadable."""

    lines: DataFrame
    unreadable_files: DataFrame | None = None


def read_report_files(spark: SparkSession, location: str) -> ReportFiles:
    """Read raw exports from a Parquet table of file contents, a CSV file or a folder of CSV files."""
    if is_table(spark, location):
        return parse_report_contents(read_validated(spark, location, "report_files"))
    return read_report_folder(spark, location)


def read_report(spark: SparkSession, location: str) -> Report:
    """Read a report from a Parquet table of lines or from CSV exports, preserving unknown columns."""
    if is_table(spark, location):
        return Report(read_validated(spark, location, "campaign_report"))
    exports = read_report_folder(spark, location)
    if exports.headers().where("status = 'ok'").isEmpty():
        first_unreadable = exports.unreadable().first()
        missing_columns = first_unreadable and first_unreadable.missing_columns
        detail = (
            f"; {first_unreadable.file_path} lacks {missing_columns}"
            if missing_columns
            else ""
        )
        raise InputError(
            f"{location} holds no CSV file with all the report columns{detail}"
        )
    lines = exports.lines(exports.unknown_columns()).drop(*FILE_COLUMNS, "record_no")
    return Report(materialize(lines, "report-lines"), exports.unreadable())
