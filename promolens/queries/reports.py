"""Queries for reading and cleaning campaign reports."""

from pyspark.sql import DataFrame, SparkSession

from promolens.insights import report_lines
from promolens.operators import cleaning
from promolens.plans.exporting import REJECTED_LINES_TABLE, UNREADABLE_FILES_TABLE
from promolens.queries.common import write_and_read_back
from promolens.schemas import (
    COUNTER_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    KEY,
    REPORT_COLUMNS,
    UNEXPORTED_COLUMNS,
)
from promolens.sources import report_csv
from promolens.sources.reports import read_report_files
from promolens.sources.tables import read_table, get_table_path


def report_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw report files into string columns and log skipped files to a table."""
    report_files = read_report_files(spark, get_table_path(data_dir, "report_files"))
    records_df = report_files.lines().selectExpr(
        "file_path", "record_no", "run_date", *REPORT_COLUMNS
    )
    return write_and_read_back(
        "report_records",
        records_df,
        {UNREADABLE_FILES_TABLE: report_files.unreadable()},
    )


def report_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw report file's load status and any missing or extra header columns."""
    return report_csv.validate_report_contents(
        read_table(spark, data_dir, "report_files")
    )


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report lines that fail type conversion and return the reason for each."""
    rejected_df = cleaning.get_rejected_lines(
        read_table(spark, data_dir, "campaign_report")
    )
    return write_and_read_back(REJECTED_LINES_TABLE, rejected_df).select(
        "src_order", "reason", "bad_column", "bad_value"
    )


def report_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid report lines with normalized markets, IDs, dates, counters and titles."""
    normalized_df = cleaning.normalize_lines(
        read_table(spark, data_dir, "campaign_report")
    )
    return normalized_df.selectExpr("src_order", KEY, *REPORT_COLUMNS, "date")


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per non-test campaign, with any extra columns last.

    Invalid lines are quarantined.
    """
    report_df = read_table(spark, data_dir, "campaign_report")
    quarantine_tables = {REJECTED_LINES_TABLE: cleaning.get_rejected_lines(report_df)}
    campaigns_df = write_and_read_back(
        "campaigns", cleaning.clean_report(report_df), quarantine_tables
    )
    leading_columns = (
        KEY,
        "src_order",
        *DESCRIPTIVE_COLUMNS,
        *COUNTER_COLUMNS,
        "date",
        "ppc",
    )
    extra_columns_expr = f"* EXCEPT ({', '.join(leading_columns + UNEXPORTED_COLUMNS)})"
    return campaigns_df.selectExpr(*leading_columns, extra_columns_expr)


def report_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning outcome of each report line, so that none is dropped silently."""
    return report_lines.audit_lines(read_table(spark, data_dir, "campaign_report"))


def campaign_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each campaign's dates and title across all report files."""
    report_files = read_report_files(spark, get_table_path(data_dir, "report_files"))
    return write_and_read_back(
        "campaign_history", report_lines.change_history(report_files)
    )
