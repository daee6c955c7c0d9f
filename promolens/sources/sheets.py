"""Read and write CSV sheets that users edit in a spreadsheet application."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from promolens.schemas import REVIEW_COLUMNS, require_columns
from promolens.sources.files import NO_CHECKSUM_OPTIONS
from promolens.sources.tables import is_table, read_validated, standardize_column_names

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheet(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header into a new folder. Null and ``''`` both become blank cells."""
    df.write.options(**NO_CHECKSUM_OPTIONS).csv(
        folder, quoteAll=True, emptyValue="", **_CSV_OPTIONS
    )


def read_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns as strings to preserve leading zeros in keys, and lowercase the headers."""
    df = spark.read.csv(location, multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
    return df.toDF(*(header.lower() for header in df.columns))


def read_review_sheet(
    spark: SparkSession, location: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the key and the two editable columns of a review sheet from CSV or a table.

    ``column_mapping`` maps the sheet's headers to the standard column names.
    """
    if is_table(spark, location):
        return read_validated(spark, location, "review_sheet", column_mapping).select(
            *REVIEW_COLUMNS
        )
    header_mapping = {
        source.lower(): standard for source, standard in (column_mapping or {}).items()
    }
    sheet = standardize_column_names(
        read_sheet(spark, location), header_mapping, location
    )
    return require_columns(sheet, REVIEW_COLUMNS, location).select(*REVIEW_COLUMNS)
