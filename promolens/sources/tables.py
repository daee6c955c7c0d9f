"""Read input tables by path, by name, or from a data folder of ``<table>.parquet`` entries."""

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from promolens.errors import InputError
from promolens.schemas import TABLE_COLUMNS, require_columns, get_table_schema
from promolens.sources.files import FileSystem

# Tables that may have extra report columns beyond their declared schema.
_OPEN_SCHEMA_TABLES = ("campaign_report", "staged_campaigns", "campaign_detail")

_TABLE_NAME_PATTERN = re.compile(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`)){0,2}", re.ASCII)


def is_table_name(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a catalog table or view. An existing path takes precedence."""
    if not _TABLE_NAME_PATTERN.fullmatch(location) or FileSystem(
        spark, location
    ).exists(location):
        return False
    return spark.catalog.tableExists(location)


def is_table(spark: SparkSession, location: str) -> bool:
    """Return whether an input is a catalog table or Parquet. Raise if it does not exist."""
    if is_table_name(spark, location):
        return True
    fs = FileSystem(spark, location)
    if not fs.exists(location):
        raise InputError(f"{location} does not exist")
    return fs.holds_parquet(location)


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read ``location`` as a catalog table if it names one, otherwise as a Parquet path."""
    return (
        spark.table(location)
        if is_table_name(spark, location)
        else spark.read.parquet(location)
    )


def standardize_column_names(
    df: DataFrame, column_mapping: Mapping[str, str] | None, source_name: str
) -> DataFrame:
    """Rename columns from source to standard names in one step. Unmapped columns pass through."""
    if not column_mapping:
        return df
    require_columns(df, column_mapping, source_name)
    names = [column_mapping.get(name, name) for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise InputError(
            f"two columns of {source_name} would be named {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def read_validated(
    spark: SparkSession,
    location: str,
    table: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``location``, apply ``column_mapping`` and check for the columns ``table`` requires."""
    renamed_df = standardize_column_names(
        read_location(spark, location), column_mapping, location
    )
    return require_columns(renamed_df, TABLE_COLUMNS[table], location)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder. Tables with fixed columns use their declared schema."""
    path = get_table_path(data_dir, table)
    if table in _OPEN_SCHEMA_TABLES:
        return read_validated(spark, path, table)
    return spark.read.schema(get_table_schema(table)).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]
