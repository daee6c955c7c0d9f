"""Default dates and input loaders shared by the named queries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import new_scratch_path
from promolens.operators.retagging import RuleSet
from promolens.plans.exporting import IGNORED_RULES_TABLE, TaggingRun
from promolens.plans.reporting import InputLocations, load_tagging_run
from promolens.plans.warehouse import TABLE_SCHEMA_NAMES, create_warehouse
from promolens.session import run_concurrently
from promolens.sources.rule_sheets import (
    RuleSheet,
    get_ignored_rules,
    judge_name_rules,
    judge_text_rules,
    load_name_rules,
    load_text_rules,
)
from promolens.sources.store import Store
from promolens.sources.tables import read_table, get_table_path

REPORTING_DATE = date(2024, 12, 31)
LAST_RUN = date(2024, 12, 15)
TRAINING_CUTOFF = date(2024, 11, 1)


def read_name_rules(spark: SparkSession, data_dir: str) -> RuleSheet:
    return load_name_rules(read_table(spark, data_dir, "name_rules"))


def read_text_rules(spark: SparkSession, data_dir: str) -> RuleSheet:
    return load_text_rules(read_table(spark, data_dir, "text_rules"))


def read_rule_versions(spark: SparkSession, data_dir: str) -> tuple[RuleSet, RuleSet]:
    """Return the current and proposed rule sets."""
    sheets = run_concurrently(
        spark,
        lambda: read_name_rules(spark, data_dir),
        lambda: read_text_rules(spark, data_dir),
        lambda: load_name_rules(read_table(spark, data_dir, "proposed_name_rules")),
        lambda: load_text_rules(read_table(spark, data_dir, "proposed_text_rules")),
    )
    return RuleSet(*sheets[:2]), RuleSet(*sheets[2:])


def load_rules_and_report_ignored(
    spark: SparkSession, data_dir: str, table: str
) -> RuleSheet:
    """Return a validated rule sheet, writing its ignored rules to a new store for its maintainer."""
    validate_rules = judge_name_rules if table == "name_rules" else judge_text_rules
    sheet = validate_rules(read_table(spark, data_dir, table))
    run_concurrently(
        spark,
        sheet.checked,
        lambda: write_and_read_back(IGNORED_RULES_TABLE, get_ignored_rules(sheet)),
    )
    return sheet


def get_tagging_inputs(data_dir: str) -> InputLocations:
    tables = ("campaign_report", "creatives", "name_rules", "text_rules")
    return InputLocations(*(get_table_path(data_dir, table) for table in tables))


def build_tagging_run(spark: SparkSession, data_dir: str, last_run: date) -> TaggingRun:
    return load_tagging_run(spark, get_tagging_inputs(data_dir), last_run)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_scratch_path(spark, label))


def create_scratch_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a scratch warehouse with ``tables`` seeded from ``data_dir``."""
    sources = {
        table: get_table_path(data_dir, TABLE_SCHEMA_NAMES[table]) for table in tables
    }
    return create_warehouse(spark, new_scratch_path(spark, "warehouse"), sources)


def write_and_read_back(
    table: str, df: DataFrame, side_outputs: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Write ``df`` as ``table`` in a new store, along with any side outputs, and read it back."""
    store = create_scratch_store(df.sparkSession, table)
    store.save({table: df, **(side_outputs or {})})
    return store.read(table)
