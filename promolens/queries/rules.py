"""Queries for validating and analyzing the rule sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import materialize
from promolens.functions.campaigns import is_recent_email
from promolens.insights import rules
from promolens.operators import cleaning, retagging, text_matching
from promolens.plans import restating
from promolens.queries.common import (
    LAST_RUN,
    load_rules_and_report_ignored,
    read_rule_versions,
    write_and_read_back,
    build_tagging_run,
    read_text_rules,
)
from promolens.settings import DEFAULT_SETTINGS
from promolens.sources.rule_sheets import RuleSheet, judge_name_rules, judge_text_rules
from promolens.sources.tables import read_table, read_tables


def _read_creatives_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleSheet]:
    return read_table(spark, data_dir, "creatives"), read_text_rules(spark, data_dir)


def rule_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name and text rules, flagging invalid, ineffective or suspicious ones."""
    name_rules_df, text_rules_df = read_tables(
        spark, data_dir, "name_rules", "text_rules"
    )
    return rules.check_rule_sheets(
        judge_name_rules(name_rules_df), judge_text_rules(text_rules_df)
    )


def text_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rules and match positions for each creative, to explain its tags."""
    creatives_df = read_table(spark, data_dir, "creatives")
    text_rules = load_rules_and_report_ignored(spark, data_dir, "text_rules")
    return text_matching.explode_rule_matches(
        text_matching.match_creatives(creatives_df, text_rules)
    )


def name_code_usage(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the codes in campaign names, each with a product suggested by the email text."""
    return rules.name_code_usage(build_tagging_run(spark, data_dir, last_run).tagged())


def text_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics per text rule, to identify unused and redundant rules."""
    return rules.text_rule_usage(*_read_creatives_and_rules(spark, data_dir))


def rule_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text rule, count the creatives whose tags would change if it were removed."""
    return rules.rule_removal_impact(*_read_creatives_and_rules(spark, data_dir))


def inside_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags based only on substring matches inside longer words."""
    return rules.inside_word_matches(*_read_creatives_and_rules(spark, data_dir))


def misspelt_product_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely product name typos and the number of creatives missing the tag."""
    return rules.misspelt_product_words(*_read_creatives_and_rules(spark, data_dir))


def rule_change_preview(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return reported and stored campaigns whose tags would change under the proposed rules."""
    old_rules, new_rules = read_rule_versions(spark, data_dir)
    write_and_read_back(
        restating.IGNORED_RULES_TABLE,
        restating.union_ignored_rules(old_rules, new_rules),
    )
    report_df, detail_df, creatives_df = read_tables(
        spark, data_dir, "campaign_report", "campaign_detail", "creatives"
    )
    campaigns_df = materialize(cleaning.clean_report(report_df), "campaigns")
    report_changes_df = retagging.find_tag_changes(
        campaigns_df,
        creatives_df,
        old_rules,
        new_rules,
        is_recent_email(last_run, DEFAULT_SETTINGS),
    )
    stored_changes_df = retagging.find_tag_changes(
        retagging.get_retaggable_campaigns(detail_df),
        creatives_df,
        old_rules,
        new_rules,
    )
    labeled_df = report_changes_df.selectExpr("'report' AS origin", "*")
    return labeled_df.union(stored_changes_df.selectExpr("'stored'", "*"))
