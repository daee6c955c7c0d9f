"""Queries for tagging campaigns and email creatives and checking tag quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import materialize
from promolens.functions.campaigns import is_recent_email
from promolens.insights import tag_quality
from promolens.operators import cleaning, tagging, text_matching
from promolens.plans.exporting import (
    IGNORED_RULES_TABLE,
    MISSING_CREATIVES_TABLE,
    TAGGED_TABLE,
)
from promolens.queries.common import (
    LAST_RUN,
    read_name_rules,
    create_scratch_store,
    load_rules_and_report_ignored,
    write_and_read_back,
    build_tagging_run,
    read_text_rules,
)
from promolens.schemas import KEY
from promolens.session import run_concurrently
from promolens.settings import DEFAULT_SETTINGS
from promolens.sources.rule_sheets import get_ignored_rules
from promolens.sources.tables import read_table, read_tables

# Columns needed to check a campaign's eligibility for text tagging and to locate its creative.
_TEXT_LOOKUP_COLUMNS = (KEY, "market_area", "channel", "date")


def tag_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product code in each campaign name, with the matching rule and product."""
    campaigns_df, name_rules = run_concurrently(
        spark,
        lambda: cleaning.clean_report(read_table(spark, data_dir, "campaign_report")),
        lambda: load_rules_and_report_ignored(spark, data_dir, "name_rules"),
    )
    tagged_df = tagging.tag_by_name(campaigns_df, name_rules)
    return tagged_df.select(KEY, "name_code", "rule_order", "name_model")


def tag_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products mentioned in each creative, ranked by position."""
    creatives_df = read_table(spark, data_dir, "creatives")
    text_rules = load_rules_and_report_ignored(spark, data_dir, "text_rules")
    return text_matching.explode_creative_tags(
        text_matching.match_creatives(creatives_df, text_rules)
    )


def tag_by_text(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the products mentioned in each recent email campaign's creative.

    Campaigns with a missing creative are written to a separate table.
    """
    report_df, creatives_df = read_tables(
        spark, data_dir, "campaign_report", "creatives"
    )
    text_rules, campaigns_df = run_concurrently(
        spark,
        lambda: read_text_rules(spark, data_dir),
        lambda: materialize(
            cleaning.clean_report(report_df).select(*_TEXT_LOOKUP_COLUMNS), "campaigns"
        ),
    )
    is_eligible = is_recent_email(last_run, DEFAULT_SETTINGS)
    matched_texts_df = materialize(
        tagging.match_texts(campaigns_df, creatives_df, text_rules, is_eligible),
        "matched-texts",
    )
    tagged_df = tagging.tag_by_text(campaigns_df, matched_texts_df, is_eligible)
    text_tags_df = tagged_df.where("text_models IS NOT NULL").selectExpr(
        KEY,
        "creative_path",
        "text_models[0] AS main_model",
        "array_join(text_models, ',') AS all_models",
    )
    missing_df = tagging.missing_creatives(campaigns_df, matched_texts_df, is_eligible)
    side_outputs = {
        MISSING_CREATIVES_TABLE: missing_df,
        IGNORED_RULES_TABLE: get_ignored_rules(text_rules),
    }
    return write_and_read_back("text_tags", text_tags_df, side_outputs)


def tag_campaigns(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return each campaign's final tags, and write out rejected lines and missing creatives."""
    store = create_scratch_store(spark, TAGGED_TABLE)
    store.commit(replace=build_tagging_run(spark, data_dir, last_run).write(store))
    tag_columns = ("name_model", "main_model", "model", "all_models")
    return store.read(TAGGED_TABLE).selectExpr(
        KEY, "market_area", "channel", "date", "ppc", *tag_columns
    )


def missing_creatives(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return recent email campaigns whose creative is missing, empty or at the wrong path."""
    report_df, creatives_df = read_tables(
        spark, data_dir, "campaign_report", "creatives"
    )
    campaigns_df = cleaning.clean_report(report_df)
    is_eligible = is_recent_email(last_run, DEFAULT_SETTINGS)
    candidates_df = tagging.filter_candidate_creatives(
        campaigns_df, creatives_df, is_eligible
    )
    texts_df = materialize(
        candidates_df.selectExpr("creative_path", text_matching.HAS_TEXT_EXPR), "texts"
    )
    return tagging.missing_creatives(campaigns_df, texts_df, is_eligible)


def unclaimed_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatives that are not referenced by any stored, staged or reported campaign."""
    creatives_df, report_df, *other_campaign_dfs = read_tables(
        spark,
        data_dir,
        "creatives",
        "campaign_report",
        "campaign_detail",
        "staged_campaigns",
    )
    campaigns_df = cleaning.clean_lines(report_df).select(KEY, "market_area")
    for df in other_campaign_dfs:
        campaigns_df = campaigns_df.union(df.select(KEY, "market_area"))
    return tag_quality.unclaimed_creatives(creatives_df, campaigns_df)


def tag_evidence(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the matching rules and surrounding text for each campaign and product."""
    tagging_run = build_tagging_run(spark, data_dir, last_run)
    return tag_quality.tag_evidence(
        tagging_run.tagged(), tagging_run.creatives, tagging_run.text_rules
    )


def tag_coverage(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Count tagged campaigns and sends per market and channel."""
    return tag_quality.tag_coverage(
        build_tagging_run(spark, data_dir, last_run).tagged()
    )


def retag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored tags with those from the current rules, without modifying stored data."""
    input_dfs = read_tables(
        spark, data_dir, "campaign_detail", "campaign_models", "creatives"
    )
    return tag_quality.retag_stored(
        *input_dfs, read_name_rules(spark, data_dir), read_text_rules(spark, data_dir)
    )


def lookback_gaps(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return email campaigns reported too late for text tagging, with the tags they miss."""
    tagging_run = build_tagging_run(spark, data_dir, last_run)
    detail_df = read_table(spark, data_dir, "campaign_detail")
    return tag_quality.lookback_gaps(
        tagging_run.campaigns,
        detail_df,
        tagging_run.creatives,
        tagging_run.name_rules,
        tagging_run.text_rules,
        last_run,
    )
