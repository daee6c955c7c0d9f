"""Tag quality reports: provenance, coverage, and stale or missing tags."""

from datetime import date

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join, bloom_prefilter
from promolens.functions.campaigns import (
    CREATIVE_PATH,
    IS_EMAIL,
    is_recent_email,
    split_models,
)
from promolens.functions.sql import literal
from promolens.functions.text import extract_path_key
from promolens.operators import tagging
from promolens.operators.merging import drop_placeholders
from promolens.operators.retagging import get_retaggable_campaigns
from promolens.operators.text_matching import match_creatives
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.rule_sheets import RuleSheet


def tag_evidence(
    tagged: DataFrame,
    creatives: DataFrame,
    text_rules: RuleSheet,
    context_chars: int = 40,
) -> DataFrame:
    """Return the evidence for each product tag, so it can be checked without opening the e-mail.

    ``name_rule`` and ``text_rule`` are the rules that matched the product. ``excerpt`` holds up to
    ``context_chars`` characters of text on either side of the product's position.
    """
    products = materialize(
        tagged.selectExpr(
            KEY,
            "model AS main_product",
            "name_model",
            "rule_order",
            "if(text_models IS NULL, NULL, creative_path) AS creative_path",
            f"explode({split_models('all_models')}) AS product",
        ),
        "listed-products",
    )
    matched = match_creatives(
        bloom_prefilter(creatives, products, "creative_path"), text_rules
    )
    chars_before = f"int(least(pos, {context_chars}))"
    excerpt_expr = (
        f"substr(text, int(pos) - {chars_before} + 1, {chars_before} + {context_chars})"
    )
    mentions = matched.selectExpr("creative_path", "text", "inline(tags)").selectExpr(
        "creative_path",
        "model AS product",
        "rule_order AS text_rule",
        f"{excerpt_expr} AS excerpt",
    )
    text_evidence = products.join(mentions, ["creative_path", "product"])
    return products.join(
        text_evidence.select(KEY, "product", "text_rule", "excerpt"),
        [KEY, "product"],
        "left",
    ).selectExpr(
        KEY,
        "product AS model",
        "product = main_product AS is_main",
        "if(product = name_model, rule_order, NULL) AS name_rule",
        "text_rule",
        "excerpt",
    )


def tag_coverage(tagged: DataFrame) -> DataFrame:
    """Return campaign counts by tagging method and the tagged send share per market and channel."""
    method_expr = """CASE
        WHEN coalesce(model, '') = '' THEN 'untagged'
        WHEN name_model IS NOT NULL AND NOT ppc THEN 'by_name'
        ELSE 'by_text' END"""
    tagged_sends = "sum(if(method = 'untagged', 0, targeted_sent))"
    return aggregate(
        with_columns(tagged, method=method_expr),
        ["market_area", "channel"],
        campaigns="count(*)",
        by_name="count_if(method = 'by_name')",
        by_text="count_if(method = 'by_text')",
        untagged="count_if(method = 'untagged')",
        multi_model=f"count_if(size({split_models('all_models')}) > 1)",
        targeted_sent="sum(targeted_sent)",
        tagged_send_share=f"try_divide({tagged_sends}, sum(targeted_sent))",
    )


def retag_stored(
    detail: DataFrame,
    bridge: DataFrame,
    creatives: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare tags from the current rules with the stored tags, which merges never update."""
    campaigns = get_retaggable_campaigns(detail, settings)
    tagged = tagging.tag_campaigns(
        campaigns, creatives, name_rules, text_rules, IS_EMAIL, settings
    )
    current_tags = tagged.selectExpr(
        KEY,
        "struct(stored_model, model, all_models) AS tags",
        f"explode_outer({split_models('all_models')}) AS product",
    )
    stored_tags = bridge.where("model != ''").selectExpr(KEY, "model AS product")
    per_product = aggregate(
        current_tags.unionByName(stored_tags, allowMissingColumns=True),
        [KEY, "product"],
        tags="max(tags)",
        is_stored="bool_or(tags IS NULL)",
    )
    per_campaign = aggregate(
        per_product,
        [KEY],
        tags="max(tags)",
        models_added="count_if(product IS NOT NULL AND NOT is_stored)",
        models_removed="count_if(tags IS NULL)",
    )
    return per_campaign.where("tags IS NOT NULL").selectExpr(
        KEY,
        "tags.*",
        "NOT tags.stored_model <=> tags.model AS model_changed",
        "models_added",
        "models_removed",
    )


def lookback_gaps(
    campaigns: DataFrame,
    detail: DataFrame,
    creatives: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
    last_run: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find new e-mail campaigns outside the lookback window, and the text tags they never get."""
    late_arrivals = campaigns.where(
        f"{IS_EMAIL} AND NOT {is_recent_email(last_run, settings)}"
    )
    unpublished = late_arrivals.join(drop_placeholders(detail), KEY, "left_anti")
    fully_tagged = tagging.tag_campaigns(
        unpublished, creatives, name_rules, text_rules, IS_EMAIL, settings
    )
    without_text_tags = with_columns(
        fully_tagged,
        full_model="model",
        full_all_models="all_models",
        text_models="CAST(NULL AS ARRAY<STRING>)",
    )
    return tagging.reconcile_tags(without_text_tags, settings).selectExpr(
        KEY,
        "date",
        f"datediff({literal(last_run)}, date) + 1 AS lookback_needed",
        "model",
        "all_models",
        "full_model",
        "full_all_models",
    )


def unclaimed_creatives(creatives: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return creatives that match no campaign's path, with the ``cause`` and any expected path."""
    campaign_paths = campaigns.selectExpr(
        KEY, f"{CREATIVE_PATH} AS creative_path"
    ).distinct()
    unmatched = creatives.join(campaign_paths, "creative_path", "left_anti").selectExpr(
        "creative_path", f"{extract_path_key('creative_path')} AS {KEY}"
    )
    expected_paths = aggregate(
        campaign_paths, [KEY], expected_path="min(creative_path)", claims="count(*)"
    )
    cause_expr = f"""CASE
        WHEN {KEY} IS NULL THEN 'irregular_path'
        WHEN claims IS NULL THEN 'unknown_campaign'
        WHEN expected_path IS NULL THEN 'no_market'
        ELSE 'wrong_folder' END"""
    return lookup_join(unmatched, expected_paths, KEY, "left").selectExpr(
        "creative_path", KEY, f"{cause_expr} AS cause", "expected_path"
    )
