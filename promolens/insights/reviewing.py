"""Reports for manual tag review: review queues, audit samples and review outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from promolens.core.frames import aggregate, with_columns
from promolens.core.ranking import add_group_row_numbers
from promolens.core.skew import lookup_join
from promolens.functions.campaigns import split_models
from promolens.functions.sql import safe_ratio
from promolens.operators.batches import Batch
from promolens.operators.merging import drop_placeholders
from promolens.operators.review import get_accepted_reviews, normalize_review_sheet
from promolens.schemas import KEY
from promolens.sources.rule_sheets import RuleSheet


def review_queue(tagged: DataFrame) -> DataFrame:
    """Return campaigns whose tags need review, ranked per market by descending audience size."""
    reason_expr = """CASE
        WHEN model IS NULL THEN 'untagged'
        WHEN model = '' THEN 'blank'
        WHEN NOT array_contains(split(all_models, ','), model) THEN 'unlisted'
        WHEN NOT ppc AND NOT array_contains(text_models, name_model) THEN 'name_text_conflict'
        END"""
    flagged = tagged.selectExpr(
        KEY,
        "market_area",
        f"{reason_expr} AS reason",
        "model",
        "main_model",
        "targeted_sent",
    ).where("reason IS NOT NULL")
    ranked = add_group_row_numbers(flagged, ["market_area"], desc("targeted_sent"), KEY)
    return ranked.selectExpr(*flagged.columns, "row_no AS priority")


def audit_sample(detail: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` stored campaigns, stratified by market and channel and rounded up.

    Campaigns are ordered by a hash of their key, so the sample is deterministic for a given table
    and seed. ``weight`` is the number of campaigns that each sampled row represents.
    """
    strata_cols = ["market_area", "channel"]
    hashed = drop_placeholders(detail).selectExpr(
        *strata_cols, KEY, "model", f"xxhash64({int(seed)}L, {KEY}) AS lot"
    )
    sample_size = f"((group_size + {one_in - 1}) DIV {one_in})"
    return (
        add_group_row_numbers(hashed, strata_cols, "lot", KEY)
        .where(f"row_no <= {sample_size}")
        .selectExpr(
            *strata_cols,
            "row_no AS draw_no",
            KEY,
            "model",
            "group_size AS stratum_size",
            f"group_size / {sample_size} AS weight",
        )
    )


def check_review_sheet(
    sheet: DataFrame,
    known_keys: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
) -> DataFrame:
    """Check whether each key's edit would be applied and whether its products look mistyped."""
    versions = normalize_review_sheet(sheet).groupBy(KEY, "model", "all_models").count()
    per_key = aggregate(
        versions,
        [KEY],
        sheet_rows="sum(count)",
        versions="count(*)",
        model="max(model)",
        listed=split_models("max(all_models)"),
    )
    key_lookup = known_keys.selectExpr(KEY, "true AS is_known").distinct()
    with_status = with_columns(
        per_key.join(key_lookup, KEY, "left"),
        status=f"""CASE
            WHEN {KEY} IS NULL THEN 'no_key'
            WHEN versions > 1 THEN 'conflict'
            WHEN is_known IS NULL THEN 'unknown_key'
            ELSE 'accepted' END""",
    )
    catalogue = (
        name_rules.rules.select("model")
        .union(text_rules.rules.select("model"))
        .distinct()
    )
    sheet_models = per_key.selectExpr(
        KEY, "explode(array_distinct(array_append(listed, model))) AS model"
    )
    unknown_models = lookup_join(
        sheet_models.where("model != ''"), catalogue, "model", "left_anti"
    )
    return with_status.join(
        aggregate(unknown_models, [KEY], strangers="count(*)"), KEY, "left"
    ).selectExpr(
        KEY,
        "sheet_rows",
        "versions",
        "status",
        "if(status = 'accepted', array_contains(listed, model) IS FALSE, NULL) AS model_unlisted",
        "if(status = 'accepted', coalesce(strangers, 0), NULL) AS unknown_models",
    )


def revision_summary(
    hub_before: DataFrame, revised: Batch, sheet: DataFrame
) -> DataFrame:
    """Return a ``reviewed`` flag and the old and new tags for each campaign in a batch."""
    return (
        hub_before.selectExpr(KEY, "model AS old_model")
        .join(revised.hub.selectExpr(KEY, "model AS hub_model"), KEY)
        .join(revised.detail.selectExpr(KEY, "model AS detail_model"), KEY)
        .join(
            get_accepted_reviews(sheet).selectExpr(KEY, "true AS on_sheet"), KEY, "left"
        )
        .selectExpr(
            KEY,
            "on_sheet IS TRUE AS reviewed",
            "old_model",
            "hub_model",
            "detail_model",
        )
    )


def review_agreement(tagged: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute per-product precision and recall of automatic tags, using reviews as ground truth."""
    reviews = get_accepted_reviews(sheet).selectExpr(KEY, "model AS by_hand")
    tag_pairs = tagged.selectExpr(KEY, "nullif(model, '') AS by_rule").join(
        reviews, KEY
    )
    unpivoted = tag_pairs.selectExpr(
        "stack(2, by_rule, true, by_hand, false) AS (model, is_automatic)",
        "by_rule <=> by_hand AS same",
    )
    counts = aggregate(
        unpivoted,
        ["model"],
        automatic="count_if(is_automatic)",
        reviewed="count_if(NOT is_automatic)",
        agreed="count_if(is_automatic AND same)",
    )
    return with_columns(
        counts,
        tag_precision=safe_ratio("agreed", "automatic"),
        tag_recall=safe_ratio("agreed", "reviewed"),
    )


def ineffective_reviews(
    sheet: DataFrame, detail: DataFrame, hub: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Find corrections that publishing will ignore because it never overwrites stored tags.

    Returns one row per stored table that would still disagree with an accepted review. For the
    bridge table, returns one row per product found only in the review or only in the table.
    """
    reviews = get_accepted_reviews(sheet)
    stored_tags = (
        drop_placeholders(detail)
        .selectExpr(KEY, "'detail' AS stored_in", "model")
        .union(hub.selectExpr(KEY, "'hub'", "model"))
    )
    tag_mismatches = (
        stored_tags.withColumnRenamed("model", "stored_model")
        .join(reviews.selectExpr(KEY, "model AS reviewed_model"), KEY)
        .where("NOT nullif(stored_model, '') <=> reviewed_model")
    )
    stored_products = lookup_join(bridge, reviews, KEY, "left_semi").selectExpr(
        KEY, "model", "true AS stored"
    )
    reviewed_products = reviews.join(bridge.select(KEY).distinct(), KEY).selectExpr(
        KEY, f"explode({split_models('all_models')})", "false"
    )
    product_presence = aggregate(
        stored_products.union(reviewed_products).where("model != ''"),
        [KEY, "model"],
        in_table="bool_or(stored)",
        in_review="bool_or(NOT stored)",
    )
    return tag_mismatches.union(
        product_presence.where("in_table != in_review").selectExpr(
            KEY, "'bridge'", "if(in_table, model, NULL)", "if(in_review, model, NULL)"
        )
    )
