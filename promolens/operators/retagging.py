"""Compare campaign tags under two versions of the rule sheets and restate stored tags."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from promolens.functions.campaigns import IS_EMAIL, split_models
from promolens.operators import tagging
from promolens.operators.cleaning import flag_post_purchase
from promolens.operators.merging import drop_placeholders
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.rule_sheets import RuleSheet


class RuleSet(NamedTuple):
    """One version of the name and text rule sheets."""

    by_name: RuleSheet
    by_text: RuleSheet


def get_retaggable_campaigns(
    detail: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the detail rows that can be retagged, with their current tag as ``stored_model``."""
    stored = drop_placeholders(detail).where("campaign IS NOT NULL")
    return flag_post_purchase(
        stored.withColumnRenamed("model", "stored_model"), settings
    )


def find_tag_changes(
    campaigns: DataFrame,
    creatives: DataFrame,
    old_rules: RuleSet,
    new_rules: RuleSet,
    eligibility_expr: str = IS_EMAIL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return campaigns whose tags differ between the rule sets; ``cause`` names the sheet."""
    old_tags, new_tags = (
        tagging.tag_campaigns(
            campaigns, creatives, *rules, eligibility_expr, settings
        ).selectExpr(
            KEY, f"struct(name_model, text_models, model, all_models) AS {version}"
        )
        for version, rules in (("old", old_rules), ("new", new_rules))
    )

    def model_diff_expr(left: str, right: str) -> str:
        arrays = ", ".join(
            split_models(f"{version}.all_models") for version in (left, right)
        )
        return f"nullif(array_join(sort_array(array_except({arrays})), ','), '')"

    is_unchanged = "old.model <=> new.model AND old.all_models <=> new.all_models"
    return (
        old_tags.join(new_tags, KEY)
        .where(f"NOT ({is_unchanged})")
        .selectExpr(
            KEY,
            "old.model AS old_model",
            "new.model AS new_model",
            "old.all_models AS old_all_models",
            "new.all_models AS new_all_models",
            f"{model_diff_expr('new', 'old')} AS models_added",
            f"{model_diff_expr('old', 'new')} AS models_removed",
            """CASE WHEN old.text_models <=> new.text_models THEN 'name'
            WHEN old.name_model <=> new.name_model THEN 'text' ELSE 'both' END AS cause""",
        )
    )


def compute_restatements(
    detail: DataFrame, reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``action``, new ``model`` and ``products`` for each stored campaign to restate.

    Accepted reviews take precedence. A rule change applies only if the stored tag matches the
    output of the old rules, since any other tag was set manually or by rules that no longer exist.
    """
    stored = drop_placeholders(detail).selectExpr(KEY, "model AS stored_model")
    reviewed = reviews.join(stored, KEY, "left_semi").selectExpr(
        KEY, "'reviewed' AS action", "model", "split(all_models, ',') AS products"
    )
    retagged = (
        changes.join(stored, KEY)
        .where("old_model <=> stored_model")
        .join(reviews, KEY, "left_anti")
        .selectExpr(KEY, "'retagged'", "new_model", split_models("new_all_models"))
    )
    return reviewed.union(retagged)
