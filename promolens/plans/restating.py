"""Apply late reviews and rule changes to published tags, which regular merges never update."""

from pyspark.sql import DataFrame

from promolens.core.frames import with_columns
from promolens.core.scratch import materialize
from promolens.operators import retagging, review
from promolens.operators.merging import replace_campaigns, update_matched
from promolens.operators.retagging import RuleSet
from promolens.plans.exporting import accept_reviews
from promolens.plans.warehouse import BRIDGE, DETAIL, HUB
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.rule_sheets import get_ignored_rules
from promolens.sources.store import Store

REJECTED_REVIEWS_TABLE = "quarantine/reviews"
IGNORED_RULES_TABLE = "quarantine/rules"


def union_ignored_rules(old_rules: RuleSet, new_rules: RuleSet) -> DataFrame:
    """Return the ignored rules from both rule sets, labeled with a ``version`` column."""
    old_ignored_df = with_columns(get_ignored_rules(*old_rules), version="'old'")
    return old_ignored_df.union(
        with_columns(get_ignored_rules(*new_rules), version="'new'")
    )


def restate_tags(
    warehouse: Store,
    review_sheet_df: DataFrame,
    creatives_df: DataFrame,
    old_rules: RuleSet,
    new_rules: RuleSet,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply a review sheet and rule changes to the stored tags, and return the restatements.

    Detail, hub and bridge are updated in one atomic commit, so a failed run leaves them unchanged.
    The operation is idempotent.
    """
    detail_df, hub_df, bridge_df = map(warehouse.read, (DETAIL, HUB, BRIDGE))
    reviews_df = accept_reviews(review_sheet_df)
    campaigns_df = retagging.get_retaggable_campaigns(detail_df, settings)
    changes_df = retagging.find_tag_changes(
        campaigns_df, creatives_df, old_rules, new_rules, settings=settings
    )
    restated_df = materialize(
        retagging.compute_restatements(detail_df, reviews_df, changes_df),
        "restatements",
    )
    products_df = restated_df.selectExpr(KEY, "explode(products) AS model")
    warehouse.save(
        {
            DETAIL: update_matched(detail_df, restated_df, ["model"]),
            HUB: update_matched(hub_df, restated_df, ["model"]),
            BRIDGE: replace_campaigns(bridge_df, restated_df, products_df),
            REJECTED_REVIEWS_TABLE: review.get_rejected_reviews(
                review_sheet_df, reviews_df
            ),
            IGNORED_RULES_TABLE: union_ignored_rules(old_rules, new_rules),
        }
    )
    return restated_df
