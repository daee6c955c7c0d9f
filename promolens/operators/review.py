"""Build the sheet for manual tag review and apply the reviewers' edits."""

from pyspark.sql import DataFrame

from promolens.core.frames import with_columns
from promolens.core.skew import lookup_join
from promolens.functions.sql import quote_identifier
from promolens.operators.batches import Batch, get_conflict_free_rows
from promolens.operators.merging import update_matched
from promolens.schemas import KEY, REVIEW_COLUMNS


def build_review_sheet(tagged: DataFrame) -> DataFrame:
    """Flatten tagged campaigns to scalar columns, with the key and two editable columns first."""
    flattened = with_columns(
        tagged,
        src_order="string(src_order)",
        ppc="int(ppc)",
        text_models="array_join(text_models, ',')",
    )
    other_columns = [
        quote_identifier(name)
        for name in flattened.columns
        if name not in REVIEW_COLUMNS
    ]
    return flattened.selectExpr(*REVIEW_COLUMNS, *other_columns)


def normalize_review_sheet(sheet: DataFrame) -> DataFrame:
    """Select the key and the editable columns, converting empty strings to null."""
    return sheet.selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in REVIEW_COLUMNS)
    )


def get_accepted_reviews(sheet: DataFrame) -> DataFrame:
    """Return one review per campaign, excluding null keys and campaigns with conflicting rows."""
    return get_conflict_free_rows(
        normalize_review_sheet(sheet).where(f"{KEY} IS NOT NULL")
    )


def get_rejected_reviews(sheet: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the sheet rows that are not in ``accepted``, with a rejection ``reason``."""
    rejected = lookup_join(normalize_review_sheet(sheet), accepted, KEY, "left_anti")
    return with_columns(rejected, reason=f"if({KEY} IS NULL, 'no_key', 'conflict')")


def apply_reviews(batch: Batch, reviews: DataFrame) -> Batch:
    """Apply accepted reviews to the campaigns in a batch, matching by key.

    ``model`` overwrites the tag in hub and detail, and a blank clears it. ``all_models`` replaces
    the bridge rows with its entries exactly as entered. Neither column affects the other's tables.
    """
    unreviewed_bridge = batch.bridge.join(reviews, KEY, "left_anti")
    reviewed_bridge = reviews.join(batch.hub, KEY, "left_semi").selectExpr(
        KEY, "explode(split(all_models, ',')) AS model"
    )
    return Batch(
        hub=update_matched(batch.hub, reviews, ["model"]),
        detail=update_matched(batch.detail, reviews, ["model"]),
        bridge=unreviewed_bridge.unionByName(reviewed_bridge),
    )
