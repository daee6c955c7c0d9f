"""Build staging loads: campaigns awaiting publication, deduplicated and checked for conflicts once.

A load has one row per distinct ``campaign`` struct and ``all_models`` value in its input, along
with its ``products``, its row count (``copies``) and the number of ``versions`` of its key. There
is no way to choose between conflicting versions, within or across loads, so those keys are not
published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.skew import lookup_join
from promolens.functions.campaigns import split_models
from promolens.operators.batches import Batch, get_detail_columns
from promolens.schemas import HUB_EXPORT_COLUMNS, KEY


def build_staging_load(batch: Batch | DataFrame) -> DataFrame:
    """Build a load from a batch, or from detail rows with ``all_models``.

    Detail rows may contain duplicates or conflicts.
    """
    if isinstance(batch, Batch):
        product_lists = aggregate(
            batch.bridge, [KEY], products="sort_array(collect_list(model))"
        )
        campaigns = batch.detail.selectExpr(KEY, "struct(*) AS campaign")
        return campaigns.join(product_lists, KEY, "left").selectExpr(
            KEY,
            "campaign",
            "array_join(products, ',') AS all_models",
            "1L AS copies",
            "coalesce(products, array()) AS products",
            "1L AS versions",
        )
    deduplicated = aggregate(
        batch,
        [
            KEY,
            f"struct({', '.join(get_detail_columns(batch))}) AS campaign",
            "all_models",
        ],
        copies="count(*)",
    )
    with_products = with_columns(
        deduplicated, products=f"sort_array({split_models('all_models')})"
    )
    # Referencing `copies` in the count lets both sides of the join reuse the same shuffle.
    version_counts = aggregate(deduplicated, [KEY], versions="count_if(copies > 0)")
    return _add_version_counts(with_products, version_counts, batch)


def combine_loads(loads: Sequence[DataFrame]) -> DataFrame:
    """Merge loads into one, increasing ``versions`` for keys they would publish differently."""
    if len(loads) == 1:
        return loads[0]
    unioned = union_by_name(loads)
    variants = aggregate(
        unioned, [KEY, "campaign", "products"], versions="max(versions)"
    )
    version_counts = aggregate(
        variants, [KEY], versions="greatest(count(*), max(versions))"
    )
    with_versions = _add_version_counts(
        unioned.drop("versions"), version_counts, unioned
    )
    merged = aggregate(
        with_versions,
        [
            KEY,
            "campaign",
            "products",
            "versions",
            "if(versions > 1, all_models, NULL) AS typed",
        ],
        all_models="min(all_models)",
        copies="sum(copies)",
    )
    return merged.drop("typed")


def _add_version_counts(
    df: DataFrame, version_counts: DataFrame, hot_keys_from: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df,
        version_counts.where("versions > 1"),
        KEY,
        "left",
        hot_keys_from=hot_keys_from,
    )
    return with_columns(joined, versions="coalesce(versions, 1)")


def get_conflict_free_batch(load: DataFrame) -> Batch:
    """Return a batch of the campaigns that have exactly one version."""
    conflict_free = load.where("versions = 1")
    detail = conflict_free.select("campaign.*")
    return Batch(
        hub=detail.selectExpr(*HUB_EXPORT_COLUMNS),
        detail=detail,
        bridge=conflict_free.selectExpr(KEY, "explode(products) AS model"),
    )


def get_conflicting_rows(load: DataFrame) -> DataFrame:
    """Return the original rows, including duplicates, of campaigns with multiple versions."""
    exploded = load.where("versions > 1").selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return exploded.select("campaign.*", "all_models")
