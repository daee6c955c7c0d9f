"""Campaign-to-product joins and product co-occurrence counts.

Product sets are stored as arrays. Their length is bounded by the product catalogue, which does
not grow with the number of campaigns, customers or events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate
from promolens.core.ranking import add_group_row_numbers
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join
from promolens.schemas import KEY

LARGE_SET = 256


def campaign_products(bridge: DataFrame) -> DataFrame:
    """Return the distinct ``(campaign_key, model)`` pairs in the bridge with a non-empty model."""
    return bridge.where("model != ''").select(KEY, "model").distinct()


def join_products(
    facts: DataFrame, bridge: DataFrame, hot_keys_from: DataFrame | None = None
) -> DataFrame:
    """Join facts to their campaign's products, returning one row per fact and ``model``."""
    return lookup_join(
        facts, campaign_products(bridge), KEY, hot_keys_from=hot_keys_from
    )


def product_bits(bridge: DataFrame) -> DataFrame:
    """Assign each ``model`` a bitset position: a 64-bit ``word`` index and a ``bit`` offset."""
    catalogue = (
        bridge.where("model != ''").selectExpr("model", "true AS listed").distinct()
    )
    bit_positions = add_group_row_numbers(catalogue, ["listed"], "model").selectExpr(
        "model", "row_no DIV 64 AS word", "int(row_no & 63) AS bit"
    )
    return materialize(bit_positions, "product-bits")


def count_bits(
    rows: DataFrame, keys: Sequence[str], bitset_columns: Sequence[str]
) -> DataFrame:
    """Count set bits in each bitset column by ``keys``, ``word`` and ``bit``, omitting unused bits."""
    masks = rows.selectExpr(
        "*", f"posexplode(array({', '.join(bitset_columns)})) AS (no, mask)"
    )
    bit_sums = ", ".join(f"sum(shiftright(mask, {bit}) & 1)" for bit in range(64))
    bit_counts = aggregate(
        masks.where("mask != 0"), [*keys, "word", "no"], tallies=f"array({bit_sums})"
    )
    return aggregate(
        bit_counts.selectExpr("*", "posexplode(tallies) AS (bit, tally)").where(
            "tally > 0"
        ),
        [*keys, "word", "bit"],
        **{
            name: f"sum(if(no = {index}, tally, 0))"
            for index, name in enumerate(bitset_columns)
        },
    )


def collect_product_sets(pairs: DataFrame, owner: str) -> DataFrame:
    """Collect the distinct products of each ``owner`` into a sorted ``models`` array."""
    return aggregate(pairs, [owner], models="sort_array(collect_set(model))")


def count_owners_per_set(product_sets: DataFrame) -> DataFrame:
    """Count the ``owners`` of each distinct ``models`` array."""
    return aggregate(product_sets, ["models"], owners="count(*)")


def count_owners_per_product(weighted_sets: DataFrame) -> DataFrame:
    """Count the ``owners`` of each ``model``, given the output of :func:`count_owners_per_set`."""
    exploded = weighted_sets.selectExpr("explode(models) AS model", "owners")
    return aggregate(exploded, ["model"], owners="sum(owners)")


def count_co_occurrences(weighted_sets: DataFrame) -> DataFrame:
    """Count the owners of each product pair ``model_a < model_b`` as ``together``.

    The input is the output of :func:`count_owners_per_set`, so each set is expanded once regardless
    of how many owners share it, and counts are partially aggregated before the shuffle. Large sets
    are exploded and repartitioned first so that no single task generates all of their pairs.
    """
    is_large = f"size(models) > {LARGE_SET}"

    def explode_models(condition: str) -> DataFrame:
        return weighted_sets.where(condition).selectExpr(
            "*", "posexplode(models) AS (index, model_a)"
        )

    exploded = explode_models(f"NOT {is_large}").union(
        explode_models(is_large).repartition("index")
    )
    model_b_expr = "explode(slice(models, index + 2, size(models))) AS model_b"
    return aggregate(
        exploded.selectExpr("model_a", model_b_expr, "owners"),
        ["model_a", "model_b"],
        together="sum(owners)",
    )
