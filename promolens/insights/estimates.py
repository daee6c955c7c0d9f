"""Approximate audience sizes, computed by shuffling bounded-size sketches instead of customers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns, with_columns_evaluated_once
from promolens.core.scratch import materialize_with_metrics
from promolens.core.skew import lookup_join, repartition_by_keys
from promolens.functions import events
from promolens.operators.kpis import FUNNEL_STAGES
from promolens.operators.products import campaign_products
from promolens.schemas import KEY

# 2^13 HLL registers or theta sketch entries give a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13
SKETCHES_PER_TILE = 256

_CUSTOMER_HASH = "if(customer_id IS NULL, NULL, xxhash64(customer_id))"


def campaign_funnel(interactions: DataFrame) -> DataFrame:
    """Estimate distinct customers at the send, delivery, open and click stages per campaign."""
    estimates = {
        stage: f"""hll_sketch_estimate(hll_sketch_agg(
            if({events.has_type(*FUNNEL_STAGES[stage])}, customer, NULL), {HLL_LG_CONFIG_K}))"""
        for stage in (
            "targeted_sent",
            "delivery_success",
            "opened_displayed",
            "clicked",
        )
    }
    funnel_events = interactions.where(f"{KEY} IS NOT NULL AND {events.IS_COUNTED}")
    return aggregate(
        with_columns(funnel_events, customer=_CUSTOMER_HASH), [KEY], **estimates
    )


def daily_reach_sketches(interactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the customers reached per product and day.

    Events are pre-aggregated per campaign, so the join only processes sketches.
    """
    per_campaign = aggregate(
        interactions.where(f"{events.IS_COMPLETE} AND {events.IS_DELIVERY}"),
        [KEY, "ia_date"],
        sketch=f"hll_sketch_agg({_CUSTOMER_HASH}, {HLL_LG_CONFIG_K})",
    )
    return aggregate(
        _join_sketches_to_products(per_campaign, bridge),
        ["model", "ia_date"],
        sketch="hll_union_agg(sketch)",
    )


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over each trailing window using only the daily sketches."""
    reach_exprs = [
        f"""hll_sketch_estimate(hll_union_agg(sketch) OVER (
            PARTITION BY model ORDER BY day RANGE {days - 1} PRECEDING)) AS reach_{days}d"""
        for days in window_days
    ]
    return with_columns(sketches, day="unix_date(ia_date)").selectExpr(
        "model", "ia_date", *reach_exprs
    )


def model_overlap(interactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for every pair of products with an audience.

    The result is a triangular product matrix computed from one theta sketch per product. It is
    partitioned into as many tiles as needed, each about ``SKETCHES_PER_TILE`` products per side.
    Each pair needs only one intersection, since the union size follows by inclusion-exclusion.
    """
    per_campaign = aggregate(
        interactions.where(
            f"{events.HAS_CUSTOMER_AND_CAMPAIGN} AND {events.IS_DELIVERY}"
        ),
        [KEY],
        sketch=f"theta_sketch_agg({_CUSTOMER_HASH}, {HLL_LG_CONFIG_K})",
    )
    per_product = aggregate(
        _join_sketches_to_products(per_campaign, bridge),
        ["model"],
        sketch=f"theta_union_agg(sketch, {HLL_LG_CONFIG_K})",
    )
    with_counts = with_columns(per_product, customers="theta_sketch_estimate(sketch)")
    audiences, metrics = materialize_with_metrics(
        with_counts, "audiences", products="count(*)"
    )
    parallelism = bridge.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(metrics["products"] / SKETCHES_PER_TILE), math.isqrt(2 * parallelism)
    )

    def replicate_to_tiles(alias: str, bucket_range: str) -> DataFrame:
        bucketed = with_columns(audiences, own=f"pmod(hash(model), {num_buckets})")
        replicated = with_columns(bucketed, other=f"explode(sequence({bucket_range}))")
        tiled = with_columns(replicated, high="greatest(own, other)").selectExpr(
            f"struct(model, sketch, customers, own) AS {alias}",
            "int(high * (high + 1L) DIV 2 + least(own, other)) AS tile",
        )
        return tiled.repartitionById(num_buckets * (num_buckets + 1) // 2, "tile")

    pairs = replicate_to_tiles("a", f"own, {num_buckets - 1}").join(
        replicate_to_tiles("b", "0, own").hint("merge"), "tile"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))"
    overlaps = with_columns_evaluated_once(
        pairs.where("a.own < b.own OR a.model < b.model"),
        shared=f"least({intersection_size}, a.customers, b.customers)",
    )
    return overlaps.selectExpr(
        "least(a.model, b.model) AS model_a",
        "greatest(a.model, b.model) AS model_b",
        "a.customers + b.customers - shared AS either_customers",
        "shared AS shared_customers",
    )


def _join_sketches_to_products(sketches: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join campaign sketches to each ``model``, splitting skewed campaigns with many products."""
    return lookup_join(campaign_products(bridge), sketches, KEY, hot_keys_from=bridge)


def contact_quantiles(interactions: DataFrame, detail: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of campaigns delivered per customer, by market and month."""
    deliveries = interactions.where(
        f"{events.IS_COMPLETE} AND {events.IS_DELIVERY}"
    ).selectExpr(KEY, "customer_id", "trunc(ia_date, 'month') AS month")
    deduplicated = repartition_by_keys(
        deliveries, deliveries.columns, interactions
    ).distinct()
    markets = detail.select(KEY, "market_area").distinct()
    with_market = lookup_join(deduplicated, markets, KEY, hot_keys_from=deliveries)
    group_cols = ["market_area", "month", "customer_id"]
    repartitioned = repartition_by_keys(with_market, group_cols, interactions)
    campaign_counts = aggregate(repartitioned, group_cols, campaigns="count(*)")
    quantiles = "percentile_approx(campaigns, array(0.5, 0.9, 0.99), 10000)"
    return aggregate(
        campaign_counts,
        ["market_area", "month"],
        customers="count(*)",
        max_load="max(campaigns)",
        p50=f"{quantiles}[0]",
        p90=f"{quantiles}[1]",
        p99=f"{quantiles}[2]",
    )
