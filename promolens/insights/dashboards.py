"""Metrics for the campaign and product dashboards."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.ranking import top_n_per_group
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join
from promolens.functions import events
from promolens.functions.campaigns import split_models
from promolens.functions.sql import safe_ratio
from promolens.operators import products
from promolens.operators.merging import drop_placeholders
from promolens.schemas import COUNTER_COLUMNS, KEY

_OPEN_RATE = safe_ratio("opened_displayed", "delivery_success")
_CLICK_RATE = safe_ratio("clicked", "delivery_success")


def _sum_counters(counters: Iterable[str]) -> dict[str, str]:
    return {name: f"coalesce(sum({name}), 0)" for name in counters}


def _with_month(detail: DataFrame) -> DataFrame:
    return with_columns(drop_placeholders(detail), month="trunc(date, 'month')")


def model_engagement_monthly(detail: DataFrame, bridge: DataFrame) -> DataFrame:
    """Aggregate stored metrics by product, market and month.

    A campaign is attributed in full to each of its products.
    """
    campaigns = _with_month(detail).withColumnRenamed("model", "main_model")
    totals = aggregate(
        campaigns.join(products.campaign_products(bridge), KEY),
        ["model", "market_area", "month"],
        campaigns="count(*)",
        main_campaigns="count_if(model = main_model)",
        **_sum_counters(name for name in COUNTER_COLUMNS if name != "delivery_failed"),
    )
    return with_columns(totals, open_rate=_OPEN_RATE, click_rate=_CLICK_RATE)


def market_channel_rollup(detail: DataFrame) -> DataFrame:
    """Aggregate metrics by market, channel and month, including all subtotals.

    ``total_level`` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1 in that
    order). Rows are pre-aggregated so that the cube expands groups rather than campaigns.
    """
    dimensions = ["market_area", "channel", "month"]
    measures = ("campaigns", *COUNTER_COLUMNS)
    pre_aggregated = aggregate(
        _with_month(detail),
        dimensions,
        campaigns="count(*)",
        **_sum_counters(COUNTER_COLUMNS),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        expr("int(grouping_id()) AS total_level"),
        *(expr(f"sum({name}) AS {name}") for name in measures),
    )
    return with_columns(
        cube.selectExpr("total_level", *dimensions, *measures),
        delivery_rate=safe_ratio("delivery_success", "targeted_sent"),
        open_rate=_OPEN_RATE,
        click_rate=_CLICK_RATE,
    )


def top_campaigns(
    kpis: DataFrame, detail: DataFrame, top_n: int = 10, min_deliveries: int = 30
) -> DataFrame:
    """Return the top campaigns by click rate per market and channel, excluding low-volume sends."""
    group_cols = ["market_area", "channel"]
    eligible = kpis.where(f"delivery_success >= {min_deliveries}")
    with_rate = with_columns(
        eligible.join(detail.select(KEY, *group_cols, "model"), KEY),
        click_rate=_CLICK_RATE,
    )
    ranked = top_n_per_group(
        with_rate, group_cols, f"click_rate DESC, delivery_success DESC, {KEY}", top_n
    )
    return ranked.selectExpr(
        KEY, *group_cols, "place", "model", "delivery_success", "clicked", "click_rate"
    )


def post_purchase_cross_sell(tagged: DataFrame) -> DataFrame:
    """Compute cross-sell campaign counts and click rates by owned and promoted product."""
    offers = with_columns(
        tagged.where("ppc AND name_model != ''"),
        promoted_model=f"explode_outer({split_models('all_models')})",
    )
    totals = aggregate(
        offers,
        ["name_model AS owned_model", "promoted_model"],
        campaigns="count(*)",
        lead_campaigns="count_if(model = promoted_model)",
        **_sum_counters(["delivery_success", "clicked"]),
    )
    return with_columns(totals, click_rate=_CLICK_RATE)


def model_co_promotion(bridge: DataFrame) -> DataFrame:
    """Count product co-occurrences in campaigns. A ``lift`` of 1 indicates independence."""
    product_sets = products.count_owners_per_set(
        products.collect_product_sets(bridge.where("model != ''"), KEY)
    )
    product_sets, metrics = materialize_with_metrics(
        product_sets, "line-ups", campaigns="sum(owners)"
    )
    product_counts = products.count_owners_per_product(product_sets)
    pairs = products.count_co_occurrences(product_sets)
    for side in "ab":
        pairs = pairs.join(
            product_counts.toDF(f"model_{side}", f"campaigns_{side}"), f"model_{side}"
        )
    return pairs.selectExpr(
        "model_a",
        "model_b",
        "together",
        "campaigns_a",
        "campaigns_b",
        f"together * {metrics['campaigns'] or 0}D / (double(campaigns_a) * campaigns_b) AS lift",
    )


def model_reach(interactions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count exact distinct customers reached, opening and clicking, per product.

    Products are packed into 64-bit bitmasks to limit join fan-out for campaigns with many products.
    Counts are monthly and overall, with the overall ones rolled up from per-customer monthly rows.
    """
    stages = {
        "reached": events.IS_DELIVERY,
        "opened": events.IS_OPEN,
        "clicked": events.IS_CLICK,
    }
    stage_events = interactions.where(
        f"{events.IS_COMPLETE} AND {events.IS_DELIVERY_OR_RESPONSE}"
    ).selectExpr(
        KEY,
        "customer_id",
        "trunc(ia_date, 'month') AS month",
        *(f"{condition} AS {stage}" for stage, condition in stages.items()),
    )
    bit_positions = products.product_bits(bridge)
    campaign_masks = aggregate(
        lookup_join(bridge, bit_positions, "model"),
        [KEY, "word"],
        promoted="bit_or(shiftleft(1L, bit))",
    )
    campaign_masks = materialize(campaign_masks, "promoted-bits")

    monthly = aggregate(
        lookup_join(stage_events, campaign_masks, KEY),
        ["word", "month", "customer_id"],
        **{stage: f"bit_or(if({stage}, promoted, 0))" for stage in stages},
    )
    overall = aggregate(
        monthly, ["word", "customer_id"], **{s: f"bit_or({s})" for s in stages}
    )
    active_periods = stage_events.selectExpr(
        KEY, "explode(array(month, NULL)) AS month"
    ).distinct()
    campaigns = active_periods.join(
        campaign_masks.withColumnRenamed("promoted", "campaigns"), KEY
    )

    measures = ("campaigns", *stages)
    totals = products.count_bits(
        union_by_name([monthly, overall, campaigns]), ["month"], measures
    )
    return totals.join(bit_positions, ["word", "bit"]).selectExpr(
        "model", "coalesce(left(string(month), 7), 'all') AS period", *measures
    )
