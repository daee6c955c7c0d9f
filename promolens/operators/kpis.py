"""Exact engagement metrics computed from the interaction log."""

from datetime import date

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.skew import bloom_prefilter, repartition_by_keys
from promolens.functions import events
from promolens.functions.campaigns import IS_EMAIL
from promolens.functions.sql import literal
from promolens.schemas import EVENT_COLUMNS, KEY, KPI_VALUE_COLUMNS
from promolens.settings import DEFAULT_SETTINGS, Settings

# Maps each distinct-customer metric to the event types that count towards it.
FUNNEL_STAGES = {
    "targeted_sent": events.SENDS,
    "delivery_success": events.DELIVERIES,
    "opened_displayed": events.OPENS,
    "clicked": events.CLICKS,
    "bounced": events.BOUNCES,
    "push_outbound": events.PUSH_SENDS,
}


def filter_recent_campaigns(
    campaigns: DataFrame,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep campaigns dated since the start of the KPI lookback from ``as_of`` (default today)."""
    as_of_expr = literal(as_of) if as_of else "current_date()"
    return campaigns.where(
        f"date >= add_months({as_of_expr}, -{settings.kpi_window_months})"
    )


def deduplicate_events(interactions: DataFrame) -> DataFrame:
    """Return one row per counted event, with its number of ``copies`` and ``first_load_date``."""
    return aggregate(
        repartition_by_keys(
            interactions.where(events.IS_COUNTED), EVENT_COLUMNS, interactions
        ),
        EVENT_COLUMNS,
        copies="count(*)",
        first_load_date="to_date(min(loaded_at))",
    )


def build_funnel_events(interactions: DataFrame) -> DataFrame:
    """Add a ``click`` key to counted events so that one grouping supports all seven metrics.

    Every event is emitted with a null ``click`` for the distinct-customer counts. Click events are
    emitted a second time, keyed by type and date, for the distinct-click count.
    """
    click_key = "concat_ws(' ', ia_type, ia_date)"
    click_keys = f"if({events.IS_CLICK}, array(NULL, {click_key}), array(NULL))"
    counted_events = interactions.where(events.IS_COUNTED)
    return counted_events.selectExpr(
        KEY, "customer_id", "ia_type", f"explode({click_keys}) AS click"
    )


def compute_funnel_counts(interactions: DataFrame) -> DataFrame:
    """Count distinct customers per funnel stage, and distinct clicks, for each campaign.

    Six ``count(DISTINCT)`` aggregates would expand the log sixfold. Instead, stages are encoded in
    a bitmask and the log is shuffled once by campaign and customer, which also avoids skew from
    hot campaigns.
    """
    stage_bits = {stage: 1 << index for index, stage in enumerate(FUNNEL_STAGES)}
    when_clauses = " ".join(
        f"WHEN '{event_type}' THEN {sum(stage_bits[s] for s, event_types in FUNNEL_STAGES.items() if event_type in event_types)}"
        for event_type in events.COUNTED_TYPES
    )
    stage_masks = aggregate(
        build_funnel_events(interactions),
        [KEY, "customer_id", "click"],
        stages=f"bit_or(CASE ia_type {when_clauses} END)",
    )
    return aggregate(
        stage_masks,
        [KEY],
        **{
            stage: f"count(if(click IS NULL AND stages & {bit} > 0, customer_id, NULL))"
            for stage, bit in stage_bits.items()
        },
        clicked_non_unique="count(customer_id, click)",
    )


def add_channel_metrics(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner join ``counts`` to ``campaigns`` and add the two channel-dependent columns.

    Email logs failures as bounces. Other channels do not, so their failures are sends minus
    deliveries, and a label records whether deliveries were used as a fallback for unlogged sends.
    """
    return with_columns(
        counts.join(campaigns.select(KEY, "channel"), KEY),
        delivery_failed=f"if({IS_EMAIL}, bounced, targeted_sent - delivery_success)",
        push_targeted_sent_event=f"""CASE WHEN NOT {IS_EMAIL} THEN
            if(targeted_sent = push_outbound, 'PUSH_OUTBOUND', 'PUSH_OUTBOUND + PUSH_DELIVERED')
            END""",
    )


def compute_campaign_kpis(campaigns: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one performance row per campaign with a counted event. Replayed events count once."""
    counts = compute_funnel_counts(bloom_prefilter(interactions, campaigns, KEY))
    return add_channel_metrics(counts, campaigns).selectExpr(KEY, *KPI_VALUE_COLUMNS)
