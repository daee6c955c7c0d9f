"""Streaming jobs over the interaction log. Each starts its queries and returns its output table."""

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.functions import events
from promolens.operators import kpis
from promolens.schemas import EVENT_COLUMNS, KEY
from promolens.sources.store import Store
from promolens.streaming.jobs import LiveTable, StreamJob, flag_first_occurrences
from promolens.streaming.sightings import SeenKeysTable

_CAMPAIGNS_TABLE = "campaigns"


def _add_channel_metrics(counts: DataFrame, store: Store) -> DataFrame:
    return kpis.add_channel_metrics(counts, store.read(_CAMPAIGNS_TABLE))


EVENTS = LiveTable("events")
CAMPAIGN_KPIS = LiveTable("campaign_kpis", [KEY], finish=_add_channel_metrics)
ROLLING_ENGAGEMENT = LiveTable(
    "rolling_engagement", ["market_area", "channel", "window_end"]
)
ATTRIBUTED_CLICKS = LiveTable(
    "attributed_clicks", ["customer_id", KEY, "ia_type", "click_date"]
)
DAILY_BOUNCES = LiveTable("daily_bounces", [KEY, "ia_date"])
TABLES = (EVENTS, CAMPAIGN_KPIS, ROLLING_ENGAGEMENT, ATTRIBUTED_CLICKS, DAILY_BOUNCES)

INCOMPLETE_EVENTS_TABLE = "incomplete_events"

ROLLING_WINDOW_DAYS = 7
ATTRIBUTION_WINDOW_DAYS = 7


def ingest_events(job: StreamJob, log: DataFrame) -> LiveTable:
    """Deduplicate and store counted events. Quarantine those missing a customer, campaign or date."""
    counted_events = log.where(events.IS_COUNTED)
    job.quarantine(
        INCOMPLETE_EVENTS_TABLE, counted_events.where(f"NOT {events.IS_COMPLETE}")
    )
    seen_events = SeenKeysTable(EVENTS.name, EVENT_COLUMNS, "ia_date")
    job.maintain(EVENTS, counted_events.where(events.IS_COMPLETE), seen_events.first_in)
    return EVENTS


def track_campaign_kpis(
    job: StreamJob, log: DataFrame, campaigns: DataFrame
) -> LiveTable:
    """Maintain exact KPIs for ``campaigns``, counting each customer once per funnel stage.

    All campaign keys are counted, and ``campaigns`` is only applied at read time. A campaign
    added on a later restart therefore includes all its earlier events.
    """
    Store(job.spark, job.root).save(
        {_CAMPAIGNS_TABLE: campaigns.select(KEY, "channel")}
    )
    stage_conditions = {
        stage: events.has_type(*types) for stage, types in kpis.FUNNEL_STAGES.items()
    }
    funnel_events = kpis.build_funnel_events(log)

    def compute_campaign_updates(new_events: DataFrame, store: Store) -> DataFrame:
        increments = aggregate(
            new_events,
            [KEY],
            **{
                s: f"count(if(click IS NULL AND {s}, customer_id, NULL))"
                for s in stage_conditions
            },
            clicked_non_unique="count(customer_id, click)",
        )
        return CAMPAIGN_KPIS.totals(store, increments)

    seen_stages = SeenKeysTable(
        "stages_reached", [KEY, "customer_id", "click"], KEY, stage_conditions
    )
    job.count_once(CAMPAIGN_KPIS, funnel_events, seen_stages, compute_campaign_updates)
    return CAMPAIGN_KPIS


def track_rolling_engagement(
    job: StreamJob, log: DataFrame, detail: DataFrame
) -> LiveTable:
    """Maintain rolling seven-day counts of deliveries, opens and clicks per market and channel.

    New events are pre-aggregated by campaign and day before being joined and exploded into windows.
    """
    metrics = {
        "deliveries": events.IS_DELIVERY,
        "opens": events.IS_OPEN,
        "clicks": events.IS_CLICK,
    }
    engagement_events = log.where(
        f"{events.IS_COMPLETE} AND {events.IS_DELIVERY_OR_RESPONSE}"
    )

    def compute_window_updates(new_events: DataFrame, store: Store) -> DataFrame:
        daily_counts = aggregate(
            new_events,
            [KEY, "ia_date"],
            **{
                metric: f"count_if({condition})"
                for metric, condition in metrics.items()
            },
        )
        windows = with_columns(
            daily_counts.join(detail.select(KEY, "market_area", "channel"), KEY),
            window_end=f"explode(sequence(ia_date, date_add(ia_date, {ROLLING_WINDOW_DAYS - 1})))",
        )
        increments = aggregate(
            windows,
            ROLLING_ENGAGEMENT.key,
            **{metric: f"sum({metric})" for metric in metrics},
        )
        return ROLLING_ENGAGEMENT.totals(store, increments)

    seen_events = SeenKeysTable("rolling_events", EVENT_COLUMNS, "ia_date")
    job.count_once(
        ROLLING_ENGAGEMENT, engagement_events, seen_events, compute_window_updates
    )
    return ROLLING_ENGAGEMENT


def attribute_clicks(job: StreamJob, log: DataFrame) -> LiveTable:
    """Attribute each click to the latest delivery on the same channel in the preceding week.

    Events can arrive in any order. The state per customer, campaign, click type and eight-week
    period is two bitmaps of days: one for clicks, one for deliveries. Both start a week before
    the period, so a delivery near the end of one period is also recorded in the next.
    """
    period_days = 63 - ATTRIBUTION_WINDOW_DAYS
    attribution_events = log.where(
        f"{events.IS_COMPLETE} AND ({events.IS_DELIVERY} OR {events.IS_CLICK})"
    )
    is_email = events.has_type("EMAIL_OUTBOUND", "CLICK_THROUGH")

    def bitmap_start_expr(date_expr: str) -> str:
        return f"date_sub({date_expr}, pmod(unix_date({date_expr}), {period_days}) + {ATTRIBUTION_WINDOW_DAYS})"

    window_end_expr = (
        f"date_add(ia_date, if({events.IS_CLICK}, 0, {ATTRIBUTION_WINDOW_DAYS}))"
    )
    events_by_period = with_columns(
        attribution_events,
        click_type=f"if({is_email}, 'CLICK_THROUGH', 'PUSH_CLICK')",
        day_zero=f"explode(array_distinct(array({bitmap_start_expr('ia_date')}, {bitmap_start_expr(window_end_expr)})))",
    )
    day_bit_expr = "shiftleft(1L, datediff(ia_date, day_zero))"
    day_bitmaps = aggregate(
        events_by_period,
        ["customer_id", KEY, "click_type", "day_zero"],
        clicks=f"bit_or(if({events.IS_CLICK}, {day_bit_expr}, 0))",
        deliveries=f"bit_or(if({events.IS_CLICK}, 0, {day_bit_expr}))",
    )
    clicks = with_columns(
        day_bitmaps.where("clicks != 0"),
        day=f"explode(sequence({ATTRIBUTION_WINDOW_DAYS}, 62))",
    ).where("getbit(clicks, day) = 1")
    lag_cases = " ".join(
        f"WHEN getbit(deliveries, day - {lag}) = 1 THEN {lag}"
        for lag in range(ATTRIBUTION_WINDOW_DAYS + 1)
    )
    attributed_clicks = with_columns(
        clicks, lag_days=f"CASE {lag_cases} END"
    ).selectExpr(
        "customer_id",
        KEY,
        "click_type AS ia_type",
        "date_add(day_zero, day) AS click_date",
        "date_add(day_zero, day - lag_days) AS delivery_date",
        "lag_days",
    )
    job.maintain(ATTRIBUTED_CLICKS, attributed_clicks)
    return ATTRIBUTED_CLICKS


def track_bounces(
    job: StreamJob, log: DataFrame, min_targeted: int = 20, alert_percent: int = 10
) -> LiveTable:
    """Maintain each email campaign's daily bounce rate, with an ``alert`` flag.

    Later events can lower a rate again, which clears the flag.
    """
    metrics = {
        "targeted": "true",
        "bounced": events.IS_BOUNCE,
        "hard_bounced": events.IS_HARD_BOUNCE,
    }
    email_sends = log.where(f"{events.IS_COMPLETE} AND {events.IS_EMAIL_SEND}")

    def compute_daily_updates(new_events: DataFrame, store: Store) -> DataFrame:
        increments = aggregate(
            new_events,
            DAILY_BOUNCES.key,
            **{metric: f"count_if({metric})" for metric in metrics},
        )
        return with_columns(
            DAILY_BOUNCES.totals(store, increments),
            bounce_rate="bounced / targeted",
            alert=f"targeted >= {min_targeted} AND 100 * bounced >= {alert_percent} * targeted",
        )

    first_occurrences = flag_first_occurrences(
        email_sends, [*DAILY_BOUNCES.key, "customer_id"], **metrics
    )
    job.maintain(DAILY_BOUNCES, first_occurrences, compute_daily_updates)
    return DAILY_BOUNCES
