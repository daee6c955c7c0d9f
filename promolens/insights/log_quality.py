"""Interaction log quality checks: orphan records, late arrivals, duplicates and tracking errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join, bloom_prefilter, repartition_by_keys
from promolens.functions import events
from promolens.functions.sql import literal, safe_ratio
from promolens.schemas import EVENT_COLUMNS, KEY
from promolens.settings import DEFAULT_SETTINGS, Settings

# Maps each metric available in both the reports and the log to its hub column.
_REPORT_COLUMN_MAPPING = {
    "targeted_sent": "targeted_sent",
    "delivery_success": "delivered",
    "opened_displayed": "opened_displayed",
    "clicked": "clicked",
}


def reconcile_with_reports(kpis: DataFrame, hub: DataFrame) -> DataFrame:
    """Compare reported and logged metrics, flagging differences above 10% as a ``mismatch``."""
    reports = hub.selectExpr(
        KEY, f"struct({', '.join(_REPORT_COLUMN_MAPPING.values())}) AS hub"
    )
    stack_args = ", ".join(
        f"'{name}', hub.{column}, {name}"
        for name, column in _REPORT_COLUMN_MAPPING.items()
    )
    measures = kpis.join(reports, KEY).selectExpr(
        KEY,
        f"stack({len(_REPORT_COLUMN_MAPPING)}, {stack_args}) AS (measure, reported, logged)",
    )
    return with_columns(
        measures,
        gap="logged - reported",
        relative_gap=safe_ratio("(logged - reported)", "reported"),
        mismatch="(10BD * abs(logged - reported) > reported) IS NOT FALSE",
    )


def orphan_interactions(
    interactions: DataFrame,
    detail: DataFrame,
    staged: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the event volume and likely ``cause`` for each logged key with no stored campaign.

    The first pass reads only the key column, so the second pass shuffles mostly orphan rows.
    """
    stored_keys = detail.select(KEY)
    orphan_keys = interactions.groupBy(KEY).count().join(stored_keys, KEY, "left_anti")
    volumes = aggregate(
        bloom_prefilter(interactions, orphan_keys, KEY),
        [KEY],
        log_rows="count(*)",
        customers="count(DISTINCT customer_id)",
        first_date="min(ia_date)",
        last_date="max(ia_date)",
    )
    matches_prefixed_key = expr(
        f"concat({literal(settings.key_prefix)}, {KEY}) = full_key"
    )
    return (
        volumes.join(stored_keys, KEY, "left_anti")
        .join(stored_keys.toDF("full_key"), matches_prefixed_key, "left")
        .join(staged.selectExpr(KEY, "true AS is_staged").distinct(), KEY, "left")
        .selectExpr(
            KEY,
            f"""CASE
                WHEN {KEY} IS NULL THEN 'no_key'
                WHEN full_key IS NOT NULL THEN 'prefix_lost'
                WHEN is_staged THEN 'awaiting_publish'
                ELSE 'unknown' END AS cause""",
            "log_rows",
            "customers",
            "first_date",
            "last_date",
        )
    )


def late_arrival_profile(
    interactions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count duplicate, future-dated, on-time, late and very late events per event date."""
    distinct_events = aggregate(
        repartition_by_keys(
            interactions.where("ia_date IS NOT NULL"), EVENT_COLUMNS, interactions
        ),
        EVENT_COLUMNS,
        copies="count(*)",
        delay="datediff(to_date(min(loaded_at)), ia_date)",
    )
    return aggregate(
        distinct_events,
        ["ia_date"],
        events="count(*)",
        replays="sum(copies - 1)",
        dated_ahead="count_if(delay < 0)",
        on_time="count_if(delay IN (0, 1))",
        late=f"count_if(delay BETWEEN 2 AND {settings.lookback_days})",
        very_late=f"count_if(delay > {max(settings.lookback_days, 1)})",
        max_delay="max(delay)",
    )


def funnel_gaps(interactions: DataFrame) -> DataFrame:
    """Count customers with inconsistent event sequences per campaign."""
    is_relevant = f"{events.IS_DELIVERY_OR_RESPONSE} OR {events.IS_BOUNCE}"
    per_customer = aggregate(
        interactions.where(events.HAS_CUSTOMER_AND_CAMPAIGN).where(is_relevant),
        [KEY, "customer_id"],
        delivered=f"bool_or({events.IS_DELIVERY})",
        bounced=f"bool_or({events.IS_BOUNCE})",
        opened=f"bool_or({events.IS_OPEN})",
        clicked=f"bool_or({events.IS_CLICK})",
        first_delivery=events.first_event_date(events.IS_DELIVERY),
        first_response=events.first_event_date(events.IS_RESPONSE),
    )
    return aggregate(
        per_customer,
        [KEY],
        customers="count(*)",
        click_without_open="count_if(clicked AND NOT opened)",
        response_without_delivery="count_if((opened OR clicked) AND NOT delivered)",
        delivered_and_bounced="count_if(delivered AND bounced)",
        response_before_delivery="count_if(first_response < first_delivery)",
    )


def hard_bounce_resends(interactions: DataFrame) -> DataFrame:
    """Count the campaigns e-mailed to each customer after their first hard bounce.

    ``suppress`` is false only for customers who opened an e-mail after their last hard bounce.
    """
    valid_events = interactions.where(events.HAS_CUSTOMER_AND_DATE).select(
        *EVENT_COLUMNS
    )
    is_open = events.has_type("EMAIL_OPENED")
    bounced_customers = aggregate(
        valid_events.where(events.IS_HARD_BOUNCE),
        ["customer_id"],
        first_bounce="min(ia_date)",
        last_bounce="max(ia_date)",
    )
    bounced_customers = materialize(bounced_customers, "hard-bounces")
    email_events = valid_events.where(f"{events.IS_EMAIL_SEND} OR {is_open}")
    candidate_events = bloom_prefilter(email_events, bounced_customers, "customer_id")
    is_resend = f"{events.IS_EMAIL_SEND} AND ia_date > first_bounce"
    return aggregate(
        lookup_join(candidate_events, bounced_customers, "customer_id").where(
            "ia_date >= first_bounce"
        ),
        ["customer_id", "first_bounce", "last_bounce"],
        campaigns_after=f"count(DISTINCT if({is_resend}, {KEY}, NULL))",
        suppress=f"NOT bool_or({is_open} AND ia_date > last_bounce)",
    )
