"""Customer engagement metrics over time.

All window functions run on rows pre-aggregated by day, month, lag or product, so partition size is
bounded by the date range or the product catalogue rather than by log volume.
"""

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.ranking import top_n_per_group
from promolens.functions import events
from promolens.operators.contacts import get_delivered_contacts
from promolens.operators.products import join_products
from promolens.schemas import KEY


def response_lag_curve(interactions: DataFrame, detail: DataFrame) -> DataFrame:
    """Compute the distribution of days from delivery to first open and first click per channel."""
    lags = get_delivered_contacts(interactions).selectExpr(
        KEY,
        """stack(2,
            'open', datediff(open_date, delivery_date),
            'click', datediff(click_date, delivery_date)) AS (response, lag_days)""",
    )
    per_campaign = aggregate(
        lags.where("lag_days >= 0"),
        [KEY, "response", "lag_days"],
        responders="count(*)",
    )
    curve = aggregate(
        per_campaign.join(detail.select(KEY, "channel"), KEY),
        ["channel", "response", "lag_days"],
        responders="sum(responders)",
    )
    window = "PARTITION BY channel, response"
    running_total = f"sum(responders) OVER ({window} ORDER BY lag_days)"
    return with_columns(
        curve, cumulative_share=f"{running_total} / sum(responders) OVER ({window})"
    )


def favourite_products(
    interactions: DataFrame, bridge: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each customer's top products, ranked by campaigns clicked, opened, then recency."""
    responses = interactions.where(
        f"{events.HAS_CUSTOMER_AND_CAMPAIGN} AND {events.IS_RESPONSE}"
    )
    per_campaign = aggregate(
        responses,
        ["customer_id", KEY],
        clicked=f"bool_or({events.IS_CLICK})",
        opened=f"bool_or({events.IS_OPEN})",
        last_date="max(ia_date)",
    )
    affinities = aggregate(
        join_products(per_campaign, bridge, hot_keys_from=responses),
        ["customer_id", "model"],
        clicked_campaigns="count_if(clicked)",
        opened_campaigns="count_if(opened)",
        last_date="max(last_date)",
    )
    order_by = "clicked_campaigns DESC, opened_campaigns DESC, last_date DESC NULLS LAST, model"
    return top_n_per_group(affinities, ["customer_id"], order_by, top_n).selectExpr(
        "customer_id",
        "place",
        "model",
        "clicked_campaigns",
        "opened_campaigns",
        "last_date",
    )


def contact_fatigue(interactions: DataFrame, days: int = 7) -> DataFrame:
    """Compute open and click rates by number of messages received in the preceding ``days``."""
    daily = aggregate(
        get_delivered_contacts(interactions),
        ["customer_id", "unix_date(delivery_date) AS day"],
        messages="count(*)",
        opened="count(open_date)",
        clicked="count(click_date)",
    )
    window = f"PARTITION BY customer_id ORDER BY day RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
    by_frequency = aggregate(
        with_columns(
            daily, prior_messages=f"coalesce(sum(messages) OVER ({window}), 0)"
        ),
        ["prior_messages"],
        messages="sum(messages)",
        customers="count(DISTINCT customer_id)",
        opened="sum(opened)",
        clicked="sum(clicked)",
    )
    return with_columns(
        by_frequency, open_rate="opened / messages", click_rate="clicked / messages"
    )


def engagement_cohorts(interactions: DataFrame) -> DataFrame:
    """Group customers into cohorts by first delivery month and compute monthly engagement."""
    monthly = aggregate(
        interactions.where(
            f"{events.HAS_CUSTOMER_AND_DATE} AND {events.IS_DELIVERY_OR_RESPONSE}"
        ),
        ["customer_id", "trunc(ia_date, 'month') AS month"],
        reached=f"bool_or({events.IS_DELIVERY})",
        engaged=f"bool_or({events.IS_RESPONSE})",
    )
    with_cohort = with_columns(
        monthly,
        cohort_month="min(if(reached, month, NULL)) OVER (PARTITION BY customer_id)",
    )
    cohort_counts = aggregate(
        with_cohort.where("month >= cohort_month"),
        ["cohort_month", "month"],
        reached="count_if(reached)",
        engaged="count_if(engaged)",
    )
    initial_reach = "first(reached) OVER (PARTITION BY cohort_month ORDER BY month)"
    with_cohort_size = with_columns(cohort_counts, cohort_size=initial_reach)
    return with_cohort_size.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS month_offset",
        "cohort_size",
        "reached",
        "engaged",
        "engaged / cohort_size AS engaged_share",
    )
