"""Aggregate the interaction log to one row per customer and campaign."""

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate
from promolens.core.skew import repartition_by_keys
from promolens.functions import events
from promolens.schemas import KEY


def aggregate_contacts(interactions: DataFrame) -> DataFrame:
    """Return the first delivery, open and click dates per customer and campaign.

    Grouping by both keys avoids skew from hot campaigns or hot customers, and deduplicates
    replayed events.
    """
    contact_events = interactions.where(
        f"{events.IS_COMPLETE} AND {events.IS_DELIVERY_OR_RESPONSE}"
    )
    return aggregate(
        repartition_by_keys(contact_events, ["customer_id", KEY], interactions),
        ["customer_id", KEY],
        delivery_date=events.first_event_date(events.IS_DELIVERY),
        open_date=events.first_event_date(events.IS_OPEN),
        click_date=events.first_event_date(events.IS_CLICK),
    )


def get_delivered_contacts(interactions: DataFrame) -> DataFrame:
    """Return the contacts that have a delivery date."""
    return aggregate_contacts(interactions).where("delivery_date IS NOT NULL")
