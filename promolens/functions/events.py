"""Interaction log event types and the SQL predicates that match them."""

from promolens.functions.sql import literal_list

# Raw ``ia_type`` values from the log, grouped by category.
DELIVERIES = ("EMAIL_OUTBOUND", "PUSH_DELIVERED")
BOUNCES = ("EMAIL_BOUNCE_SOFT", "EMAIL_BOUNCE_HARD")
OPENS = ("EMAIL_OPENED", "PUSH_DISPLAYED")
CLICKS = ("CLICK_THROUGH", "PUSH_CLICK")
PUSH_SENDS = ("PUSH_OUTBOUND",)
EMAIL_SENDS = ("EMAIL_OUTBOUND", *BOUNCES)
SENDS = (*DELIVERIES, *BOUNCES, *PUSH_SENDS)
COUNTED_TYPES = (*SENDS, *OPENS, *CLICKS)


def has_type(*event_types: str) -> str:
    """Return a predicate for events whose type exactly matches one of ``event_types``."""
    return f"(ia_type IN ({literal_list(event_types)}))"


IS_COUNTED = has_type(*COUNTED_TYPES)
IS_DELIVERY = has_type(*DELIVERIES)
IS_BOUNCE = has_type(*BOUNCES)
IS_HARD_BOUNCE = has_type("EMAIL_BOUNCE_HARD")
IS_EMAIL_SEND = has_type(*EMAIL_SENDS)
IS_OPEN = has_type(*OPENS)
IS_CLICK = has_type(*CLICKS)
IS_RESPONSE = has_type(*OPENS, *CLICKS)
IS_DELIVERY_OR_RESPONSE = has_type(*DELIVERIES, *OPENS, *CLICKS)

HAS_CUSTOMER_AND_CAMPAIGN = "(customer_id IS NOT NULL AND campaign_key IS NOT NULL)"
HAS_CUSTOMER_AND_DATE = "(customer_id IS NOT NULL AND ia_date IS NOT NULL)"
IS_COMPLETE = f"({HAS_CUSTOMER_AND_CAMPAIGN} AND ia_date IS NOT NULL)"


def first_event_date(condition: str) -> str:
    """Return an aggregate expression for the date of the earliest event matching ``condition``."""
    return f"min(if({condition}, ia_date, NULL))"
