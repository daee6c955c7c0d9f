"""SQL expressions over campaign columns."""

from datetime import date, timedelta

from promolens.functions.sql import contains_any, literal
from promolens.settings import Settings

# Values of the detail table's ``source`` column, which records where a row's metrics come from.
REPORT_SOURCE = "bo_report"
LOG_SOURCE = "interactions"
PLACEHOLDER_SOURCE = "temporary"

IS_PLACEHOLDER = f"(source <=> {literal(PLACEHOLDER_SOURCE)})"
IS_EMAIL = "(channel <=> 'EMAIL')"
CREATIVE_PATH = "concat(lower(market_area), '/', campaign_key, '.txt')"


def is_test_campaign(settings: Settings) -> str:
    """Return a predicate for campaign names that contain a test keyword, even as a substring."""
    return contains_any("lower(campaign)", settings.test_keywords)


def is_post_purchase(settings: Settings) -> str:
    """Return a non-null predicate for campaigns targeting customers who already own a product."""
    return f"""(
        {contains_any("lower(campaign)", settings.post_purchase_keywords)} IS TRUE
        OR marketing_event <=> {literal(settings.onboarding_event)}
        OR marketing_type <=> {literal(settings.onboarding_type)})"""


def name_code(settings: Settings) -> str:
    """Return an expression that extracts the product code from the campaign name.

    ``product`` (or ``nan`` if null) is appended first, so a short name's code can extend into it.
    """
    full_name_expr = "concat(campaign, coalesce(product, 'nan'))"
    return f"lower(substr({full_name_expr}, {settings.name_code_start}, {settings.name_code_length}))"


def is_recent_email(last_run: date | None, settings: Settings) -> str:
    """Return a predicate for campaigns to tag by text: undated or recent e-mail campaigns.

    If there is no previous run, every e-mail campaign matches.
    """
    if last_run is None:
        return IS_EMAIL
    cutoff = last_run - timedelta(days=settings.lookback_days)
    return f"({IS_EMAIL} AND (date IS NULL OR date > {literal(cutoff)}))"


def split_models(models_expr: str) -> str:
    """Return an expression that splits a comma-separated product list, dropping empty entries.

    A null list produces an empty array.
    """
    return f"array_remove(split(coalesce({models_expr}, ''), ','), '')"
