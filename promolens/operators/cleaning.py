"""Validate, normalize and deduplicate raw report lines into one typed row per non-test campaign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.core.frames import with_columns
from promolens.core.ranking import latest_per_key
from promolens.functions import report_cells as cells
from promolens.functions.campaigns import is_post_purchase, is_test_campaign
from promolens.functions.sql import literal
from promolens.schemas import COUNTER_COLUMNS, KEY, TABLE_COLUMNS, require_columns
from promolens.settings import DEFAULT_SETTINGS, Settings

_DATE_COLUMNS = ("campaign_start", "campaign_end", "executed_date")
_ID_COLUMNS = ("campaign_id", "program_id", "target_group_id")

# (reason, column, condition) for each rejection rule. Only the first matching rule is reported.
_REJECTION_RULES = (
    ("missing_id", "campaign_id", "campaign_id IS NULL OR campaign_id IN ('', '.0')"),
    (
        "bad_date",
        "executed_date",
        f"executed_date IS NOT NULL AND {cells.parse_compact_date('executed_date')} IS NULL",
    ),
    *(
        ("bad_counter", name, f"{cells.is_valid_counter(name)} IS FALSE")
        for name in COUNTER_COLUMNS
    ),
)
IS_REJECTED = (
    "(" + " OR ".join(f"({condition})" for _, _, condition in _REJECTION_RULES) + ")"
)


def _validate_report_columns(report: DataFrame) -> DataFrame:
    return require_columns(
        report, TABLE_COLUMNS["campaign_report"], "the campaign report"
    )


def get_rejected_lines(report: DataFrame) -> DataFrame:
    """Return invalid lines in full, with ``reason``, ``bad_column`` and ``bad_value`` added."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('reason', '{reason}', "
        f"'bad_column', '{column}', 'bad_value', string({column}))"
        for reason, column, condition in _REJECTION_RULES
    )
    rejected_lines = (
        _validate_report_columns(report)
        .where(IS_REJECTED)
        .drop("reason", "bad_column", "bad_value")
    )
    return rejected_lines.selectExpr("*", f"inline(array(CASE {when_clauses} END))")


def normalize_lines(
    report: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop rejected lines, normalize values, and add ``campaign_key`` and ``date``."""
    return with_columns(
        _validate_report_columns(report).where(f"NOT {IS_REJECTED}"),
        **{name: cells.strip_float_suffix(name) for name in _DATE_COLUMNS},
        **{name: cells.normalize_id(name) for name in _ID_COLUMNS},
        **{name: cells.parse_counter(name) for name in COUNTER_COLUMNS},
        market_area=cells.to_market_code("market_area", settings.market_codes),
        email_title=cells.clean_title("email_title"),
        campaign_key=f"concat({literal(settings.key_prefix)}, {cells.normalize_id('campaign_id')})",
        date=cells.parse_compact_date("executed_date"),
    )


def drop_test_sends(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop lines whose campaign name is null or indicates a test send."""
    return lines.where(f"campaign IS NOT NULL AND NOT {is_test_campaign(settings)}")


def flag_post_purchase(
    campaigns: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ``ppc`` flag and assign post-purchase campaigns to the onboarding event."""
    flagged = with_columns(campaigns, ppc=is_post_purchase(settings))
    onboarding_event = literal(settings.onboarding_event)
    return with_columns(
        flagged, marketing_event=f"if(ppc, {onboarding_event}, marketing_event)"
    )


def clean_lines(report: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply the stateless, row-level cleaning steps, which also work on streaming DataFrames."""
    non_test_lines = drop_test_sends(normalize_lines(report, settings), settings)
    return flag_post_purchase(non_test_lines, settings)


def clean_report(
    report: DataFrame, settings: Settings = DEFAULT_SETTINGS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid, non-test line for each campaign, ordered by ``src_order``.

    Extra columns are preserved. ``per`` lists additional deduplication keys that distinguish
    multiple reports in one DataFrame.
    """
    return latest_per_key(clean_lines(report, settings), [KEY, *per], ["src_order"])
