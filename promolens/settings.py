"""Business settings for the reporting pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps country names in reports to the market codes used in stored tables.
MARKET_CODES = {
    "AUSTRALIA": "AU",
    "THAILAND": "TH",
    "SINGAPORE": "SG",
    "INDONESIA": "ID",
    "MALAYSIA": "MY",
    "VIETNAM": "VN",
    "PHILIPPINES": "PH",
    "NEW ZEALAND": "NZ",
}


@dataclass(frozen=True)
class Settings:
    """Business parameters that can be configured without changing job code."""

    market_codes: Mapping[str, str] = field(default_factory=MARKET_CODES.copy)

    # Prepended to a campaign ID to form the interaction log's join key. This is not zero-padding.
    key_prefix: str = "0000"

    # Lowercase campaign name substrings that identify test sends.
    test_keywords: tuple[str, ...] = ("test", "dry")

    # Name substrings and planning labels that identify campaigns sent to existing product owners.
    post_purchase_keywords: tuple[str, ...] = (
        "elife",
        "pplc",
        "ppx",
        "early",
        "onboard",
    )
    onboarding_event: str = "On Boarding"
    onboarding_type: str = "OnBoarding"

    # Start position (1-based) and length of the product code in a campaign name.
    name_code_start: int = 3
    name_code_length: int = 5

    # Days before the last run in which emails are still tagged by text, to catch late report lines.
    lookback_days: int = 5

    # If False, list membership is a substring check, so "A 9" counts as present when the list
    # contains "A 9 Pro". If True, an exact match is required.
    exact_membership: bool = False

    # Maximum campaign age for recomputing engagement KPIs.
    kpi_window_months: int = 4

    def __post_init__(self) -> None:
        for field_name in ("test_keywords", "post_purchase_keywords"):
            keywords = getattr(self, field_name)
            if isinstance(keywords, str) or any(
                not k or k != k.lower() for k in keywords
            ):
                raise ValueError(f"{field_name} must be a list of lower-case words")
        for field_name in (
            "name_code_start",
            "name_code_length",
            "lookback_days",
            "kpi_window_months",
        ):
            value = getattr(self, field_name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{field_name} must be a whole number that is not negative"
                )


DEFAULT_SETTINGS = Settings()
