"""Column names and types of the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from promolens.errors import InputError

KEY = "campaign_key"

# Report columns: campaign attributes, columns excluded from all exports, and counters.
DESCRIPTIVE_COLUMNS = (
    "campaign_start",
    "campaign_end",
    "executed_date",
    "campaign_id",
    "campaign",
    "program_id",
    "target_group_id",
    "campaign_category",
    "category",
    "product",
    "market_area",
    "channel",
    "provider",
    "marketing_event",
    "marketing_type",
    "email_title",
)
UNEXPORTED_COLUMNS = ("campaign_name_2", "sms_message_part", "push_execute")
COUNTER_COLUMNS = (
    "targeted_sent",
    "delivery_success",
    "opened_displayed",
    "clicked",
    "unsubscription",
    "delivery_failed",
)
REPORT_COLUMNS = (*DESCRIPTIVE_COLUMNS, *UNEXPORTED_COLUMNS, *COUNTER_COLUMNS)

# Columns of the stored detail, hub and performance tables.
DETAIL_COLUMNS = (
    KEY,
    *DESCRIPTIVE_COLUMNS,
    *COUNTER_COLUMNS,
    "date",
    "model",
    "source",
    "clicked_non_unique",
)
HUB_COLUMNS = (
    KEY,
    "campaign_start",
    "campaign_end",
    "executed_date",
    "campaign_id",
    "campaign",
    "campaign_category",
    "category",
    "market_area",
    "channel",
    "provider",
    "targeted_sent",
    "delivered",
    "opened_displayed",
    "clicked",
    "unsubscription",
    "model",
    "date",
)
HUB_EXPORT_COLUMNS = tuple(
    "delivery_success" if name == "delivered" else name for name in HUB_COLUMNS
)
KPI_COUNT_COLUMNS = (
    "targeted_sent",
    "delivery_success",
    "opened_displayed",
    "clicked",
    "clicked_non_unique",
    "delivery_failed",
)
KPI_VALUE_COLUMNS = (*KPI_COUNT_COLUMNS, "push_targeted_sent_event")

# Deduplication key for events in the interaction log.
EVENT_COLUMNS = ("customer_id", KEY, "ia_type", "ia_date")
RULE_COLUMNS = ("rule_order", "pattern", "model")
REVIEW_COLUMNS = (KEY, "model", "all_models")

TABLE_COLUMNS = {
    "campaign_report": ("src_order", *REPORT_COLUMNS),
    "report_files": ("file_path", "run_date", "content"),
    "name_rules": RULE_COLUMNS,
    "text_rules": RULE_COLUMNS,
    "proposed_name_rules": RULE_COLUMNS,
    "proposed_text_rules": RULE_COLUMNS,
    "creatives": ("creative_path", "text"),
    "review_sheet": REVIEW_COLUMNS,
    "staged_campaigns": (*DETAIL_COLUMNS, "all_models"),
    "campaign_detail": DETAIL_COLUMNS,
    "campaign_hub": HUB_COLUMNS,
    "campaign_models": (KEY, "model"),
    "campaign_performance": (KEY, *KPI_VALUE_COLUMNS),
    "interactions": (*EVENT_COLUMNS, "loaded_at"),
}

# Columns not listed here default to STRING.
_COLUMN_TYPES = {
    **dict.fromkeys((*COUNTER_COLUMNS, "delivered", "clicked_non_unique"), "BIGINT"),
    **dict.fromkeys(("src_order", "rule_order"), "BIGINT"),
    **dict.fromkeys(("date", "run_date", "ia_date"), "DATE"),
    "loaded_at": "TIMESTAMP_NTZ",
}


def get_table_schema(table: str) -> str:
    """Return an input table's schema as a DDL string. Raw report columns are all strings."""
    raw_columns = REPORT_COLUMNS if table == "campaign_report" else ()
    column_types = {
        name: data_type
        for name, data_type in _COLUMN_TYPES.items()
        if name not in raw_columns
    }
    return ", ".join(
        f"{name} {column_types.get(name, 'STRING')}" for name in TABLE_COLUMNS[table]
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing all missing required columns."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise InputError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
