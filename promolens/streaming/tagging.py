"""Streaming jobs for reports and creatives. Each starts its queries and returns its target table."""

from datetime import date

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate
from promolens.core.ranking import latest_per_key
from promolens.functions.campaigns import CREATIVE_PATH, is_recent_email
from promolens.functions.text import extract_path_key
from promolens.operators import cleaning, tagging
from promolens.operators.text_matching import text_models
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources import report_csv
from promolens.sources.rule_sheets import RuleSheet
from promolens.sources.store import Store
from promolens.streaming.jobs import LiveTable, StreamJob

CREATIVE_TAGS = LiveTable("creative_tags", ["creative_path"])
CAMPAIGN_TAGS = LiveTable("campaign_tags", [KEY], precedence=["src_order"])
REPORTED_CAMPAIGNS = LiveTable(
    "reported_campaigns", [KEY], precedence=["run_date", "file_path", "record_no"]
)
TABLES = (CREATIVE_TAGS, CAMPAIGN_TAGS, REPORTED_CAMPAIGNS)

REJECTED_LINES = "rejected_lines"
REJECTED_RECORDS = "rejected_records"
UNREADABLE_FILES = "unreadable_files"


def tag_arriving_creatives(
    job: StreamJob, creatives: DataFrame, text_rules: RuleSheet
) -> LiveTable:
    """Tag email creatives as they arrive. A path that reappears in a later batch is retagged."""

    def tag_batch(batch_df: DataFrame, store: Store) -> DataFrame:
        return text_models(batch_df, text_rules).selectExpr(
            "creative_path",
            f"{extract_path_key('creative_path')} AS {KEY}",
            "text_models[0] AS main_model",
            "array_join(text_models, ',') AS all_models",
            "coalesce(array_size(text_models), 0) AS model_count",
        )

    job.maintain(CREATIVE_TAGS, creatives, tag_batch)
    return CREATIVE_TAGS


def tag_arriving_campaigns(
    job: StreamJob,
    report: DataFrame,
    creatives: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
    last_run: date | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Upsert reconciled campaign tags as report lines and creatives arrive in any order.

    Both streams are aggregated into one state row per campaign and creative path. The state holds
    the latest line and the matched product models, never the creative text. A campaign that moved
    to another market has two state rows; the table's precedence selects the one with the later line.
    """
    lines_df = tagging.tag_by_name(
        cleaning.clean_lines(report, settings), name_rules, settings
    )
    is_eligible = is_recent_email(last_run, settings)
    line_updates_df = lines_df.selectExpr(
        KEY,
        f"{CREATIVE_PATH} AS creative_path",
        f"struct(src_order, ppc, name_model, {is_eligible} AS eligible) AS line",
    )
    # Markets and keys are free text, so any slash in the path could be the separator between them.
    candidate_keys = r"regexp_extract_all(creative_path, r'(?s)/(?=(.*)\.txt\z)', 1)"
    creative_updates_df = text_models(creatives, text_rules).selectExpr(
        f"explode({candidate_keys}) AS {KEY}",
        "creative_path",
        "text_models",
        "current_timestamp() AS arrived_at",
    )
    state_df = aggregate(
        line_updates_df.unionByName(creative_updates_df, allowMissingColumns=True),
        [KEY, "creative_path"],
        line="max(line)",
        text_models="max_by(text_models, arrived_at)",
    )

    def reconcile_batch(updates_df: DataFrame, store: Store) -> DataFrame:
        campaigns_df = updates_df.where("line IS NOT NULL").selectExpr(
            KEY, "line.*", "if(line.eligible, text_models, NULL) AS text_models"
        )
        latest_df = latest_per_key(
            campaigns_df, CAMPAIGN_TAGS.key, CAMPAIGN_TAGS.precedence
        )
        return tagging.reconcile_tags(latest_df, settings).drop(
            "eligible", "text_models"
        )

    job.quarantine(REJECTED_LINES, cleaning.get_rejected_lines(report))
    job.maintain(CAMPAIGN_TAGS, state_df, reconcile_batch)
    return CAMPAIGN_TAGS


def ingest_reports(
    job: StreamJob, files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Upsert each campaign's latest valid record. Late-arriving files never overwrite newer data.

    Each file is read and parsed once. Its campaigns, rejected records and any unreadable-file
    entry are committed together.
    """

    def split_batch(
        batch_df: DataFrame, store: Store
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        records_df, unreadable_df = report_csv.parse_single_pass(batch_df)
        lines_df = cleaning.clean_lines(records_df, settings).drop("src_order")
        latest_df = latest_per_key(
            lines_df, REPORTED_CAMPAIGNS.key, REPORTED_CAMPAIGNS.precedence
        )
        rejected_df = cleaning.get_rejected_lines(records_df).drop("src_order")
        return latest_df, {
            UNREADABLE_FILES: unreadable_df,
            REJECTED_RECORDS: rejected_df,
        }

    job.sort_into(REPORTED_CAMPAIGNS, files, split_batch)
    return REPORTED_CAMPAIGNS
