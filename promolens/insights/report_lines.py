"""Audit report lines within a single report and track changes across successive reports."""

import re

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.skew import lookup_join
from promolens.functions.campaigns import is_test_campaign
from promolens.functions.sql import literal
from promolens.operators import cleaning
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.report_csv import ReportFiles

TRACKED_COLUMNS = ("date", "campaign_end", "email_title")


def audit_lines(report: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Label each report line with its cleaning outcome in the ``fate`` column.

    A test send is flagged ``doubtful`` if no test keyword appears at the start of a word.
    """
    lines = cleaning.normalize_lines(report, settings).select(
        "src_order", KEY, "campaign"
    )
    latest_per_key = aggregate(
        cleaning.drop_test_sends(lines, settings),
        [KEY],
        kept_src_order="max(src_order)",
    )
    outcome_expr = f"""CASE
        WHEN campaign IS NULL THEN 'no_name'
        WHEN {is_test_campaign(settings)} THEN 'test'
        WHEN src_order = kept_src_order THEN 'kept'
        ELSE 'superseded' END"""
    keyword_pattern = literal(
        f"(?<![a-z])({'|'.join(map(re.escape, settings.test_keywords))})"
    )
    valid = lookup_join(lines, latest_per_key, KEY, "left").selectExpr(
        "src_order",
        KEY,
        f"{outcome_expr} AS fate",
        "kept_src_order",
        f"({is_test_campaign(settings)} AND NOT lower(campaign) RLIKE {keyword_pattern}) IS TRUE AS doubtful",
    )
    rejected = report.where(cleaning.IS_REJECTED).selectExpr(
        "src_order", "'rejected' AS fate", "false AS doubtful"
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def change_history(
    exports: ReportFiles, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's dates and title, versioned by run date.

    Lines are deduplicated first, so the windows process at most one row per campaign and run date.
    """
    snapshots = cleaning.clean_report(
        exports.lines(), settings, per=["run_date"]
    ).selectExpr(KEY, "run_date", f"struct({', '.join(TRACKED_COLUMNS)}) AS state")
    window = f"OVER (PARTITION BY {KEY} ORDER BY run_date)"
    with_change_flag = with_columns(
        snapshots, starts_version=f"NOT state <=> lag(state) {window}"
    )
    versions = aggregate(
        with_columns(
            with_change_flag, version=f"int(count_if(starts_version) {window})"
        ),
        [KEY, "version", "state"],
        valid_from="min(run_date)",
        sightings="count(*)",
    )
    return versions.selectExpr(
        KEY,
        "version",
        "state.*",
        "valid_from",
        f"lead(valid_from) OVER (PARTITION BY {KEY} ORDER BY version) AS valid_to",
        "sightings",
    )
