"""Backfill the warehouse from a backlog of report files, in reporting date order."""

import logging
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize
from promolens.errors import InputError
from promolens.functions.campaigns import is_recent_email
from promolens.functions.sql import literal
from promolens.operators import cleaning, tagging
from promolens.operators.batches import batch_from_tagged
from promolens.plans.publishing import MERGE_FUNCTIONS
from promolens.plans.warehouse import (
    HUB,
    check_snapshot_overwrite,
    get_snapshot_table_name,
)
from promolens.schemas import KEY
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.report_csv import ReportFiles
from promolens.sources.rule_sheets import RuleSheet
from promolens.sources.store import Store, Version

logger = logging.getLogger(__name__)

BACKFILL_WATERMARK_KEY = "backfilled_through"
PUBLISHED_CAMPAIGNS_TABLE = "backfill/campaigns"
REJECTED_LINES_TABLE = "quarantine/report_lines"
UNREADABLE_FILES_TABLE = "quarantine/report_files"


def backfill(
    warehouse: Store,
    report_files: ReportFiles,
    creatives: DataFrame,
    name_rules: RuleSheet,
    text_rules: RuleSheet,
    *,
    until: date = date.max,
    replace_snapshots: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[date]:
    """Publish each run date in ``report_files`` after the watermark, and return those dates.

    Parsing, cleaning and tagging do not depend on the warehouse, so they run once for all dates.
    Only the merges run per date. Each date is committed atomically with its snapshot, its
    quarantined rows and the updated watermark.
    """
    warehouse.require(*MERGE_FUNCTIONS)
    stored_watermark = warehouse.notes.get(BACKFILL_WATERMARK_KEY)
    watermark = date.fromisoformat(stored_watermark) if stored_watermark else None
    run_dates = [
        run_date
        for run_date in _list_run_dates(report_files)
        if (watermark or date.min) < run_date <= until
    ]
    for run_date in run_dates:
        check_snapshot_overwrite(warehouse, run_date, replace_snapshots)
    if not run_dates:
        return []

    pending_files = report_files.where(
        f"run_date BETWEEN {literal(run_dates[0])} AND {literal(run_dates[-1])}"
    )
    lines = pending_files.lines(pending_files.unknown_columns()).drop(
        "file_path", "record_no"
    )
    lines = materialize(lines, "report-lines")
    campaigns = cleaning.clean_report(lines, settings, per=["run_date"])
    eligibility_cases = " ".join(
        f"WHEN {literal(run_date)} THEN {is_recent_email(last_run, settings)}"
        for last_run, run_date in pairwise([watermark, *run_dates])
    )
    tagged = tagging.tag_campaigns(
        campaigns,
        creatives,
        name_rules,
        text_rules,
        f"CASE run_date {eligibility_cases} END",
        settings,
    )
    outputs = {
        PUBLISHED_CAMPAIGNS_TABLE: tagged,
        REJECTED_LINES_TABLE: cleaning.get_rejected_lines(lines),
        UNREADABLE_FILES_TABLE: pending_files.unreadable(),
    }
    versions = warehouse.write_all(outputs, partition_by="run_date")
    for run_date in run_dates:
        partitions = {
            name: warehouse.partition(versions[name], "run_date", run_date)
            for name in versions
        }
        _publish_date(warehouse, run_date, partitions)
    return run_dates


def _list_run_dates(report_files: ReportFiles) -> list[date]:
    run_dates = {
        row.run_date
        for row in report_files.files.select("run_date").distinct().collect()
    }
    if None in run_dates:
        raise InputError(
            "every report file needs a run date; put it in a folder named YYYY-MM-DD"
        )
    return sorted(run_dates)


def _publish_date(
    warehouse: Store, run_date: date, partitions: dict[str, Version]
) -> None:
    batch_tables = batch_from_tagged(
        warehouse.scan(partitions[PUBLISHED_CAMPAIGNS_TABLE])
    ).tables()
    merged = {
        table: merge(warehouse.read(table), batch_tables[table])
        for table, merge in MERGE_FUNCTIONS.items()
    }
    versions = warehouse.write_all(merged)
    snapshot = warehouse.write_all(
        {get_snapshot_table_name(run_date): warehouse.scan(versions[HUB])}
    )
    warehouse.commit(
        replace=versions | snapshot,
        append=partitions,
        notes={BACKFILL_WATERMARK_KEY: run_date.isoformat()},
    )
    logger.info("Backfilled %s into %s", run_date, warehouse.root)


def read_hub_with_runs_seen(warehouse: Store) -> DataFrame:
    """Read the hub and add ``runs_seen``, the number of backfilled reports with each campaign."""
    hub = warehouse.read(HUB)
    if PUBLISHED_CAMPAIGNS_TABLE not in warehouse:
        return with_columns(hub, runs_seen="0L")
    run_counts = aggregate(
        warehouse.read(PUBLISHED_CAMPAIGNS_TABLE), [KEY], runs_seen="count(*)"
    )
    return with_columns(
        hub.join(run_counts, KEY, "left"), runs_seen="coalesce(runs_seen, 0)"
    )
