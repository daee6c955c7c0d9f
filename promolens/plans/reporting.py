"""End-to-end pipeline for one reporting date: clean, tag, export, revise and publish."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from promolens.plans import exporting, publishing
from promolens.plans.exporting import TaggingRun
from promolens.plans.publishing import Publication, Step
from promolens.session import run_concurrently
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.creatives import read_creatives
from promolens.sources.reports import read_report
from promolens.sources.rule_sheets import (
    judge_name_rules,
    judge_text_rules,
    read_rule_sheet,
)
from promolens.sources.sheets import read_review_sheet
from promolens.sources.store import Store
from promolens.sources.tables import is_table, read_validated

# The engagement step scans the full log, so it usually runs on the dashboard's own schedule.
REPORTING_STEPS = (Step.DETAIL, Step.BRIDGE, Step.HUB, Step.SNAPSHOT)


@dataclass(frozen=True)
class InputLocations:
    """Input locations for a reporting run.

    Each may be a Parquet path or a table name. The report may also be CSV exports, the sheets CSV
    files, and the creatives a directory tree of text files. The review sheet is optional.
    """

    report: str
    creatives: str
    name_rules: str
    text_rules: str
    review_sheet: str | None = None
    interactions: str | None = None


def load_tagging_run(
    spark: SparkSession,
    inputs: InputLocations,
    last_run: date | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> TaggingRun:
    """Read and validate the four tagging inputs, and clean the report."""
    loaded_inputs = run_concurrently(
        spark,
        lambda: read_report(spark, inputs.report),
        lambda: read_creatives(spark, inputs.creatives),
        lambda: judge_name_rules(read_rule_sheet(spark, inputs.name_rules)),
        lambda: judge_text_rules(read_rule_sheet(spark, inputs.text_rules)),
    )
    run = TaggingRun(
        *loaded_inputs, last_run, settings, not is_table(spark, inputs.creatives)
    )
    run_concurrently(
        spark, run.name_rules.checked, run.text_rules.checked, lambda: run.campaigns
    )
    return run


def run_reporting_date(
    spark: SparkSession,
    inputs: InputLocations,
    *,
    exports_root: str,
    warehouse_root: str,
    reporting_date: date,
    last_run: date | None,
    publication: Publication | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[Step, str]:
    """Export the report for ``reporting_date``, apply the review sheet if given, and publish.

    ``publication`` selects the steps and the snapshot date. By default the three merges run and
    the hub is snapshotted under the reporting date. All validation happens before the first write.
    A run that was interrupted while publishing resumes with the batch it had already staged.
    """
    publication = publication or Publication(reporting_date, REPORTING_STEPS)
    warehouse = Store(spark, warehouse_root)
    publishing.validate_publication(
        warehouse, publication, has_log=bool(inputs.interactions)
    )
    interactions_df = (
        read_validated(spark, inputs.interactions, "interactions")
        if inputs.interactions
        else None
    )
    if publishing.get_completed_steps(warehouse, publication) is not None:
        return publishing.publish(
            warehouse, publication, None, interactions_df, settings
        )

    run = load_tagging_run(spark, inputs, last_run, settings)
    review_sheet_df = (
        read_review_sheet(spark, inputs.review_sheet) if inputs.review_sheet else None
    )
    export = exporting.open_export(spark, exports_root, reporting_date)
    write_export = partial(exporting.export_batch, export, run)
    if review_sheet_df is None:
        write_export()
    else:
        _, reviews_df = run_concurrently(
            spark, write_export, partial(exporting.accept_reviews, review_sheet_df)
        )
        exporting.revise_export(export, review_sheet_df, reviews_df)
    return publishing.publish(
        warehouse, publication, exporting.read_batch(export), interactions_df, settings
    )
