"""Queries for exporting and manually reviewing a tagged batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import new_scratch_path
from promolens.insights import reviewing
from promolens.operators import batches, cleaning
from promolens.operators.batches import Batch
from promolens.plans import exporting
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    read_name_rules,
    create_scratch_store,
    write_and_read_back,
    build_tagging_run,
    read_text_rules,
)
from promolens.schemas import KEY
from promolens.session import run_concurrently
from promolens.sources.sheets import read_sheet
from promolens.sources.tables import read_table, read_tables


def export_tagged_batch(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_RUN,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Export the report's hub, detail, bridge and review sheet, and return the detail table."""
    export = exporting.open_export(
        spark, new_scratch_path(spark, "exports"), reporting_date
    )
    exporting.export_batch(export, build_tagging_run(spark, data_dir, last_run))
    return export.read("detail")


def export_hub(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Write and return the hub table, with one summary row per campaign in the report."""
    tagged_df = build_tagging_run(spark, data_dir, last_run).tagged()
    return write_and_read_back("hub", batches.batch_from_tagged(tagged_df).hub)


def export_bridge(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Write and return the bridge table, with one row per campaign and product in the report."""
    tagged_df = build_tagging_run(spark, data_dir, last_run).tagged()
    return write_and_read_back("bridge", batches.batch_from_tagged(tagged_df).bridge)


def review_sheet_export(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Write the editable review sheet, and read its main columns back as strings."""
    tagged_df = build_tagging_run(spark, data_dir, last_run).tagged()
    export = create_scratch_store(spark, "export")
    export.commit(
        notes={
            exporting.REVIEW_SHEET_TABLE: exporting.write_review_sheet(
                export, tagged_df
            )
        }
    )
    campaign_columns = (
        KEY,
        "campaign",
        "email_title",
        "market_area",
        "targeted_sent",
        "date",
        "ppc",
    )
    tag_columns = ("creative_path", "main_model", "model", "all_models")
    return read_sheet(spark, export.notes[exporting.REVIEW_SHEET_TABLE]).selectExpr(
        *campaign_columns, *tag_columns
    )


def _revise_staged_batch(spark: SparkSession, data_dir: str) -> tuple[Batch, Batch]:
    """Export the staged batch, and return it before and after applying the review sheet."""
    staged_df, review_sheet_df = read_tables(
        spark, data_dir, "staged_campaigns", "review_sheet"
    )
    export = create_scratch_store(spark, "export")
    _, reviews_df = run_concurrently(
        spark,
        lambda: export.save(
            batches.split_batch(batches.get_conflict_free_rows(staged_df)).tables()
        ),
        lambda: exporting.accept_reviews(review_sheet_df),
    )
    exported_batch = exporting.read_batch(export)
    exporting.revise_export(export, review_sheet_df, reviews_df)
    return exported_batch, exporting.read_batch(export)


def manual_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review sheet to the staged batch, and show each campaign's tag before and after."""
    exported_batch, revised_batch = _revise_staged_batch(spark, data_dir)
    review_sheet_df = read_table(spark, data_dir, "review_sheet")
    return reviewing.revision_summary(
        exported_batch.hub, revised_batch, review_sheet_df
    )


def revised_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review sheet to the staged batch, and return the revised bridge table."""
    _, revised_batch = _revise_staged_batch(spark, data_dir)
    return revised_batch.bridge


def review_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the edited review sheet for malformed keys, conflicting edits and unknown products."""
    review_sheet_df, report_df, staged_df = read_tables(
        spark, data_dir, "review_sheet", "campaign_report", "staged_campaigns"
    )
    known_keys_df = (
        cleaning.clean_lines(report_df).select(KEY).union(staged_df.select(KEY))
    )
    return reviewing.check_review_sheet(
        review_sheet_df,
        known_keys_df,
        read_name_rules(spark, data_dir),
        read_text_rules(spark, data_dir),
    )


def ineffective_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review corrections that have no effect because the campaign is already stored."""
    tables = ("review_sheet", "campaign_detail", "campaign_hub", "campaign_models")
    return reviewing.ineffective_reviews(*read_tables(spark, data_dir, *tables))


def review_queue(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return campaigns with low-confidence tags, ranked by review priority within each market."""
    return reviewing.review_queue(build_tagging_run(spark, data_dir, last_run).tagged())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of stored campaigns, stratified by market and channel."""
    return reviewing.audit_sample(read_table(spark, data_dir, "campaign_detail"))


def review_agreement(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Measure the agreement between automatic and reviewed tags, per product."""
    tagged_df = build_tagging_run(spark, data_dir, last_run).tagged()
    return reviewing.review_agreement(
        tagged_df, read_table(spark, data_dir, "review_sheet")
    )
