"""Tag a report, write it to a dated export and apply reviews before publication."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import materialize
from promolens.functions.campaigns import is_recent_email
from promolens.operators import cleaning, review, tagging
from promolens.operators.batches import Batch, batch_from_tagged
from promolens.schemas import KEY
from promolens.session import run_concurrently
from promolens.settings import DEFAULT_SETTINGS, Settings
from promolens.sources.reports import Report
from promolens.sources.rule_sheets import RuleSheet, get_ignored_rules
from promolens.sources.sheets import write_sheet
from promolens.sources.store import Store, Version

TAGGED_TABLE = "tagged"
REVIEW_SHEET_TABLE = "review_sheet"
REJECTED_LINES_TABLE = "rejected_lines"
UNREADABLE_FILES_TABLE = "unreadable_files"
MISSING_CREATIVES_TABLE = "missing_creatives"
IGNORED_RULES_TABLE = "ignored_rules"
REJECTED_REVIEWS_TABLE = "set_aside_reviews"


@dataclass(frozen=True)
class TaggingRun:
    """A report and the inputs needed to tag it. ``last_run`` is None for the first report."""

    report: Report
    texts: DataFrame
    name_rules: RuleSheet
    text_rules: RuleSheet
    last_run: date | None
    settings: Settings = DEFAULT_SETTINGS
    texts_are_files: bool = False

    @property
    def eligible(self) -> str:
        return is_recent_email(self.last_run, self.settings)

    @cached_property
    def campaigns(self) -> DataFrame:
        """The cleaned report, materialized because tagging reads it several times."""
        return materialize(
            cleaning.clean_report(self.report.lines, self.settings), "campaigns"
        )

    @cached_property
    def creatives(self) -> DataFrame:
        """The e-mail texts. Folder scans are pruned to the files these campaigns need."""
        if self.texts_are_files:
            return tagging.prune_creative_files(
                self.campaigns, self.texts, self.eligible
            )
        return self.texts

    def tagged(self) -> DataFrame:
        """Return the cleaned campaigns with their tags and the intermediate tagging columns."""
        return tagging.tag_campaigns(
            self.campaigns,
            self.creatives,
            self.name_rules,
            self.text_rules,
            self.eligible,
            self.settings,
        )

    def write(self, store: Store) -> dict[str, Version]:
        """Write the tagged campaigns, plus the rejected input for manual follow-up.

        The writes run concurrently and are not committed.
        """
        tag_versions, rejected_versions = run_concurrently(
            store.spark,
            lambda: store.write_all(self._tags_and_missing_texts()),
            lambda: store.write_all(self._unusable_input()),
        )
        return tag_versions | rejected_versions

    def _tags_and_missing_texts(self) -> dict[str, DataFrame]:
        """Build the tagged and missing-creatives tables from one eager scan of the e-mail texts."""
        campaigns = self.campaigns
        eligibility_expr = self.eligible
        settings = self.settings
        matched_texts = tagging.match_texts(
            campaigns, self.creatives, self.text_rules, eligibility_expr
        )
        matched_texts = materialize(matched_texts, "matched-texts")
        return {
            TAGGED_TABLE: tagging.combine_tags(
                campaigns, matched_texts, self.name_rules, eligibility_expr, settings
            ),
            MISSING_CREATIVES_TABLE: tagging.missing_creatives(
                campaigns, matched_texts, eligibility_expr
            ),
        }

    def _unusable_input(self) -> dict[str, DataFrame]:
        tables = {
            REJECTED_LINES_TABLE: cleaning.get_rejected_lines(self.report.lines),
            IGNORED_RULES_TABLE: get_ignored_rules(self.name_rules, self.text_rules),
        }
        if self.report.unreadable_files is not None:
            tables[UNREADABLE_FILES_TABLE] = self.report.unreadable_files
        return tables


def open_export(spark: SparkSession, exports_root: str, reporting_date: date) -> Store:
    """Open the store that holds the output for one reporting date."""
    return Store(spark, f"{exports_root.rstrip('/')}/{reporting_date.isoformat()}")


def write_review_sheet(export: Store, tagged: DataFrame) -> str:
    """Write the editable CSV review sheet without committing it, and return its folder."""
    folder = export.new_folder(REVIEW_SHEET_TABLE)
    write_sheet(review.build_review_sheet(tagged), folder)
    return folder


def export_batch(export: Store, run: TaggingRun) -> None:
    """Tag the report once and write the hub, detail, bridge, review sheet and side outputs.

    This overwrites the entire export. The review sheet's folder is recorded in
    ``export.notes[REVIEW_SHEET_TABLE]``.
    """
    versions = run.write(export)
    tagged = export.scan(versions[TAGGED_TABLE])
    batch_versions, sheet_folder = run_concurrently(
        export.spark,
        partial(export.write_all, batch_from_tagged(tagged).tables()),
        partial(write_review_sheet, export, tagged),
    )
    versions |= batch_versions
    stale_tables = export.versions.keys() - versions.keys()
    export.commit(
        replace=versions, drop=stale_tables, notes={REVIEW_SHEET_TABLE: sheet_folder}
    )


def read_batch(export: Store) -> Batch:
    """Read the current batch from an export."""
    return Batch(export.read("hub"), export.read("detail"), export.read("bridge"))


def accept_reviews(sheet: DataFrame) -> DataFrame:
    """Materialize the sheet's accepted reviews for reuse across tables."""
    return materialize(review.get_accepted_reviews(sheet), "reviews")


def revise_export(
    export: Store, sheet: DataFrame, reviews: DataFrame | None = None
) -> None:
    """Apply an edited review sheet, updating the hub, detail and bridge tables atomically.

    Pass the result of :func:`accept_reviews` as ``reviews`` to avoid recomputing it.
    """
    reviews = accept_reviews(sheet) if reviews is None else reviews
    revised = review.apply_reviews(read_batch(export), reviews)
    sorted_batch = Batch(
        revised.hub.orderBy(KEY), revised.detail.orderBy(KEY), revised.bridge
    )
    rejected_reviews = review.get_rejected_reviews(sheet, reviews)
    export.save({**sorted_batch.tables(), REJECTED_REVIEWS_TABLE: rejected_reviews})
