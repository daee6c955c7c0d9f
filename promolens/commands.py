"""CLI subcommands. Each function's keyword-only parameters become its command-line options."""

import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.frames import create_literal_df
from promolens.errors import InputError
from promolens.insights.stored_tables import snapshot_diff
from promolens.operators import retagging
from promolens.operators.kpis import filter_recent_campaigns
from promolens.plans import (
    backfill,
    compaction,
    engagement,
    exporting,
    publishing,
    reporting,
)
from promolens.plans.publishing import Publication, Step
from promolens.plans.restating import restate_tags
from promolens.plans.warehouse import (
    DETAIL,
    create_warehouse,
    register_views,
    get_snapshot_table_name,
)
from promolens.queries.catalog import get_named_queries
from promolens.schemas import get_table_schema
from promolens.settings import Settings
from promolens.sources.creatives import read_creatives
from promolens.sources.reports import read_report_files
from promolens.sources.rule_sheets import (
    load_name_rules,
    load_text_rules,
    read_rule_sheet,
)
from promolens.sources.sheets import read_review_sheet
from promolens.sources.store import Store
from promolens.sources.tables import is_table, read_validated
from promolens.streaming import arrivals
from promolens.streaming import engagement as live_engagement
from promolens.streaming import tagging as live_tagging
from promolens.streaming.jobs import StreamJob


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _print_outcomes(outcomes: dict[Step, str]) -> None:
    for step, outcome in outcomes.items():
        print(f"step {step.value} ({step.name.lower()}): {outcome}")


def _load_rules(
    spark: SparkSession, name_rules: str, text_rules: str
) -> retagging.RuleSet:
    return retagging.RuleSet(
        load_name_rules(read_rule_sheet(spark, name_rules)),
        load_text_rules(read_rule_sheet(spark, text_rules)),
    )


def init(
    spark: SparkSession,
    *,
    warehouse: str,
    detail: str | None = None,
    hub: str | None = None,
    bridge: str | None = None,
    performance: str | None = None,
    interactions: str | None = None,
    review_sheet: str | None = None,
    columns: dict | None = None,
) -> None:
    """Create a warehouse, either empty or from existing tables with an optional column mapping."""
    table_paths = {
        "detail": detail,
        "hub": hub,
        "bridge": bridge,
        "performance": performance,
    }
    table_paths |= {"interactions": interactions, "review_sheet": review_sheet}
    existing_tables = {table: path for table, path in table_paths.items() if path}
    create_warehouse(spark, warehouse, existing_tables, columns)


def status(spark: SparkSession, *, store: str) -> None:
    """Show a store's commit metadata and the data directories of each table's current version."""
    table_store = Store(spark, store)
    print(f"commit {table_store.commit_no}, notes {table_store.notes}")
    for table, version in sorted(table_store.versions.items()):
        print(f"{table}: {' '.join(version.folders) or 'empty'}")


def show(
    spark: SparkSession, *, store: str, table: str, output: str | None = None
) -> None:
    """Show or copy the current rows of a table in an export, warehouse or streaming store."""
    table_store = Store(spark, store)
    stream_tables = {t.name: t for t in (*live_engagement.TABLES, *live_tagging.TABLES)}
    _write_or_show(
        (
            stream_tables[table].read(table_store)
            if table in stream_tables
            else table_store.read(table)
        ),
        output,
    )


def run(
    spark: SparkSession,
    *,
    report: str,
    creatives: str,
    name_rules: str,
    text_rules: str,
    exports: str,
    warehouse: str,
    reporting_date: date,
    settings: Settings,
    last_run: date | None = None,
    review_sheet: str | None = None,
    interactions: str | None = None,
    steps: Sequence[int] = reporting.REPORTING_STEPS,
    snapshot_date: date | None = None,
    replace_snapshot: bool = False,
    as_of: date | None = None,
    label: str = "",
) -> None:
    """Run the pipeline for one reporting date: clean, tag, export, revise and publish."""
    outcomes = reporting.run_reporting_date(
        spark,
        reporting.InputLocations(
            report, creatives, name_rules, text_rules, review_sheet, interactions
        ),
        exports_root=exports,
        warehouse_root=warehouse,
        reporting_date=reporting_date,
        last_run=last_run,
        publication=Publication(
            snapshot_date or reporting_date,
            tuple(steps),
            replace_snapshot,
            as_of,
            label,
        ),
        settings=settings,
    )
    _print_outcomes(outcomes)


def export(
    spark: SparkSession,
    *,
    report: str,
    creatives: str,
    name_rules: str,
    text_rules: str,
    exports: str,
    reporting_date: date,
    settings: Settings,
    last_run: date | None = None,
) -> None:
    """Tag a report and write its hub, detail, bridge and review sheet."""
    inputs = reporting.InputLocations(report, creatives, name_rules, text_rules)
    store = exporting.open_export(spark, exports, reporting_date)
    exporting.export_batch(
        store, reporting.load_tagging_run(spark, inputs, last_run, settings)
    )
    for table in sorted(store.versions):
        print(f"{table}: {store.read(table).count()} rows")
    print(f"review sheet: {store.notes[exporting.REVIEW_SHEET_TABLE]}")


def revise(
    spark: SparkSession,
    *,
    exports: str,
    reporting_date: date,
    review_sheet: str | None = None,
    columns: dict | None = None,
) -> None:
    """Apply an edited review sheet to an export, by default the export's own sheet."""
    store = exporting.open_export(spark, exports, reporting_date)
    store.require(*publishing.MERGE_FUNCTIONS)
    sheet_path = review_sheet or store.notes[exporting.REVIEW_SHEET_TABLE]
    column_mapping = (columns or {}).get("review_sheet")
    exporting.revise_export(store, read_review_sheet(spark, sheet_path, column_mapping))


def publish(
    spark: SparkSession,
    *,
    warehouse: str,
    reporting_date: date,
    settings: Settings,
    exports: str | None = None,
    interactions: str | None = None,
    steps: Sequence[int] = tuple(Step),
    snapshot_date: date | None = None,
    replace_snapshot: bool = False,
    as_of: date | None = None,
    label: str = "",
) -> None:
    """Publish the export for a reporting date, or resume an interrupted run."""
    publication = Publication(
        snapshot_date or reporting_date, tuple(steps), replace_snapshot, as_of, label
    )
    batch = None
    if exports:
        batch = exporting.read_batch(
            exporting.open_export(spark, exports, reporting_date)
        )
    interactions_df = (
        read_validated(spark, interactions, "interactions") if interactions else None
    )
    _print_outcomes(
        publishing.publish(
            Store(spark, warehouse), publication, batch, interactions_df, settings
        )
    )


def withdraw(
    spark: SparkSession, *, warehouse: str, discard_later_changes: bool = False
) -> None:
    """Roll back the latest publication."""
    rolled_back = publishing.rollback_publication(
        Store(spark, warehouse), discard_later_changes
    )
    print("withdrawn" if rolled_back else "there is no publication to withdraw")


def restate(
    spark: SparkSession,
    *,
    warehouse: str,
    creatives: str,
    name_rules: str,
    text_rules: str,
    settings: Settings,
    new_name_rules: str | None = None,
    new_text_rules: str | None = None,
    review_sheet: str | None = None,
    columns: dict | None = None,
    preview: bool = False,
    output: str | None = None,
) -> None:
    """Apply late reviews and updated rule sheets to the stored tags."""
    store = Store(spark, warehouse)
    creatives_df = read_creatives(spark, creatives)
    old_rules = _load_rules(spark, name_rules, text_rules)
    new_rules = _load_rules(
        spark, new_name_rules or name_rules, new_text_rules or text_rules
    )
    if preview:
        campaigns_df = retagging.get_retaggable_campaigns(store.read(DETAIL), settings)
        _write_or_show(
            retagging.find_tag_changes(
                campaigns_df, creatives_df, old_rules, new_rules, settings=settings
            ),
            output,
        )
        return
    review_df = create_literal_df(spark, [], get_table_schema("review_sheet"))
    if review_sheet:
        review_df = read_review_sheet(
            spark, review_sheet, (columns or {}).get("review_sheet")
        )
    _write_or_show(
        restate_tags(store, review_df, creatives_df, old_rules, new_rules, settings),
        output,
    )


def sql(
    spark: SparkSession, *, warehouse: str, statement: str, output: str | None = None
) -> None:
    """Query the detail, hub, bridge, performance and snapshots tables with SQL."""
    register_views(Store(spark, warehouse))
    _write_or_show(spark.sql(statement), output)


def refresh(
    spark: SparkSession,
    *,
    warehouse: str,
    interactions: str,
    settings: Settings,
    as_of: date | None = None,
    incremental: bool = False,
) -> None:
    """Recompute engagement metrics from the interaction log and copy them to the detail table."""
    store = Store(spark, warehouse)
    interactions_df = read_validated(spark, interactions, "interactions")
    if incremental:
        engagement.refresh_performance_incrementally(store, interactions_df)
        engagement.copy_performance_to_detail(store)
    else:
        engagement.refresh_dashboard(store, interactions_df, as_of, settings)


def catch_up(
    spark: SparkSession,
    *,
    reports: str,
    creatives: str,
    name_rules: str,
    text_rules: str,
    warehouse: str,
    settings: Settings,
    until: date = date.max,
    replace_snapshot: bool = False,
) -> None:
    """Backfill the warehouse from report files, publishing each run date in order."""
    published_dates = backfill.backfill(
        Store(spark, warehouse),
        read_report_files(spark, reports),
        read_creatives(spark, creatives),
        *_load_rules(spark, name_rules, text_rules),
        until=until,
        replace_snapshots=replace_snapshot,
        settings=settings,
    )
    print(f"published: {', '.join(map(str, published_dates)) or 'nothing'}")


def compact(
    spark: SparkSession, *, creatives: str, store: str, delete_cr: bool = False
) -> None:
    """Compact a directory tree of e-mail creatives into a single table."""
    compaction.compact_creatives(Store(spark, store), creatives, delete_cr)
    status(spark, store=store)


def diff(
    spark: SparkSession,
    *,
    warehouse: str,
    since: date,
    until: date,
    output: str | None = None,
) -> None:
    """Compare two hub snapshots cell by cell."""
    store = Store(spark, warehouse)
    _write_or_show(
        snapshot_diff(
            *(store.read(get_snapshot_table_name(day)) for day in (since, until))
        ),
        output,
    )


def query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    output: str | None = None,
    reporting_date: date | None = None,
    last_run: date | None = None,
    as_of: date | None = None,
    cutoff: date | None = None,
) -> None:
    """Run a named query on a data folder."""
    query_fn = get_named_queries()[name]
    date_options = dict(
        reporting_date=reporting_date, last_run=last_run, as_of=as_of, cutoff=cutoff
    )
    query_kwargs = {option: value for option, value in date_options.items() if value}
    unsupported_options = (
        query_kwargs.keys() - inspect.signature(query_fn).parameters.keys()
    )
    if unsupported_options:
        raise InputError(f"{name} takes no {', '.join(sorted(unsupported_options))}")
    _write_or_show(query_fn(spark, data, **query_kwargs), output)


def watch_log(
    spark: SparkSession,
    *,
    job: str,
    interactions: str,
    store: str,
    settings: Settings,
    warehouse: str | None = None,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job that updates one table from incoming interaction files."""
    stream_job = StreamJob(spark, store, every)
    interactions_df = arrivals.stream_table(spark, interactions, "interactions")
    if job in ("kpis", "rolling") and not warehouse:
        raise InputError(f"the {job} job needs --warehouse")
    match job:
        case "events":
            live_engagement.ingest_events(stream_job, interactions_df)
        case "clicks":
            live_engagement.attribute_clicks(stream_job, interactions_df)
        case "bounces":
            live_engagement.track_bounces(stream_job, interactions_df)
        case "rolling":
            detail_df = Store(spark, warehouse).read(DETAIL)
            live_engagement.track_rolling_engagement(
                stream_job, interactions_df, detail_df
            )
        case "kpis":
            recent_campaigns_df = filter_recent_campaigns(
                Store(spark, warehouse).read(DETAIL), as_of, settings
            )
            live_engagement.track_campaign_kpis(
                stream_job, interactions_df, recent_campaigns_df
            )
    stream_job.wait()


def watch_reports(
    spark: SparkSession,
    *,
    reports: str,
    store: str,
    settings: Settings,
    every: str | None = None,
) -> None:
    """Stream report files and maintain the latest cleaned record for each campaign."""
    if is_table(spark, reports):
        report_files_df = arrivals.stream_table(spark, reports, "report_files")
    else:
        report_files_df = arrivals.stream_report_folder(spark, reports)
    stream_job = StreamJob(spark, store, every)
    live_tagging.ingest_reports(stream_job, report_files_df, settings)
    stream_job.wait()


def watch_creatives(
    spark: SparkSession,
    *,
    creatives: str,
    text_rules: str,
    store: str,
    settings: Settings,
    report: str | None = None,
    name_rules: str | None = None,
    last_run: date | None = None,
    every: str | None = None,
) -> None:
    """Tag incoming e-mail creatives, or their campaigns if a report stream is also given."""
    if bool(report) != bool(name_rules):
        raise InputError("--report and --name-rules go together")
    loaded_text_rules = load_text_rules(read_rule_sheet(spark, text_rules))
    if is_table(spark, creatives):
        creatives_df = arrivals.stream_table(spark, creatives, "creatives")
    else:
        creatives_df = arrivals.stream_creative_folder(spark, creatives)
    stream_job = StreamJob(spark, store, every)
    if report:
        loaded_name_rules = load_name_rules(read_rule_sheet(spark, name_rules))
        report_df = arrivals.stream_table(spark, report, "campaign_report")
        live_tagging.tag_arriving_campaigns(
            stream_job,
            report_df,
            creatives_df,
            loaded_name_rules,
            loaded_text_rules,
            last_run,
            settings,
        )
    else:
        live_tagging.tag_arriving_creatives(stream_job, creatives_df, loaded_text_rules)
    stream_job.wait()


COMMANDS = (
    init,
    status,
    show,
    run,
    export,
    revise,
    publish,
    withdraw,
    restate,
    sql,
    refresh,
    catch_up,
    compact,
    diff,
    query,
    watch_log,
    watch_reports,
    watch_creatives,
)
