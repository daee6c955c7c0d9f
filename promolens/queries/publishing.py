"""Queries that publish to a scratch warehouse seeded from the tables in the data directory."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.frames import union_by_name
from promolens.core.scratch import new_scratch_path
from promolens.insights import stored_tables
from promolens.plans import backfill, reporting, restating
from promolens.plans.publishing import (
    MERGE_FUNCTIONS,
    Publication,
    Step,
    load_staging,
    publish,
    read_staged_load,
    rollback_publication,
)
from promolens.plans.recovery_drill import simulate_restart
from promolens.plans.warehouse import (
    BRIDGE,
    DETAIL,
    HUB,
    PERFORMANCE,
    TABLE_SCHEMA_NAMES,
    create_warehouse,
    register_views,
    read_snapshots,
    get_snapshot_table_name,
    take_snapshot,
)
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    read_name_rules,
    create_scratch_warehouse,
    read_rule_versions,
    get_tagging_inputs,
    read_text_rules,
)
from promolens.schemas import KEY
from promolens.sources.reports import read_report_files
from promolens.sources.store import Store
from promolens.sources.tables import (
    read_validated,
    read_table,
    read_tables,
    get_table_path,
)

_PRODUCT_CLICKS_SQL = """
SELECT campaign_key, listed.model, (listed.model = hub.model) IS TRUE AS is_main,
    hub.market_area, hub.channel, hub.date, detail.source AS detail_source,
    hub.clicked AS reported_clicked, performance.clicked AS logged_clicked,
    previous.clicked AS previous_clicked
FROM {prefix}hub hub
LEFT JOIN (SELECT DISTINCT campaign_key, model FROM {prefix}bridge WHERE model != '') listed
    USING (campaign_key)
LEFT JOIN {prefix}detail detail USING (campaign_key)
LEFT JOIN {prefix}performance performance USING (campaign_key)
LEFT JOIN (SELECT * FROM {prefix}snapshots WHERE snapshot_date = DATE'{previous}') previous
    USING (campaign_key)
"""


def reporting_run(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_RUN,
    reporting_date: date = REPORTING_DATE,
    inputs: reporting.InputLocations | None = None,
) -> DataFrame:
    """Run the pipeline from raw report to snapshot, and return an overview of the tables.

    Pass ``inputs`` to override the report, creatives and sheets in ``data_dir``.
    """
    review_sheet_path = get_table_path(data_dir, "review_sheet")
    root = create_scratch_warehouse(spark, data_dir, *MERGE_FUNCTIONS).root
    reporting.run_reporting_date(
        spark,
        inputs or replace(get_tagging_inputs(data_dir), review_sheet=review_sheet_path),
        exports_root=new_scratch_path(spark, "exports"),
        warehouse_root=root,
        reporting_date=reporting_date,
        last_run=last_run,
    )
    published_dfs = map(
        Store(spark, root).read,
        (DETAIL, get_snapshot_table_name(reporting_date), BRIDGE),
    )
    return stored_tables.campaign_overview(*published_dfs)


def backfill_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report files in date order, and return the final hub table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *MERGE_FUNCTIONS)
    backfill.backfill(
        warehouse,
        read_report_files(spark, get_table_path(data_dir, "report_files")),
        read_table(spark, data_dir, "creatives"),
        read_name_rules(spark, data_dir),
        read_text_rules(spark, data_dir),
    )
    return backfill.read_hub_with_runs_seen(warehouse)


def publish_batch(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Run all five publishing steps on the staged batch, and return an overview of the tables."""
    warehouse = create_scratch_warehouse(spark, data_dir, *TABLE_SCHEMA_NAMES)
    staged_df, interactions_df = read_tables(
        spark, data_dir, "staged_campaigns", "interactions"
    )
    publish(
        warehouse,
        Publication(reporting_date, as_of=reporting_date),
        staged_df,
        interactions_df,
    )
    tables = (DETAIL, HUB, BRIDGE, PERFORMANCE, get_snapshot_table_name(reporting_date))
    return stored_tables.campaign_overview(*map(warehouse.read, tables))


def publish_restart(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Interrupt and restart a publish, counting the rows visible to readers at each stage."""
    warehouse = create_scratch_warehouse(spark, data_dir, *TABLE_SCHEMA_NAMES)
    staged_df, interactions_df = read_tables(
        spark, data_dir, "staged_campaigns", "interactions"
    )
    publication = Publication(reporting_date, as_of=reporting_date)
    return simulate_restart(warehouse, publication, staged_df, interactions_df)


def _run_publish_step(warehouse: Store, data_dir: str, step: Step) -> Store:
    staged_df = read_table(warehouse.spark, data_dir, "staged_campaigns")
    publish(warehouse, Publication(REPORTING_DATE, (step,)), staged_df)
    return warehouse


def publish_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table after dropping placeholders and merging in the staged batch."""
    return _run_publish_step(
        create_scratch_warehouse(spark, data_dir, DETAIL), data_dir, Step.DETAIL
    ).read(DETAIL)


def publish_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table after inserting the products of the staged batch's new campaigns."""
    return _run_publish_step(
        create_scratch_warehouse(spark, data_dir, BRIDGE), data_dir, Step.BRIDGE
    ).read(BRIDGE)


def publish_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub table after merging in the staged batch."""
    return _run_publish_step(
        create_scratch_warehouse(spark, data_dir, HUB), data_dir, Step.HUB
    ).read(HUB)


def _publish_with_snapshots(
    spark: SparkSession, data_dir: str, taken_before: list[date], taken_after: date
) -> Store:
    warehouse = create_scratch_warehouse(spark, data_dir, HUB)
    for snapshot_date in taken_before:
        take_snapshot(warehouse, snapshot_date)
    publication = Publication(
        taken_after, (Step.HUB, Step.SNAPSHOT), replace_snapshot=True
    )
    publish(warehouse, publication, read_table(spark, data_dir, "staged_campaigns"))
    return warehouse


def dated_snapshot(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_RUN,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Snapshot the hub for both dates, publish, overwrite the later snapshot, and return both."""
    snapshot_dates = [last_run, reporting_date]
    return read_snapshots(
        _publish_with_snapshots(spark, data_dir, snapshot_dates, reporting_date)
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_RUN,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return a cell-level diff of the hub snapshots before and after publishing the staged batch."""
    warehouse = _publish_with_snapshots(spark, data_dir, [last_run], reporting_date)
    old_df, new_df = (
        warehouse.read(get_snapshot_table_name(day))
        for day in (last_run, reporting_date)
    )
    return stored_tables.snapshot_diff(old_df, new_df)


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging tables and preview the merge without modifying the target tables."""
    warehouse = create_scratch_warehouse(spark, data_dir, *MERGE_FUNCTIONS)
    load_staging(warehouse, read_table(spark, data_dir, "staged_campaigns"))
    staged_detail_df = read_staged_load(warehouse, DETAIL)
    return stored_tables.preview_publishing(
        staged_detail_df, *map(warehouse.read, (DETAIL, HUB, BRIDGE))
    )


def warehouse_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns that are inconsistent across the four warehouse tables."""
    table_names = (
        TABLE_SCHEMA_NAMES[table] for table in (DETAIL, HUB, BRIDGE, PERFORMANCE)
    )
    return stored_tables.inconsistencies(*read_tables(spark, data_dir, *table_names))


def publish_rollback(
    spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Publish the staged batch, roll it back, and return the reverted changes for each table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *TABLE_SCHEMA_NAMES)
    staged_df, interactions_df = read_tables(
        spark, data_dir, "staged_campaigns", "interactions"
    )
    publish(
        warehouse,
        Publication(reporting_date, as_of=reporting_date),
        staged_df,
        interactions_df,
    )
    restored = Store(spark, warehouse.root)
    rollback_publication(restored)
    diff_rows = stored_tables.undone_rows
    return union_by_name(
        [
            diff_rows(name, warehouse.read(name), restored.read(name))
            for name in TABLE_SCHEMA_NAMES
        ]
    )


def restate_stored_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review sheet and proposed rules to the stored tags, and return the updated tags."""
    old_rules, new_rules = read_rule_versions(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, *MERGE_FUNCTIONS)
    review_sheet_df, creatives_df = read_tables(
        spark, data_dir, "review_sheet", "creatives"
    )
    restated_df = restating.restate_tags(
        warehouse, review_sheet_df, creatives_df, old_rules, new_rules
    )
    overview_df = stored_tables.campaign_overview(
        *map(warehouse.read, (DETAIL, HUB, BRIDGE))
    )
    return overview_df.join(restated_df, KEY, "left").selectExpr(
        KEY,
        "coalesce(action, 'kept') AS action",
        "detail_model",
        "hub_model",
        "bridge_models",
    )


def named_table_sql(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_RUN,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Publish from temp views, then query each campaign's products and clicks with Spark SQL.

    The warehouse views are registered before publishing and refresh on each commit. Each call uses
    a unique view prefix to avoid name collisions in the session.
    """
    prefix = f"run_{uuid.uuid4().hex[:8]}_"
    input_tables = ("staged_campaigns", "interactions")
    for table in (*TABLE_SCHEMA_NAMES.values(), *input_tables):
        read_table(spark, data_dir, table).createTempView(prefix + table)

    sources = {
        table: prefix + schema_name for table, schema_name in TABLE_SCHEMA_NAMES.items()
    }
    warehouse = create_warehouse(spark, new_scratch_path(spark, "warehouse"), sources)
    take_snapshot(warehouse, last_run)
    register_views(warehouse, prefix)
    staged_df, interactions_df = (
        read_validated(spark, prefix + table, table) for table in input_tables
    )
    publish(
        warehouse,
        Publication(reporting_date, as_of=reporting_date),
        staged_df,
        interactions_df,
    )
    return spark.sql(_PRODUCT_CLICKS_SQL.format(prefix=prefix, previous=last_run))
