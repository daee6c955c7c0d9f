"""Engagement metrics and data quality checks for the interaction log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.insights import log_quality
from promolens.operators import kpis
from promolens.plans import engagement
from promolens.plans.warehouse import DETAIL, PERFORMANCE
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    create_scratch_warehouse,
    write_and_read_back,
)
from promolens.schemas import KEY
from promolens.sources.tables import read_table, read_tables


def campaign_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return exact sent, delivered, opened, clicked and failed customer counts per recent campaign."""
    detail_df, interactions_df = read_tables(
        spark, data_dir, "campaign_detail", "interactions"
    )
    return kpis.compute_campaign_kpis(
        kpis.filter_recent_campaigns(detail_df, as_of), interactions_df
    )


def performance_upsert(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Upsert recomputed KPIs for recent campaigns, and return the performance table."""
    warehouse = create_scratch_warehouse(spark, data_dir, DETAIL, PERFORMANCE)
    engagement.refresh_performance(
        warehouse, read_table(spark, data_dir, "interactions"), as_of
    )
    return warehouse.read(PERFORMANCE)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Refresh the performance table, copy its KPIs to the detail table, and return the latter."""
    warehouse = create_scratch_warehouse(spark, data_dir, DETAIL, PERFORMANCE)
    engagement.refresh_dashboard(
        warehouse, read_table(spark, data_dir, "interactions"), as_of
    )
    return warehouse.read(DETAIL)


def performance_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table updated with the stored KPIs, without scanning the log."""
    warehouse = create_scratch_warehouse(spark, data_dir, DETAIL, PERFORMANCE)
    engagement.copy_performance_to_detail(warehouse)
    return warehouse.read(DETAIL)


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Recompute campaigns with events since the last run, and return the performance table."""
    warehouse = create_scratch_warehouse(spark, data_dir, DETAIL, PERFORMANCE)
    warehouse.commit(notes={engagement.LOG_WATERMARK_KEY: last_run.isoformat()})
    refreshed_df = engagement.refresh_performance_incrementally(
        warehouse, read_table(spark, data_dir, "interactions")
    )
    flags_df = refreshed_df.selectExpr(KEY, "true AS refreshed")
    return (
        warehouse.read(PERFORMANCE)
        .join(flags_df, KEY, "left")
        .fillna({"refreshed": False})
    )


def interaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the events that count toward KPIs, then write and return them."""
    return write_and_read_back(
        "compact_log",
        kpis.deduplicate_events(read_table(spark, data_dir, "interactions")),
    )


def report_log_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Reconcile the reported counts against those recomputed from the log."""
    hub_df = read_table(spark, data_dir, "campaign_hub")
    return log_quality.reconcile_with_reports(
        campaign_kpis(spark, data_dir, as_of), hub_df
    )


def orphan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged events that match no stored campaign and are therefore excluded from KPIs."""
    input_dfs = read_tables(
        spark, data_dir, "interactions", "campaign_detail", "staged_campaigns"
    )
    return log_quality.orphan_interactions(*input_dfs)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion delay and replay frequency of each day's events."""
    return log_quality.late_arrival_profile(read_table(spark, data_dir, "interactions"))


def funnel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers with out-of-order or missing funnel events, per campaign."""
    return log_quality.funnel_gaps(read_table(spark, data_dir, "interactions"))


def hard_bounce_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suppression list of customers whose address hard-bounced."""
    return log_quality.hard_bounce_resends(read_table(spark, data_dir, "interactions"))
