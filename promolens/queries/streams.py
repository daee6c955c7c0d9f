"""Queries that run the streaming jobs until all available input has been processed."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import new_scratch_path
from promolens.operators.kpis import filter_recent_campaigns
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    read_name_rules,
    read_text_rules,
)
from promolens.schemas import COUNTER_COLUMNS, KEY, KPI_VALUE_COLUMNS
from promolens.sources.tables import read_table, get_table_path
from promolens.streaming import engagement, tagging
from promolens.streaming.arrivals import stream_table
from promolens.streaming.jobs import LiveTable, StreamJob


def _open_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, get_table_path(data_dir, table), table)


def _run_stream_to_completion(
    start: Callable[..., LiveTable], stream_df: DataFrame, *args: object
) -> DataFrame:
    spark = stream_df.sparkSession
    job = StreamJob(spark, new_scratch_path(spark, start.__name__))
    output_table = start(job, stream_df, *args)
    job.wait()
    return job.read(output_table)


def stream_campaign_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute exact KPIs for recent campaigns incrementally from the event stream."""
    recent_campaigns_df = filter_recent_campaigns(
        read_table(spark, data_dir, "campaign_detail"), as_of
    )
    events_df = _open_stream(spark, data_dir, "interactions")
    return _run_stream_to_completion(
        engagement.track_campaign_kpis, events_df, recent_campaigns_df
    ).selectExpr(KEY, *KPI_VALUE_COLUMNS)


def stream_interaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream into a table, dropping duplicate and incomplete events."""
    return _run_stream_to_completion(
        engagement.ingest_events, _open_stream(spark, data_dir, "interactions")
    )


def stream_rolling_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day event counts per market and channel from the event stream."""
    detail_df = read_table(spark, data_dir, "campaign_detail")
    events_df = _open_stream(spark, data_dir, "interactions")
    return _run_stream_to_completion(
        engagement.track_rolling_engagement, events_df, detail_df
    )


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed click to the delivery that most likely led to it."""
    return _run_stream_to_completion(
        engagement.attribute_clicks, _open_stream(spark, data_dir, "interactions")
    )


def stream_bounce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns and days with a bounce rate of at least 10%."""
    daily_bounces_df = _run_stream_to_completion(
        engagement.track_bounces, _open_stream(spark, data_dir, "interactions")
    )
    return daily_bounces_df.where("alert").drop("alert")


def stream_creative_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each incoming creative with the products it mentions."""
    creatives_df = _open_stream(spark, data_dir, "creatives")
    return _run_stream_to_completion(
        tagging.tag_arriving_creatives, creatives_df, read_text_rules(spark, data_dir)
    )


def stream_campaign_tagging(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Tag campaigns incrementally from the report line and creative streams."""
    return _run_stream_to_completion(
        tagging.tag_arriving_campaigns,
        _open_stream(spark, data_dir, "campaign_report"),
        _open_stream(spark, data_dir, "creatives"),
        read_name_rules(spark, data_dir),
        read_text_rules(spark, data_dir),
        last_run,
    )


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming report files and return the latest cleaned record for each campaign."""
    campaigns_df = _run_stream_to_completion(
        tagging.ingest_reports, _open_stream(spark, data_dir, "report_files")
    )
    descriptive_columns = (
        "campaign",
        "market_area",
        "channel",
        "marketing_event",
        "email_title",
    )
    return campaigns_df.selectExpr(
        KEY,
        "run_date",
        "file_path",
        "record_no",
        *descriptive_columns,
        *COUNTER_COLUMNS,
        "date",
        "ppc"
    )
