"""Reports on products, campaigns and customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.insights import campaign_graph, customers, dashboards, estimates
from promolens.queries import engagement
from promolens.queries.common import (
    LAST_RUN,
    REPORTING_DATE,
    write_and_read_back,
    build_tagging_run,
)
from promolens.sources.tables import read_table, read_tables


def model_engagement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored engagement metrics and rates by product, market and month."""
    input_dfs = read_tables(spark, data_dir, "campaign_detail", "campaign_models")
    return dashboards.model_engagement_monthly(*input_dfs)


def model_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct customer counts per product, by month and overall."""
    return dashboards.model_reach(
        *read_tables(spark, data_dir, "interactions", "campaign_models")
    )


def market_channel_rollup(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate the refreshed dashboard by market, channel and month, with all subtotals."""
    return dashboards.market_channel_rollup(
        engagement.dashboard_refresh(spark, data_dir, as_of)
    )


def top_campaigns(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top ten recent campaigns by click performance for each market and channel."""
    detail_df = read_table(spark, data_dir, "campaign_detail")
    return dashboards.top_campaigns(
        engagement.campaign_kpis(spark, data_dir, as_of), detail_df
    )


def post_purchase_cross_sell(
    spark: SparkSession, data_dir: str, last_run: date = LAST_RUN
) -> DataFrame:
    """Return the cross-sell offers sent to each product's owners, with their click metrics."""
    return dashboards.post_purchase_cross_sell(
        build_tagging_run(spark, data_dir, last_run).tagged()
    )


def model_co_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are promoted together, with their co-occurrence lift."""
    return dashboards.model_co_promotion(read_table(spark, data_dir, "campaign_models"))


def response_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer response lag distribution, which shows when metrics stabilize."""
    input_dfs = read_tables(spark, data_dir, "interactions", "campaign_detail")
    return customers.response_lag_curve(*input_dfs)


def customer_model_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three products by affinity."""
    input_dfs = read_tables(spark, data_dir, "interactions", "campaign_models")
    return customers.favourite_products(*input_dfs)


def contact_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response rates by the number of messages received in the preceding week."""
    return customers.contact_fatigue(read_table(spark, data_dir, "interactions"))


def engagement_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement over time for each monthly cohort of newly reached customers."""
    return customers.engagement_cohorts(read_table(spark, data_dir, "interactions"))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of campaigns linked by shared programs and target groups."""
    return campaign_graph.campaign_families(
        read_table(spark, data_dir, "campaign_detail")
    )


def tag_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest products for untagged campaigns by propagating tags from related campaigns."""
    return campaign_graph.propagate_tags(read_table(spark, data_dir, "campaign_detail"))


def campaign_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's centrality in the graph of customers' click-to-click transitions."""
    return campaign_graph.journey_rank(read_table(spark, data_dir, "interactions"))


def approx_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate funnel counts for every campaign in the interaction log."""
    return estimates.campaign_funnel(read_table(spark, data_dir, "interactions"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per product, and estimate its 1, 7 and 28 day reach from them."""
    input_dfs = read_tables(spark, data_dir, "interactions", "campaign_models")
    return estimates.rolling_reach(
        write_and_read_back("daily_reach", estimates.daily_reach_sketches(*input_dfs))
    )


def approx_model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of products."""
    return estimates.model_overlap(
        *read_tables(spark, data_dir, "interactions", "campaign_models")
    )


def approx_contact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of campaigns received per customer per month."""
    input_dfs = read_tables(spark, data_dir, "interactions", "campaign_detail")
    return estimates.contact_quantiles(*input_dfs)
