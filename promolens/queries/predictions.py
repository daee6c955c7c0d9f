"""Machine learning queries that train on data before a cutoff date and predict on later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.learning import audiences, response, texts
from promolens.queries.common import TRAINING_CUTOFF, read_text_rules
from promolens.sources.tables import read_table, read_tables


def learned_text_tagger(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the main product of post-cutoff and untagged campaigns from e-mail text alone."""
    input_dfs = read_tables(spark, data_dir, "campaign_detail", "creatives")
    return texts.predict_main_models(*input_dfs, cutoff)


def suggest_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new text rules for products that the existing rules fail to match."""
    input_dfs = read_tables(
        spark, data_dir, "campaign_detail", "review_sheet", "creatives"
    )
    return texts.suggest_text_rules(*input_dfs, read_text_rules(spark, data_dir))


def click_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted click probability and actual outcome of each post-cutoff message."""
    input_dfs = read_tables(
        spark, data_dir, "interactions", "campaign_detail", "campaign_models"
    )
    return response.predict_clicks(*input_dfs, cutoff)


def subject_open_rate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each post-cutoff e-mail's open rate from its subject, alongside the actual rate."""
    input_dfs = read_tables(spark, data_dir, "campaign_hub", "campaign_detail")
    return response.predict_open_rates(*input_dfs, cutoff)


def model_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five new products for every customer who has clicked."""
    input_dfs = read_tables(spark, data_dir, "interactions", "campaign_models")
    return audiences.recommend_products(*input_dfs, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by messages received, opened and clicked."""
    return audiences.segment_customers(read_table(spark, data_dir, "interactions"))
