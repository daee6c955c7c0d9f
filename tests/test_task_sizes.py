"""Test that high-cardinality aggregations scale task count, not task size, with input size."""

import re
from datetime import date, datetime

import pytest

from promolens.core import skew
from promolens.insights import estimates, log_quality
from promolens.learning import response
from promolens.operators import kpis
from tests.helpers import executed_plans, get_final_plan, collect_sorted_rows, table

DAY = date(2024, 12, 1)
NUM_CUSTOMERS = 50


@pytest.fixture
def tasks(spark):
    return spark.sparkContext.defaultParallelism + 5


@pytest.fixture
def log(spark, monkeypatch, tasks):
    """Return one send event per customer, duplicated to fill ``tasks`` shuffle partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_CUSTOMERS)
    send_events = [
        (f"u{n}", "1", "EMAIL_OUTBOUND", DAY, datetime(2024, 12, 2))
        for n in range(NUM_CUSTOMERS)
    ]
    return table(spark, "interactions", send_events * tasks)


def get_customer_shuffle_task_counts(plan):
    """Return the partition count of each shuffle whose key includes ``customer_id``."""
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*customer_id.*?, (\d+)\)", plan
    )
    return [int(count) for count in partition_counts]


def test_partition_count_is_capped_unless_max_rows_per_task_is_exceeded(
    log, tasks, monkeypatch
):
    monkeypatch.setattr(skew, "UNSORTED_SHUFFLE_TASKS", tasks - 1)
    assert (
        skew.repartition_by_keys(log, ["customer_id"]).rdd.getNumPartitions()
        == tasks - 1
    )
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", NUM_CUSTOMERS)
    assert (
        skew.repartition_by_keys(log, ["customer_id"]).rdd.getNumPartitions() == tasks
    )


def test_contact_quantiles_partition_count_scales_with_input(spark, log, tasks):
    detail_df = table(
        spark, "campaign_detail", [{"campaign_key": "1", "market_area": "SG"}] * 2
    )
    quantiles_df = estimates.contact_quantiles(log, detail_df)
    assert get_customer_shuffle_task_counts(get_final_plan(quantiles_df)) == [
        tasks,
        tasks,
    ]
    assert collect_sorted_rows(quantiles_df) == [("SG", DAY, NUM_CUSTOMERS, 1, 1, 1, 1)]


def test_late_arrival_profile_partition_count_scales_with_input(log, tasks):
    profile_df = log_quality.late_arrival_profile(log)
    assert get_customer_shuffle_task_counts(get_final_plan(profile_df)) == [tasks]
    assert collect_sorted_rows(profile_df) == [
        (DAY, NUM_CUSTOMERS, NUM_CUSTOMERS * (tasks - 1), 0, NUM_CUSTOMERS, 0, 0, 1)
    ]


def test_deduplication_partition_count_scales_with_input(log, tasks):
    deduplicated_df = kpis.deduplicate_events(log)
    assert get_customer_shuffle_task_counts(get_final_plan(deduplicated_df)) == [tasks]
    assert (
        collect_sorted_rows(deduplicated_df, "copies", "first_load_date")
        == [(tasks, date(2024, 12, 2))] * NUM_CUSTOMERS
    )


def test_click_prediction_shuffles_by_customer_only_twice(spark, log):
    extra_events = [
        ("u0", "1", "CLICK_THROUGH", DAY),
        ("u0", "2", "EMAIL_OUTBOUND", date(2024, 12, 9)),
    ]
    events_df = log.union(table(spark, "interactions", extra_events))
    campaigns = [{"campaign_key": key, "category": "TV", "model": "A"} for key in "12"]
    campaign_dfs = (
        table(spark, name, campaigns) for name in ("campaign_detail", "campaign_models")
    )
    with executed_plans(spark) as plans:
        predictions_df = response.predict_clicks(
            events_df, *campaign_dfs, date(2024, 12, 5)
        )
        assert collect_sorted_rows(predictions_df, "customer_id", "campaign_key") == [
            ("u0", "2")
        ]
    assert len(get_customer_shuffle_task_counts("\n".join(plans))) == 2
