"""Compare estimates with exact counts on edge-case data plus audiences too large to sketch exactly."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from promolens.functions import events
from promolens.queries import dashboards
from tests.awkward import CAMPAIGN_KEYS, generate_edge_case_tables
from tests.helpers import write_table

FIRST_DAY = date(2024, 11, 1)
TABLES = generate_edge_case_tables()
INTERACTIONS = TABLES["interactions"] + [
    (
        f"m{n % 30_011}",
        CAMPAIGN_KEYS[n % 3],
        "EMAIL_OUTBOUND",
        FIRST_DAY + timedelta(n % 7 * 6),
        None,
    )
    for n in range(60_000)
]
DELIVERED = [
    (customer, key, day)
    for customer, key, event_type, day, _ in INTERACTIONS
    if event_type in events.DELIVERIES and customer is not None
]
MODELS = defaultdict(set)
for campaign_key, product in TABLES["campaign_models"]:
    MODELS[campaign_key] |= {product} - {""}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("audiences")
    for name, rows in {**TABLES, "interactions": INTERACTIONS}.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def approx_within_tolerance(expected, scale=None):
    return pytest.approx(expected, abs=0.05 * (expected if scale is None else scale))


def test_campaign_funnel(spark, data_dir):
    stages = (events.SENDS, events.DELIVERIES, events.OPENS, events.CLICKS)
    customers_by_campaign = defaultdict(lambda: [set() for _ in stages])
    for customer, key, event_type, *_ in INTERACTIONS:
        for stage_index, event_types in enumerate(stages):
            if key is not None and event_type in event_types:
                customers_by_campaign[key][stage_index] |= {customer} - {None}
    actual = dashboards.approx_campaign_funnel(spark, data_dir).collect()
    assert {row[0]: list(row[1:]) for row in actual} == {
        key: [approx_within_tolerance(len(customers)) for customers in stage_customers]
        for key, stage_customers in customers_by_campaign.items()
    }


def test_rolling_reach(spark, data_dir):
    daily_customers = defaultdict(set)
    for customer, key, day in DELIVERED:
        for model in MODELS[key] if day else ():
            daily_customers[model, day].add(customer)

    def compute_exact_reach(model, day, window_days):
        return len(
            set().union(
                *(
                    daily_customers.get((model, day - timedelta(n)), ())
                    for n in range(window_days)
                )
            )
        )

    actual = dashboards.approx_rolling_reach(spark, data_dir).collect()
    assert {row[:2]: list(row[2:]) for row in actual} == {
        group_key: [
            approx_within_tolerance(compute_exact_reach(*group_key, window_days))
            for window_days in (1, 7, 28)
        ]
        for group_key in daily_customers
    }


def test_model_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for customer, key, _ in DELIVERED:
        for model in MODELS[key]:
            audiences[model].add(customer)
    actual = dashboards.approx_model_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    assert max(map(len, audiences.values())) > 2**14
    for model_a, model_b, approx_union, approx_intersection in actual:
        exact_union = len(audiences[model_a] | audiences[model_b])
        assert approx_union == approx_within_tolerance(exact_union)
        assert approx_intersection == approx_within_tolerance(
            len(audiences[model_a] & audiences[model_b]), scale=exact_union
        )
        assert 0 <= approx_intersection <= approx_union


def test_contact_quantiles(spark, data_dir):
    market_by_campaign = {
        row["campaign_key"]: row["market_area"] for row in TABLES["campaign_detail"]
    }
    received_campaigns = defaultdict(lambda: defaultdict(set))
    for customer, key, day in DELIVERED:
        if day and key in market_by_campaign:
            received_campaigns[market_by_campaign[key], day.replace(day=1)][
                customer
            ].add(key)
    actual = dashboards.approx_contact_quantiles(spark, data_dir).collect()
    assert len(actual) == len(received_campaigns)
    for row in actual:
        contact_counts = [
            len(keys)
            for keys in received_campaigns[row.market_area, row.month].values()
        ]
        assert (row.customers, row.max_load) == (
            len(contact_counts),
            max(contact_counts),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in contact_counts
            assert sum(count < value for count in contact_counts) <= (
                quantile + 0.005
            ) * len(contact_counts)
            assert sum(count <= value for count in contact_counts) >= (
                quantile - 0.005
            ) * len(contact_counts)
