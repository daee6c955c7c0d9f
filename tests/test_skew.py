"""Check that operators stay correct and balanced when one hot key holds a third of the rows."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from promolens.core import skew
from promolens.core.ranking import add_group_row_numbers
from promolens.insights.reviewing import audit_sample
from promolens.operators import products
from tests.helpers import to_multiset, create_df, collect_sorted_rows, table

NUM_ROWS = 3000


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(skew, "TINY_INPUT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def key_of(number):
    return (0, None, number)[number % 3]


def create_skewed_facts_df(session):
    return session.range(NUM_ROWS).selectExpr(
        "array(0, NULL, id)[int(id % 3)] AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_distributes_hot_and_null_keys(
    session, how
):
    lookup_df = session.range(0, NUM_ROWS, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    joined_df = skew.lookup_join(create_skewed_facts_df(session), lookup_df, "key", how)
    actual = joined_df.selectExpr("id", "spark_partition_id() AS task").collect()

    counts_by_join_type = {
        "inner": (2, 0),
        "left": (2, 1),
        "left_semi": (1, 0),
        "left_anti": (0, 1),
    }
    matched_count, unmatched_count = counts_by_join_type[how]
    expected_counts = {
        n: matched_count if key_of(n) in range(0, NUM_ROWS, 2) else unmatched_count
        for n in range(NUM_ROWS)
    }
    assert Counter(row.id for row in actual) == Counter(expected_counts)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


@pytest.mark.parametrize("wanted", [10, 20_000])
def test_bloom_filter_has_no_false_negatives_and_scales_with_key_count(session, wanted):
    filtered_df = skew.bloom_prefilter(
        session.range(100_000), session.range(wanted), "id"
    )
    [(true_positives, false_positives)] = collect_sorted_rows(
        filtered_df.selectExpr(f"count_if(id < {wanted})", f"count_if(id >= {wanted})")
    )
    assert true_positives == wanted
    assert false_positives < 5000


def test_bloom_filter_keeps_all_rows_when_keys_exceed_capacity(session, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FILTER_BYTES", 8)
    assert (
        skew.bloom_prefilter(session.range(NUM_ROWS), session.range(100), "id").count()
        == NUM_ROWS
    )


def test_co_occurrences_include_all_pairs_from_large_sets(session, monkeypatch):
    monkeypatch.setattr(products, "LARGE_SET", 2)
    model_sets_df = create_df(
        session, "models ARRAY<STRING>, owners BIGINT", [([*"abc"], 1), ([*"ac"], 5)]
    )
    assert collect_sorted_rows(products.count_co_occurrences(model_sets_df)) == [
        ("a", "b", 1),
        ("a", "c", 6),
        ("b", "c", 1),
    ]


def test_row_numbers_are_contiguous_across_partitions(session):
    numbered_df = add_group_row_numbers(
        create_skewed_facts_df(session), ["key"], desc("id")
    )
    group_sizes = Counter(map(key_of, range(NUM_ROWS)))
    running_counts = Counter()
    expected = []
    for row_id in reversed(range(NUM_ROWS)):
        running_counts[key_of(row_id)] += 1
        expected.append(
            (row_id, running_counts[key_of(row_id)], group_sizes[key_of(row_id)])
        )
    assert collect_sorted_rows(numbered_df, "id", "row_no", "group_size") == sorted(
        expected
    )


def test_audit_sample_has_exact_stratum_counts_and_is_unbiased_and_deterministic(spark):
    stratum_sizes = {("SG", "EMAIL"): 2001, ("SG", None): 20, (None, None): 1}
    campaigns = [
        {
            "campaign_key": f"{n:04}{market}{channel}",
            "market_area": market,
            "channel": channel,
        }
        for (market, channel), size in stratum_sizes.items()
        for n in range(size)
    ]
    campaigns.append(
        {"campaign_key": "stand-in", "market_area": "NZ", "source": "temporary"}
    )
    sample = audit_sample(table(spark, "campaign_detail", campaigns)).collect()

    for stratum, size in stratum_sizes.items():
        stratum_rows = [
            row for row in sample if (row.market_area, row.channel) == stratum
        ]
        assert sorted(row.draw_no for row in stratum_rows) == list(
            range(1, math.ceil(size / 20) + 1)
        )
        assert {row.stratum_size for row in stratum_rows} == {size}
    assert len({row.campaign_key for row in sample}) == 103
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(stratum_sizes.values())
    )
    assert 35 < sum(row.campaign_key < "1000" for row in sample) < 70
    reversed_input_sample = audit_sample(
        table(spark, "campaign_detail", campaigns[::-1])
    ).collect()
    assert to_multiset(reversed_input_sample) == to_multiset(sample)
