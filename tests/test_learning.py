"""Test holdout accuracy on the sample tables and behaviour on small and edge-case inputs."""

import re
from collections import Counter
from datetime import date

import numpy as np
import pytest

from promolens.learning import audiences, response, texts
from promolens.queries import predictions
from promolens.queries.common import TRAINING_CUTOFF
from tests.awkward import generate_edge_case_tables
from tests.helpers import DuckDBQueryRunner, collect_sorted_rows, table, text_rules

EARLIER = date(2024, 10, 31)
LATER = TRAINING_CUTOFF


@pytest.fixture(scope="module")
def sample_sql(sample_dir):
    runner = DuckDBQueryRunner(sample_dir)
    for name in ("delivered_messages", "campaign_products"):
        runner.result(name)
    return lambda sql: runner.connection.sql(sql).fetchall()


def create_email_tables(spark, campaigns):
    """Create detail and creatives tables from ``(date, model, text)`` tuples, keyed by index."""
    detail_rows = [
        {"campaign_key": f"{n:02}", "market_area": "SG", "date": day, "model": model}
        for n, (day, model, _) in enumerate(campaigns)
    ]
    creative_rows = [(f"sg/{n:02}.txt", text) for n, (*_, text) in enumerate(campaigns)]
    return table(spark, "campaign_detail", detail_rows), table(
        spark, "creatives", creative_rows
    )


def test_text_tagger_is_mostly_correct_and_accuracy_rises_with_confidence(
    spark, sample_dir
):
    actual = predictions.learned_text_tagger(spark, sample_dir).collect()
    assert all(row.predicted_model and 0 <= row.confidence <= 1 for row in actual)
    labelled = sorted(
        (row for row in actual if row.stored_model), key=lambda row: row.confidence
    )
    low_conf_hits, high_conf_hits = np.array_split(
        [row.predicted_model == row.stored_model for row in labelled], 2
    )
    assert np.mean([*low_conf_hits, *high_conf_hits]) > 0.5
    assert high_conf_hits.mean() > low_conf_hits.mean()


def test_text_tagger_uses_full_text_and_ignores_post_cutoff_labels(spark):
    train_rows = [(EARLIER, "Ring", "a RING")] * 3 + [(EARLIER, "Pen", "the pen")] * 2
    holdout_rows = [
        (LATER, "Ring", "x " * 50_000 + "pen"),
        (None, "Pen", "!!"),
        (LATER, "Pen", ""),
    ]
    tables = create_email_tables(spark, train_rows + holdout_rows)
    predicted_df = texts.predict_main_models(*tables, LATER)
    assert collect_sorted_rows(predicted_df, "campaign_key", "predicted_model") == [
        ("05", "Pen"),
        ("06", "Ring"),
    ]
    assert collect_sorted_rows(texts.predict_main_models(*tables, EARLIER)) == []


def test_suggested_rules_cover_unmatched_spellings(spark):
    unmatched = [
        (None, "Nova 9", f"Dear friend, {word}: NV-9!")
        for word in ("see", "get", "try")
    ]
    matched = [(None, "Ring", "Dear friend, a ring")] * 6
    detail_df, creatives_df = create_email_tables(
        spark, [*unmatched, (None, "Wrong", "nv-9"), *matched]
    )
    review_df = table(spark, "review_sheet", [("03", "Nova 9", None)])
    rules_df = text_rules(spark, ("nova 9", "Nova 9"), ("ring", "Ring"))
    suggestions = texts.suggest_text_rules(
        detail_df, review_df, creatives_df, rules_df
    ).collect()
    assert {
        (row.model, row.recovered_texts, row.model_share) for row in suggestions
    } == {("Nova 9", 4, 1.0)}
    assert all(re.search(row.pattern, "the nv-9.") for row in suggestions)
    assert not any(re.search(row.pattern, "save 9 percent") for row in suggestions)


def test_click_propensity_exceeds_holdout_auc_threshold(spark, sample_dir, sample_sql):
    actual = predictions.click_propensity(spark, sample_dir).toPandas()
    expected = sample_sql(
        """SELECT customer_id, campaign_key, delivery_date, click_date IS NOT NULL
        FROM delivered_messages WHERE delivery_date >= '2024-11-01'"""
    )
    assert sorted(row[:4] for row in actual.itertuples(index=False)) == sorted(expected)
    assert actual.probability.between(0, 1).all()
    num_positives = actual.clicked.sum()
    num_negatives = (~actual.clicked).sum()
    auc = (
        actual.probability.rank()[actual.clicked].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc > 0.65


def test_post_cutoff_responses_do_not_leak_into_click_probabilities(spark):
    tables = generate_edge_case_tables()
    extra_events = [
        (customer, "00001", "EMAIL_OUTBOUND", day)
        for customer in "xy"
        for day in (EARLIER,)
    ]
    extra_events += [
        (customer, "not stored", "EMAIL_OUTBOUND", LATER)
        for customer in ("x", "y", "new")
    ]
    extra_events += [
        ("x", key, "CLICK_THROUGH", LATER) for key in ("00001", "not stored")
    ]
    interactions_df = table(
        spark, "interactions", tables["interactions"] + extra_events
    )
    campaign_dfs = [
        table(spark, t, tables[t]) for t in ("campaign_detail", "campaign_models")
    ]
    scored_df = response.predict_clicks(interactions_df, *campaign_dfs, LATER).where(
        "campaign_key = 'not stored'"
    )
    new_row, x_row, y_row = collect_sorted_rows(
        scored_df, "customer_id", "clicked", "probability"
    )
    assert (x_row[1], y_row[1]) == (True, False)
    assert x_row[2] == y_row[2]
    assert 0 < new_row[2] < 1

    untrained_df = response.predict_clicks(
        interactions_df, *campaign_dfs, date(2020, 1, 1)
    )
    assert collect_sorted_rows(untrained_df.select("probability").distinct()) == [
        (0.5,)
    ]


def test_subject_open_rate_beats_mean_baseline(spark, sample_dir, sample_sql):
    actual = predictions.subject_open_rate(spark, sample_dir).toPandas()
    [(train_mean, holdout_count)] = sample_sql(
        """SELECT avg(h.opened_displayed / delivered) FILTER (h.date < '2024-11-01'),
            count(*) FILTER (h.date >= '2024-11-01')
        FROM campaign_hub h JOIN campaign_detail USING (campaign_key)
        WHERE h.channel = 'EMAIL' AND delivered >= 100 AND email_title != ''
            AND h.opened_displayed BETWEEN 0 AND delivered"""
    )
    assert len(actual) == holdout_count
    assert actual.predicted_rate.between(0, 1).all()
    mae = (actual.predicted_rate - actual.open_rate).abs().mean()
    assert mae < 0.8 * (train_mean - actual.open_rate).abs().mean()


def test_predict_open_rates_with_one_or_no_training_rows(spark):
    defaults = {
        "channel": "EMAIL",
        "delivered": 100,
        "opened_displayed": 25,
        "email_title": " ",
    }
    campaigns = [
        {**defaults, "campaign_key": "1", "date": EARLIER},
        {**defaults, "campaign_key": "2", "date": LATER, "opened_displayed": 50},
        {**defaults, "campaign_key": "3", "date": LATER, "opened_displayed": 101},
        {**defaults, "campaign_key": "4"},
    ]
    tables = table(spark, "campaign_hub", campaigns), table(
        spark, "campaign_detail", campaigns
    )
    assert collect_sorted_rows(response.predict_open_rates(*tables, LATER)) == [
        ("2", 0.5, 0.25)
    ]
    assert collect_sorted_rows(response.predict_open_rates(*tables, EARLIER)) == []


def test_rare_word_affects_prediction_despite_large_vocabulary(spark):
    common_words = " ".join(f"word{number}" for number in range(2100))
    titles = [(EARLIER, "dull", 10)] * 6 + [(EARLIER, "free", 90)] * 3
    titles += [(LATER, "dull", 0), (LATER, "free", 0)]
    defaults = {"channel": "EMAIL", "delivered": 100}
    campaigns = [
        {
            **defaults,
            "campaign_key": f"{n:02}",
            "date": day,
            "email_title": f"{common_words} {word}",
            "opened_displayed": opened,
        }
        for n, (day, word, opened) in enumerate(titles)
    ]
    tables = table(spark, "campaign_hub", campaigns), table(
        spark, "campaign_detail", campaigns
    )
    (_, _, dull_rate), (_, _, free_rate) = collect_sorted_rows(
        response.predict_open_rates(*tables, LATER)
    )
    assert free_rate > dull_rate + 0.4


def test_recommendations_exclude_clicked_products_and_beat_random_baseline(
    spark, sample_dir, sample_sql
):
    base_query = """SELECT customer_id, model
        FROM complete_events JOIN campaign_products USING (campaign_key)"""
    train_pairs = set(
        sample_sql(f"{base_query} WHERE is_click AND ia_date < '2024-11-01'")
    )
    holdout_pairs = (
        set(sample_sql(f"{base_query} WHERE is_click AND ia_date >= '2024-11-01'"))
        - train_pairs
    )
    [(catalogue_size,)] = sample_sql(
        "SELECT count(DISTINCT model) FROM campaign_products"
    )
    train_counts = Counter(customer for customer, _ in train_pairs)
    baseline_hits = sum(
        5 / (catalogue_size - train_counts[c])
        for c, _ in holdout_pairs
        if c in train_counts
    )

    actual = collect_sorted_rows(predictions.model_recommendations(spark, sample_dir))
    recommended_pairs = {(customer, model) for customer, _, model, _ in actual}
    assert [row[:2] for row in actual] == [
        (c, n) for c in sorted(train_counts) for n in range(1, 6)
    ]
    assert len(recommended_pairs) == len(actual) and not recommended_pairs & train_pairs
    assert (np.diff(np.reshape([row[3] for row in actual], (-1, 5))) <= 0).all()
    assert len(recommended_pairs & holdout_pairs) > 4 * baseline_hits


def test_recommends_all_unclicked_products_from_small_catalogue(spark):
    bridge_rows = [
        ("1", "A"),
        ("2", "A"),
        ("2", "B"),
        ("2", ""),
        ("3", "Never clicked"),
    ]
    interactions = [
        ("x", "1", "PUSH_CLICK", EARLIER),
        ("y", "2", "PUSH_CLICK", EARLIER),
    ]
    interactions += [
        ("z", "3", "PUSH_CLICK", LATER),
        (None, "3", "PUSH_CLICK", EARLIER),
    ]
    recommendations_df = audiences.recommend_products(
        table(spark, "interactions", interactions),
        table(spark, "campaign_models", bridge_rows),
        LATER,
    )
    assert collect_sorted_rows(recommendations_df, "customer_id", "place", "model") == [
        ("x", 1, "B"),
        ("x", 2, "Never clicked"),
        ("y", 1, "Never clicked"),
    ]


def test_recommends_remaining_products_when_customer_clicked_almost_all(
    spark_without_broadcast,
):
    bridge_rows = [(f"{n:03}", f"P{n:03}") for n in range(300)]
    clicks = [("bot", n) for n in range(297)] + [("new", 200)]
    clicks += [
        (f"fan{i}", n) for i in range(9) for n in ((200, 201), (0, 1), (0, 2))[i % 3]
    ]
    interactions = [
        (customer, f"{n:03}", "PUSH_CLICK", EARLIER) for customer, n in clicks
    ]
    tables = (
        table(spark_without_broadcast, *t)
        for t in (("interactions", interactions), ("campaign_models", bridge_rows))
    )
    recommendations = collect_sorted_rows(
        audiences.recommend_products(*tables, LATER, families=4),
        "customer_id",
        "place",
        "model",
    )
    assert recommendations[:3] == [
        ("bot", 1, "P297"),
        ("bot", 2, "P298"),
        ("bot", 3, "P299"),
    ]
    assert ("new", 1, "P201") in recommendations
    assert len(recommendations) == 3 + 10 * 5


def test_segments_are_compact_and_ordered_by_mean_opens(spark, sample_dir, sample_sql):
    actual = collect_sorted_rows(predictions.customer_segments(spark, sample_dir))
    count_exprs = ", ".join(
        f"count(DISTINCT campaign_key) FILTER (is_{event_type})"
        for event_type in ("delivery", "open", "click")
    )
    assert [row[:4] for row in actual] == sample_sql(
        f"""SELECT customer_id, {count_exprs} FROM classified_events
        WHERE (is_delivery OR is_open OR is_click) AND customer_id || campaign_key IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    )
    values = np.array([row[1:] for row in actual])
    features = np.log1p(values[:, :3])
    labels = values[:, 3] - 1
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).mean() <= 0.3 * features.var(
        axis=0
    ).mean()
    assert (
        np.diff([values[labels == label, 1].mean() for label in range(5)]) >= 0
    ).all()


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    interactions = [
        ("x", "1", "EMAIL_OPENED"),
        ("y", "1", "EMAIL_OUTBOUND"),
        ("z", "2", "PUSH_DELIVERED"),
    ]
    interactions.append(("w", None, "PUSH_CLICK"))
    segments_df = audiences.segment_customers(
        table(spark, "interactions", interactions)
    )
    assert collect_sorted_rows(segments_df, "customer_id", "segment") == [
        ("x", 2),
        ("y", 1),
        ("z", 1),
    ]
