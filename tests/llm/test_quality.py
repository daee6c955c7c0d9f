import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from promolens.llm import queries
from promolens.llm.logistic import fit_logistic, sigmoid
from promolens.llm.quality import (
    STATISTICS,
    fit_quality_model,
    measure_texts,
    score_quality,
)
from promolens.llm.rows import sample_labelled_docs
from promolens.llm.rule_ensemble import fit_rule_ensemble
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    text_of,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def test_text_statistics_match_hand_computed_values():
    columns = dict(
        zip(STATISTICS, measure_texts(pa.array([None, "Buy buy buy buy #1!!", ""])))
    )
    assert all(values[0] == values[2] == 0 for values in columns.values())
    assert {
        name: values[1] for name, values in columns.items() if values[1]
    } == pytest.approx(
        {
            "lower_case_share": 11 / 20,
            "upper_case_share": 1 / 20,
            "digit_share": 1 / 20,
            "space_share": 4 / 20,
            "exclamation_share": 2 / 20,
            "symbol_share": 1 / 20,
            "n_words": 5,
            "mean_word_bytes": 16 / 5,
            "short_word_share": 4 / 5,
            "stutter_share": 2 / 5,
            "repeated_word_share": 2 / 5,
            "repeated_pair_share": 1 / 4,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 12)) < 0.4
    labels = rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 0.5)
    intercept, weights = fit_logistic(features, labels, lasso=0.02)
    gradient = (sigmoid(intercept + features @ weights) - labels) @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-3)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_and_scores_without_python_udf(spark):
    def generate_samples(seed, count):
        features = dict(zip("abc", np.random.default_rng(seed).random((3, count))))
        return features, ((features["a"] > 0.5) & (features["b"] < 0.4)).astype(int)

    model = fit_rule_ensemble(*generate_samples(0, 1500))
    assert len(model.weights) < 30
    assert " and " in str(model).splitlines()[1]

    features, labels = generate_samples(1, 400)
    features_df = create_df(
        spark,
        "id INT, a DOUBLE, b DOUBLE, c DOUBLE",
        zip(range(400), *features.values()),
    )
    scored_df = features_df.select("id", model.probability(struct("a", "b", "c")))
    logits = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert [score for _, score in collect_sorted_rows(scored_df)] == pytest.approx(
        sigmoid(logits)
    )
    assert np.mean((logits > 0) == labels) > 0.97
    assert "Python" not in get_physical_plan(scored_df)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    train_docs = [(n, text_of(n, 80) + " #$%" * (40 * (n % 2))) for n in range(60)]
    labels = [(n, 1 - n % 2) for n in range(60)]
    labels += [(None, 1), (-7, None), (-8, 1), (999, 0), (0, 1)]
    model = fit_quality_model(
        create_documents_df(spark, train_docs + build_edge_case_rows()),
        create_df(spark, LABEL_SCHEMA, labels),
    )

    held_out_docs = [
        (100, text_of(100, 80)),
        (101, text_of(101, 100_000) + " #$%" * 60_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, held_out_docs + build_edge_case_rows())
    )
    scored_df = score_quality(docs_df.selectExpr("*", "'old' AS Score"), model)
    assert scored_df.columns == [*docs_df.columns, "score"]
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(held_out_docs + build_edge_case_rows())
    assert all(0 < score < 1 for _, score in scores)
    assert dict(scores)[101] < 0.3 < dict(scores)[100]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 2 / 3)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "text")])
    model = fit_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert collect_sorted_rows(score_quality(docs_df, model), "score") == [
        (pytest.approx(score),)
    ]
    assert (
        collect_sorted_rows(score_quality(create_documents_df(spark, []), model)) == []
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = [(n % 50, str(n)) for n in range(150)]
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(99)])
    single_partition_sample, multi_partition_sample = (
        collect_sorted_rows(
            sample_labelled_docs(create_documents_df(spark, docs, n), labels_df, 20)
        )
        for n in (1, 4)
    )
    assert single_partition_sample == multi_partition_sample
    assert len(single_partition_sample) == 20


def test_held_out_sample_documents_meet_recall_threshold(spark, sample_dir):
    labels = dict(run_duckdb_query("SELECT doc_id, quality FROM labels", sample_dir))
    held_out = queries.quality_scores(spark, sample_dir).where("held_out").collect()
    train_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            queries.load_training_labels(spark, sample_dir, "quality")
        )
    }
    assert train_ids.isdisjoint(row.doc_id for row in held_out)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
