import pytest

import corpus_pipeline
from promolens.core.scratch import materialize
from promolens.llm import queries
from tests.helpers import executed_plans, create_df, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    text_of,
    token_ids,
    with_conflicting_columns,
)

BENCHMARK_ITEM = text_of("item", 25)

# The insult is synthetic test data for the toxicity filter.
DOCS = [
    (1, text_of(1, 80)),
    (2, text_of(1, 80).upper()),
    (3, text_of(1, 80) + " and a little more"),
    (4, text_of(4, 80) + ". You idiot"),
    (5, text_of(4, 80)),
    (6, f"{text_of(6, 40)} {BENCHMARK_ITEM} {text_of(7, 40)}"),
    (7, None),
    (8, ""),
    (9, text_of(9, 3000)),
    (9, text_of(9, 3000)),
    (None, "no id"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_tables(docs):
        tables = {
            "documents": with_conflicting_columns(create_documents_df(spark, docs)),
            "labels": create_df(
                spark, "doc_id BIGINT, quality INT, toxic INT", [(1, None, None)]
            ),
            "benchmark": create_df(
                spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)]
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    input_dir = data_dir(DOCS)
    docs_df = source_df = queries.read(spark, input_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert ids_by_stage == {
        "toxicity": [None, 1, 2, 3, 5, 6, 7, 8, 9, 9],
        "exact_dedup": [None, 2, 3, 5, 6, 8, 9],
        "near_dedup": [None, 2, 5, 6, 8, 9],
        "decontamination": [None, 2, 5, 8, 9],
    }
    token_counts_df = (
        pack_stage(spark, docs_df, input_dir).groupBy("doc_id").sum("length")
    )
    assert collect_sorted_rows(token_counts_df) == [
        (n, len(token_ids(dict(DOCS)[n])) + 1) for n in ids_by_stage["decontamination"]
    ]


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "sequences")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", data_dir([]), output_path])
    corpus_pipeline.main()
    assert (
        collect_sorted_rows(spark.read.parquet(output_path), "sequence_id", "ids") == []
    )


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.shard_placement])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample_dir, query):
    with executed_plans(spark) as plans:
        query(spark, sample_dir).collect()
    assert len(plans) > 3
    for forbidden_node in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(forbidden_node in plan for plan in plans)
