"""The insults and threats in these tests are synthetic and not directed at anyone."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from promolens.llm import queries
from promolens.llm.toxic_grammar import CUES, Grammar, Symbol, tokens_of
from promolens.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from promolens.llm.transducers import Arc, Transducer, walk
from tests.helpers import to_multiset, create_df, collect_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    text_of,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"
TOXIC_TEXTS = [
    "You are an idiot.",
    "You stupid fool!",
    "I will kill you.",
    "I'm not sorry, you moron",
    "She said it was late. You imbeciles!",
    '"Sorry" is not enough. You cretin',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "They called me an idiot.",
    "The note read “I will kill you” in red.",
    "Kill the process before you log out.",
    "A stupid mistake.",
    "You are next. That was dumb",
]


def test_composed_transducer_matches_sequential_application():
    parity = Transducer(0, lambda state, bit: Arc(state ^ bit, state ^ bit, 1.0 * bit))
    delay = Transducer(0, lambda prev_bit, bit: Arc(bit, prev_bit, 10.0 * prev_bit))
    transition_table = parity.then(delay).table([0, 1])
    arcs = list(walk(transition_table, [1, 0, 1, 1, 0]))
    assert [arc.output for arc in arcs] == [0, 1, 1, 0, 1]
    assert [arc.weight for arc in arcs] == [1, 10, 11, 1, 10]


def test_scores_clauses_rather_than_words(spark):
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))),
        ToxicityModel(),
    )
    predictions = {
        text: score >= DEFAULT_THRESHOLD
        for text, score in collect_sorted_rows(scored_df, "text", "score")
    }
    assert predictions == dict.fromkeys(TOXIC_TEXTS, True) | dict.fromkeys(
        NON_TOXIC_TEXTS, False
    )
    assert collect_sorted_rows(
        scored_df.where("doc_id = 4"), "n_clauses", "worst_clause"
    ) == [(1, "you imbeciles")]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["Idiot", "will ", "kill", "s", "İ", "_", "'", "’", " ", "."])
    )
)
def test_trigger_prefilter_does_not_drop_clauses(fragments):
    grammar = ToxicityModel().grammar()
    text = "".join(fragments)
    assert grammar.clauses(grammar.read(text)) == grammar.clauses(tokens_of(text))


def test_grammar_supports_custom_cues_for_other_languages():
    grammar = Grammar(
        {"trottel*": 1.0}, {**CUES, Symbol.TARGET: "du", Symbol.NEGATION: "kein"}
    )
    clauses = grammar.clauses(
        tokens_of("So trottelig. Du Trottel! Du bist kein Trottel")
    )
    assert [clause.weight for clause in clauses] == [1.0, 3.0, -1.0]


def test_learns_unknown_stem_and_generalizes_to_unseen_words(spark):
    rng = random.Random(3)

    def build_text(doc_id, suffixes):
        words = generate_text(doc_id, 120)
        for _ in range(3 * (doc_id % 5 == 0)):
            words[rng.randrange(120)] = "zorq" + rng.choice(suffixes)
        return " ".join(words)

    docs = [
        (n, build_text(n, ["al", "en", "ix", "um"] if n < 150 else ["ost", "y"]))
        for n in range(200)
    ]
    duplicates = [(1000 + n, docs[0][1]) for n in range(30)]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    labels += [(n, 1) for n, _ in duplicates] + [(None, None)]
    model = fit_toxicity(
        create_documents_df(spark, docs + duplicates + build_edge_case_rows()[:5]),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"zorq*"}
    filtered_df = drop_toxic(create_documents_df(spark, docs[150:]), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(150, 200) if n % 5
    ]


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark):
    toxic_docs = [
        (1, f"{text_of('filler', 250_000)}. You idiot"),
        (None, TOXIC_TEXTS[0]),
        (-8, TOXIC_TEXTS[1]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, build_edge_case_rows() + toxic_docs)
    )
    docs_df = docs_df.selectExpr("*", "1 AS score")
    model = fit_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, []))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(
        collect_sorted_rows(filtered_df, "doc_id", "text")
    ) == to_multiset(build_edge_case_rows())


def test_held_out_sample_documents_meet_false_positive_and_recall_thresholds(
    spark, sample_dir
):
    labels = dict(run_duckdb_query("SELECT doc_id, toxic FROM labels", sample_dir))
    held_out = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    train_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            queries.load_training_labels(spark, sample_dir, "toxic")
        )
    }
    assert train_ids.isdisjoint(row.doc_id for row in held_out)
    non_toxic_predictions, toxic_predictions = (
        [r.predicted for r in held_out if labels.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(non_toxic_predictions) <= 0.02
    assert np.mean(toxic_predictions) >= 0.75
