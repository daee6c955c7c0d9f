"""Toxicity scoring based on the clauses matched by :mod:`promolens.llm.toxic_grammar`.

The default grammar supports English without training. Fitting on labelled documents adds insults
in any language, as words or stems, and calibrates the clause features into a document score.
"""

import math
from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length

from promolens.core.frames import aggregate
from promolens.core.ranking import top_n_per_group
from promolens.core.scratch import materialize_with_metrics
from promolens.llm.logistic import fit_logistic, sigmoid
from promolens.llm.rows import nest_row, sample_labelled_docs, unnest_row
from promolens.llm.tasks import Columns, map_slices, apply_text_udf
from promolens.llm.toxic_grammar import (
    CUES,
    SEED_INSULTS,
    Clause,
    Grammar,
    Symbol,
    get_lexicon_patterns,
    tokens_of,
)
from promolens.llm.words import decode_strings

MAX_TRAINING_ROWS = 20_000
DEFAULT_THRESHOLD = 0.7

# Insult selection limits: the number of candidate patterns, the minimum share of matching
# documents that are toxic, and the minimum log-likelihood gain over previously selected patterns.
_MAX_CANDIDATE_PATTERNS = 4_000
_MIN_PRECISION = 0.7
_MIN_GAIN = 3.0

# Length normalization: one match per this many tokens gets half the credit for a document's label.
_DILUTION_TOKENS = 500
_PRIOR_ROWS = 1.0
_SCORE_SCHEMA = "score DOUBLE, n_clauses INT, worst_clause STRING"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log odds ``intercept`` plus ``weights`` dotted with :func:`evidence`."""

    insults: dict[str, float] = field(default_factory=SEED_INSULTS.copy)
    cues: dict[Symbol, str] = field(default_factory=CUES.copy)
    intercept: float = -4.0
    weights: tuple[float, ...] = (5.0, 2.0, 0.0)

    def grammar(self) -> Grammar:
        return Grammar(self.insults, self.cues)


def evidence(clauses: list[Clause], n_tokens: int) -> list[float]:
    """Return the features: max clause probability, log1p expected toxic count, log1p sparsity."""
    if not clauses:
        return [0.0, 0.0, 0.0]
    probabilities = sigmoid(np.array([clause.weight for clause in clauses]))
    sparsity = math.log1p(n_tokens / _DILUTION_TOKENS / len(clauses))
    return [probabilities.max(), math.log1p(probabilities.sum()), sparsity]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, the match count ``n_clauses`` and the ``worst_clause``.

    Uses only the text and needs no shuffle. A text with no matching clause, including a null or
    empty one, gets the model's base score and a null clause. Ties go to the first clause.
    """
    output_columns = ("score", "n_clauses", "worst_clause")
    return unnest_row(
        _add_toxicity_struct(docs, model),
        **{name: f"toxicity.{name}" for name in output_columns},
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Rows are scored independently."""
    return unnest_row(
        _add_toxicity_struct(docs, model).where(col("toxicity.score") < threshold)
    )


def _add_toxicity_struct(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_texts(texts: pa.Array) -> Columns:
        grammar = model.grammar()
        logits, clause_counts, worst_clauses = [], [], []
        for tokens in map(grammar.read, decode_strings(texts)):
            clauses = grammar.clauses(tokens)
            logits.append(math.sumprod(model.weights, evidence(clauses, len(tokens))))
            clause_counts.append(len(clauses))
            worst_clauses.append(
                max(clauses, key=lambda clause: clause.weight).text if clauses else None
            )
        return [
            sigmoid(model.intercept + np.array(logits)),
            clause_counts,
            worst_clauses,
        ]

    return nest_row(docs, toxicity=apply_text_udf(docs, score_texts, _SCORE_SCHEMA))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    base_model: ToxicityModel | None = None,
) -> ToxicityModel:
    """Fine-tune ``base_model`` (English by default) on ``(doc_id, label)`` rows, where 1 is toxic.

    Samples at most ``max_training_rows`` documents and deduplicates them by text. Null labels are
    ignored. Returns ``base_model`` unchanged unless both classes are present.
    """
    base_model = base_model or ToxicityModel()
    sampled_docs = sample_labelled_docs(docs, labels, max_training_rows)
    deduplicated = top_n_per_group(
        sampled_docs, ["xxhash64(text)"], "label DESC, doc_id", 1
    ).drop("place")
    sample, counts = materialize_with_metrics(
        deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "labelled",
        rows="count(*)",
        toxic="count_if(label = 1)",
    )
    if not 0 < counts["toxic"] < counts["rows"]:
        return base_model
    learned_insults = _learn_insult_weights(sample, counts["toxic"] / counts["rows"])
    return _calibrate_model(
        replace(base_model, insults=base_model.insults | learned_insults), sample
    )


def _extract_patterns(tokens: list[str]) -> Counter[str]:
    pattern_counts = Counter()
    for token, count in Counter(tokens).items():
        if token.isalpha():
            for pattern in get_lexicon_patterns(token):
                pattern_counts[pattern] += count
    return pattern_counts


def _count_patterns(batch: pa.RecordBatch) -> Columns:
    """Return each lexicon pattern's document frequency in the batch, overall and in toxic rows."""
    doc_counts = Counter()
    toxic_counts = Counter()
    pattern_cache = {}
    for text, label in zip(decode_strings(batch["text"]), batch["label"].to_pylist()):
        words = set(filter(str.isalpha, tokens_of(text)))
        pattern_cache.update(
            (word, get_lexicon_patterns(word))
            for word in words.difference(pattern_cache)
        )
        doc_patterns = set().union(*map(pattern_cache.get, words))
        doc_counts.update(doc_patterns)
        if label:
            toxic_counts.update(doc_patterns)
    return [
        list(doc_counts),
        list(doc_counts.values()),
        [toxic_counts[pattern] for pattern in doc_counts],
    ]


def _learn_insult_weights(sample: DataFrame, base_rate: float) -> dict[str, float]:
    """Greedily select insult patterns by marginal gain and return their log-odds weights.

    Gain comes from toxic documents that earlier patterns do not explain, so words that merely
    co-occur with insults gain nothing once those insults are selected.
    """
    partial_counts = map_slices(
        sample, _count_patterns, "pattern STRING, documents INT, toxic INT"
    )
    totals = aggregate(
        partial_counts, ["pattern"], toxic="sum(toxic)", clean="sum(documents - toxic)"
    )
    high_precision = totals.where(
        f"toxic > 1 AND toxic >= {_MIN_PRECISION} * (toxic + clean)"
    )
    sort_keys = (expr("clean - toxic"), -length("pattern"), "pattern")
    candidates = high_precision.orderBy(*sort_keys).take(_MAX_CANDIDATE_PATTERNS)
    if not candidates:
        return {}
    patterns, toxic_counts, clean_counts = (
        np.array(column) for column in zip(*candidates)
    )
    precision = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
    reward = np.log(precision / base_rate)
    cost = np.log((1 - base_rate) / (1 - precision))

    doc_ids, pattern_ids, match_counts, doc_lengths = _build_occurrence_arrays(
        sample.where("label = 1"), patterns.tolist()
    )
    residuals, insults = np.ones(len(doc_lengths)), {}
    stems = np.char.rstrip(patterns, "*")
    is_stem = np.char.endswith(patterns, "*")
    while True:
        credit = match_counts / (match_counts + doc_lengths[doc_ids] / _DILUTION_TOKENS)
        coverage = np.bincount(pattern_ids, credit * residuals[doc_ids], len(patterns))
        gains = coverage * reward - clean_counts * np.abs(cost)
        best = gains.argmax()
        if gains[best] < _MIN_GAIN:
            return insults
        insults[str(patterns[best])] = math.log(precision[best] / (1 - precision[best]))
        is_selected = pattern_ids == best
        residuals[doc_ids[is_selected]] *= 1 - credit[is_selected] / 2

        # Subtract the selected pattern's matches so a shorter stem is scored only on other words.
        selected_counts = np.bincount(
            doc_ids[is_selected], match_counts[is_selected], len(doc_lengths)
        )
        is_broader = is_stem & np.char.startswith(stems[best], stems)
        is_narrower = is_stem[best] & np.char.startswith(stems, stems[best])
        match_counts = np.where(
            is_selected | is_narrower[pattern_ids],
            0,
            match_counts - is_broader[pattern_ids] * selected_counts[doc_ids],
        )


def _build_occurrence_arrays(
    toxic_docs: DataFrame, patterns: list[str]
) -> list[np.ndarray]:
    """Return sparse (document index, pattern index, count) arrays and per-document token counts."""
    pattern_ids = {pattern: index for index, pattern in enumerate(patterns)}

    def count_matches(texts: pa.Array) -> Columns:
        matched_ids, counts, lengths = [], [], []
        for tokens in map(tokens_of, decode_strings(texts)):
            counts_by_id = {
                pattern_ids[p]: n
                for p, n in _extract_patterns(tokens).items()
                if p in pattern_ids
            }
            matched_ids.append(list(counts_by_id))
            counts.append(list(counts_by_id.values()))
            lengths.append(len(tokens))
        return [matched_ids, counts, lengths]

    matches_col = apply_text_udf(
        toxic_docs,
        count_matches,
        "patterns ARRAY<SMALLINT>, counts ARRAY<INT>, tokens INT",
    )
    matches_df = toxic_docs.select("doc_id", matches_col.alias("found")).select(
        "doc_id", "found.*"
    )
    table = matches_df.toArrow().sort_by("doc_id")
    matched_ids, counts = (
        table[name].combine_chunks() for name in ("patterns", "counts")
    )
    columns = (
        matched_ids.value_parent_indices(),
        matched_ids.flatten(),
        counts.flatten(),
        table["tokens"],
    )
    return [column.to_numpy() for column in columns]


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    def extract_features(texts: pa.Array) -> Columns:
        grammar = model.grammar()
        tokenized_docs = map(grammar.read, decode_strings(texts))
        return [
            [
                evidence(grammar.clauses(tokens), len(tokens))
                for tokens in tokenized_docs
            ]
        ]

    features_col = apply_text_udf(
        sample, extract_features, "evidence ARRAY<DOUBLE>"
    ).alias("found")
    rows = sorted(sample.select("doc_id", "label", features_col).collect())
    features = np.array([row.found.evidence for row in rows])
    intercept, weights = fit_logistic(
        features,
        np.array([row.label for row in rows]),
        ridge=_PRIOR_ROWS / len(rows),
        offsets=model.intercept + features @ model.weights,
    )
    weights = tuple((weights + model.weights).tolist())
    return replace(model, intercept=model.intercept + intercept, weights=weights)
