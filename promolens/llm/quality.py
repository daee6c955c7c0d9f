"""An interpretable quality classifier: a sparse rule ensemble over text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from promolens.llm.rows import nest_row, sample_labelled_docs, unnest_row
from promolens.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from promolens.llm.tasks import Columns, apply_text_udf
from promolens.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    distinct_per_text,
    sum_per_text,
)

MAX_TRAINING_ROWS = 30_000

# Each class is measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITESPACE,
    "line_break_share": b"\n",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)

_BYTE_CLASS_LOOKUP = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 5


def measure_texts(texts: pa.Array) -> Columns:
    """Compute the ``STATISTICS`` of each full text. All values are 0 for an empty text."""
    words = TokenizedTexts(texts)
    data = np.frombuffer(words.data, np.uint8)
    spans = zip(words.offsets[:-1] + 1, words.offsets[1:] - 1)
    histograms = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in spans], float
    )
    histograms = histograms.reshape(-1, 256)
    byte_shares = (
        histograms @ _BYTE_CLASS_LOOKUP / np.maximum(histograms.sum(axis=1), 1)[:, None]
    )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_per_text(values, words.counts) / np.maximum(words.counts, 1)

    def duplicate_ngram_share(width: int) -> np.ndarray:
        counts = words.window_counts(width)
        hashes = words.window_hashes(width)[words.window_starts(width)]
        return (counts - distinct_per_text(hashes, counts)[1]) / np.maximum(counts, 1)

    word_lengths = words.stops - words.starts
    equals_next_word = np.zeros(len(words), bool)
    bigram_starts = words.window_starts(2)
    equals_next_word[bigram_starts] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    return [
        *byte_shares.T,
        words.counts.astype(float),
        mean_per_text(word_lengths),
        mean_per_text(word_lengths <= _SHORT_WORD_BYTES),
        mean_per_text(word_lengths >= _LONG_WORD_BYTES),
        mean_per_text(equals_next_word),
        *map(duplicate_ngram_share, (1, 2, _PHRASE_WORDS)),
    ]


def text_statistics(docs: DataFrame) -> Column:
    """Return a struct column of the ``STATISTICS`` computed from the ``text`` column."""
    return apply_text_udf(
        docs, measure_texts, ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble to ``(doc_id, label)`` rows, where 1 means high quality.

    At most ``max_training_rows`` documents are sampled, and only their statistics are collected to
    the driver. Null labels are ignored. Without any labels, the model scores every text 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, max_training_rows)
    stats_df = sample_df.select(
        "doc_id", "label", text_statistics(sample_df).alias("statistics")
    )
    table = (
        stats_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Requires no shuffle.

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    are scored with all statistics set to 0.
    """
    stats_df = nest_row(docs, statistics=text_statistics(docs))
    scored_df = stats_df.withColumn("score", model.probability(col("statistics")))
    return unnest_row(scored_df, score="score")
