"""A product classifier and text rule suggestions, both learned from labelled e-mail texts.

Both use phrase-product co-occurrence counts. The counts stay in a distributed table, so the
vocabulary is neither capped nor collected to the driver.
"""

from datetime import date

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.ranking import top_n_per_group
from promolens.core.scratch import materialize
from promolens.core.skew import lookup_join, bloom_prefilter, repartition_if_small
from promolens.functions.campaigns import CREATIVE_PATH
from promolens.functions.sql import literal
from promolens.functions.text import normalize_text, word_ngrams
from promolens.operators.merging import update_matched
from promolens.operators.review import get_accepted_reviews
from promolens.operators.text_matching import match_creatives
from promolens.schemas import KEY
from promolens.sources.rule_sheets import RuleSheet

MAX_PHRASE_WORDS = 3

# Pseudo-count added to each phrase's total text count, to down-weight rare phrases.
RELIABILITY_SMOOTHING = 3
MIN_RELIABILITY = 0.2
VOTE_EXPONENT = 6

_PHRASES = "array_distinct(concat({}))".format(
    ", ".join(word_ngrams("text", n) for n in range(1, MAX_PHRASE_WORDS + 1))
)


def _campaign_texts(campaigns: DataFrame, creatives: DataFrame) -> DataFrame:
    with_paths = with_columns(campaigns, creative_path=CREATIVE_PATH)
    return repartition_if_small(creatives.where("text != ''")).join(
        with_paths, "creative_path"
    )


def _score_phrases(texts: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each predictive phrase in the labelled texts with its most frequent ``model``.

    ``reliability`` is that product's smoothed share of the texts containing the phrase.
    ``extra_aggs`` are additional aggregations over that product's texts containing the phrase.
    """
    counts = aggregate(
        with_columns(texts, phrase=f"explode({_PHRASES})"),
        ["phrase", "model"],
        model_texts="count(*)",
        **extra_aggs,
    )
    top_model_expr = f"max(struct({', '.join(['model_texts', 'model', *extra_aggs])}))"
    top_models = aggregate(
        counts, ["phrase"], best=top_model_expr, texts="sum(model_texts)"
    )
    return top_models.selectExpr(
        "phrase",
        "best.*",
        "texts",
        f"best.model_texts / (texts + {RELIABILITY_SMOOTHING}) AS reliability",
    ).where(f"model_texts > 1 AND reliability >= {MIN_RELIABILITY}")


def predict_main_models(
    detail: DataFrame, creatives: DataFrame, cutoff: date
) -> DataFrame:
    """Train on tagged campaigns before ``cutoff`` and predict the main product of all others.

    Each predictive phrase in a text votes for its product, weighted heavily by reliability. Texts
    with no such phrase fall back to the most frequent product, with a ``confidence`` of 0.
    """
    campaigns = detail.selectExpr(
        KEY,
        "market_area",
        "model",
        f"(date < {literal(cutoff)} AND model != '') IS TRUE AS known",
    )
    texts = with_columns(
        _campaign_texts(campaigns, creatives), text=normalize_text("text")
    )
    texts = materialize(texts, "campaign-texts")
    label_counts = texts.where("known").groupBy("model").count()
    top_label = label_counts.orderBy(["count", "model"], ascending=False).first()
    phrase_scores = _score_phrases(repartition_if_small(texts.where("known")))
    phrase_scores = materialize(
        phrase_scores.select("phrase", "model", "reliability"), "phrase-evidence"
    )

    test_texts = texts.where("NOT known" if top_label else "false")
    test_texts = test_texts.withColumnRenamed("model", "stored_model")
    phrases = repartition_if_small(test_texts).selectExpr(
        KEY, "stored_model", f"explode({_PHRASES}) AS phrase"
    )
    matched_phrases = lookup_join(
        bloom_prefilter(phrases, phrase_scores, "phrase"), phrase_scores, "phrase"
    )
    votes = aggregate(
        matched_phrases.unionByName(
            test_texts.select(KEY, "stored_model"), allowMissingColumns=True
        ),
        [KEY, "stored_model", "model"],
        vote=f"coalesce(sum(pow(reliability, {VOTE_EXPONENT})), 0)",
        reliability="coalesce(max(reliability), 0)",
    )
    predictions = aggregate(
        votes,
        [KEY, "stored_model"],
        best="max(struct(vote, model, reliability))",
        votes="sum(vote)",
    )
    fallback = literal(top_label.model if top_label else "")
    return predictions.selectExpr(
        KEY,
        "stored_model",
        f"coalesce(best.model, {fallback}) AS predicted_model",
        "coalesce(best.reliability * try_divide(best.vote, votes), 0) AS confidence",
    )


def suggest_text_rules(
    detail: DataFrame,
    review_sheet: DataFrame,
    creatives: DataFrame,
    text_rules: RuleSheet,
    max_per_model: int = 3,
    min_reliability: float = 0.45,
) -> DataFrame:
    """Suggest patterns that would match a product in texts where the current rules miss it.

    A campaign's label is its reviewed product, falling back to the stored one. ``recovered_texts``
    counts the false negatives a pattern fixes, ``matched_texts`` counts all labelled texts it
    matches, and ``model_share`` is the fraction of those labelled with this product (precision).
    Phrases that recover exactly the same texts are deduplicated, keeping the best one.
    """
    stored = detail.select(KEY, "market_area", "model")
    campaigns = update_matched(stored, get_accepted_reviews(review_sheet), ["model"])
    single_label = campaigns.where("model != '' AND NOT contains(model, ',')")
    texts = with_columns(
        match_creatives(_campaign_texts(single_label, creatives), text_rules),
        miss=f"if(array_contains(tags.model, model), NULL, xxhash64({KEY}))",
    )
    candidates = (
        _score_phrases(texts, recovered_texts="count(miss)", misses="bit_xor(miss)")
        .where(f"recovered_texts > 1 AND reliability >= {min_reliability}")
        .where(r"phrase RLIKE r'\A\p{L}'")
    )
    order_by = "recovered_texts * reliability DESC, length(phrase), phrase"
    deduplicated = top_n_per_group(candidates, ["model", "misses"], order_by, 1).drop(
        "place"
    )
    return top_n_per_group(deduplicated, ["model"], order_by, max_per_model).selectExpr(
        "model",
        "place",
        r"concat(r'\b', phrase, r'\b') AS pattern",
        "recovered_texts",
        "texts AS matched_texts",
        "model_texts / texts AS model_share",
    )
