"""Predict a campaign's open rate and click probabilities before it is sent."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join, repartition_by_keys
from promolens.functions.campaigns import IS_EMAIL
from promolens.functions.sql import literal
from promolens.operators.contacts import get_delivered_contacts
from promolens.operators.products import campaign_products
from promolens.schemas import KEY

PLANNING_COLUMNS = (
    "channel",
    "market_area",
    "category",
    "campaign_category",
    "marketing_event",
    "marketing_type",
    "provider",
)

# Pseudo-counts that smooth customer rates (messages) and term lifts (clicks) towards the average.
PRIOR_MESSAGES = 5
PRIOR_CLICKS = 50

# All subject terms are kept and hashed into this many features, so rare terms may collide.
SUBJECT_HASH_BUCKETS = 1 << 16

_CLICK_FEATURES = (
    "opening",
    "clicking",
    "opening_here",
    "clicking_here",
    "planning",
    "products",
)


def _categorical_terms(columns: Iterable[str]) -> str:
    """Build a SQL array of ``column=value`` terms."""
    terms = ", ".join(f"concat_ws('=', '{name}', {name})" for name in columns)
    return f"array({terms})"


def predict_open_rates(hub: DataFrame, detail: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted open rates for e-mail campaigns on or after ``cutoff``.

    Trains a ridge regression on earlier campaigns, using the subject's words, symbols, length and
    capitalization, plus the planning columns. Campaigns with fewer than 100 deliveries or invalid
    open counts are excluded.
    """
    open_rates = hub.where(f"""{IS_EMAIL} AND date IS NOT NULL AND delivered >= 100
        AND opened_displayed BETWEEN 0 AND delivered""").selectExpr(
        KEY,
        f"date < {literal(cutoff)} AS known",
        "opened_displayed / delivered AS open_rate",
    )
    terms_expr = rf"""concat(
        regexp_extract_all(lower(email_title), r'(?U)\w+|[^\w\s]', 0),
        array(concat('length=', length(email_title) DIV 10)),
        array(concat('shouting=', email_title = upper(email_title))),
        {_categorical_terms(PLANNING_COLUMNS)})"""
    subjects = detail.where("email_title != ''").selectExpr(
        KEY, f"{terms_expr} AS terms"
    )
    campaigns, metrics = materialize_with_metrics(
        open_rates.join(subjects, KEY), "subjects", training="count_if(known)"
    )
    if not metrics["training"]:
        return campaigns.where("known").selectExpr(
            KEY, "open_rate", "0D AS predicted_rate"
        )

    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=SUBJECT_HASH_BUCKETS,
        binary=True,
    )
    vectors = hashing_tf.transform(campaigns)
    ridge = LinearRegression(
        labelCol="open_rate",
        regParam=0.5 / metrics["training"],
        standardization=False,
        tol=1e-5,
    )
    predictions = ridge.fit(vectors.where("known")).transform(
        vectors.where("NOT known")
    )
    return predictions.selectExpr(
        KEY, "open_rate", "least(greatest(prediction, 0D), 1D) AS predicted_rate"
    )


def predict_clicks(
    interactions: DataFrame, detail: DataFrame, bridge: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the click ``probability`` of each message delivered on or after ``cutoff``.

    Trains a logistic regression on earlier events. Features are the campaign's planning columns and
    products, and the customer's response rates overall and within the campaign's product category.
    """
    history, totals = materialize_with_metrics(
        _message_history(interactions, detail, cutoff),
        "messages",
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("known", "known_open", "known_click")
        },
    )
    open_rate, click_rate = (
        (totals[name] + 1) / (totals["known"] + 2)
        for name in ("known_open", "known_click")
    )
    output_cols = ["customer_id", KEY, "delivery_date", "clicked"]
    if totals["known_click"] in (0, totals["known"]):
        return history.where("known = 0").selectExpr(
            *output_cols, f"{click_rate!r}D AS probability"
        )

    campaign_features = _campaign_features(history, detail, bridge, click_rate)
    customer_features = _add_customer_features(history, open_rate, click_rate)
    examples = lookup_join(
        customer_features, campaign_features, KEY, "left", hot_keys_from=history
    )
    feature_exprs = ", ".join(f"coalesce({name}, 0D)" for name in _CLICK_FEATURES)
    examples = materialize(
        examples.selectExpr(
            *output_cols, "known", "known_click", f"array({feature_exprs}) AS signals"
        ),
        "click-examples",
    )
    probability_expr = _fit_click_model(examples.where("known = 1"))
    return examples.where("known = 0").selectExpr(
        *output_cols, f"{probability_expr} AS probability"
    )


def _message_history(
    interactions: DataFrame, detail: DataFrame, cutoff: date
) -> DataFrame:
    """Return each message with 0/1 ``known*`` flags for delivery, open and click before ``cutoff``.

    ``category`` is the campaign's product category.
    """
    before_cutoff = f"< {literal(cutoff)}"
    outcomes = get_delivered_contacts(interactions).selectExpr(
        "customer_id",
        KEY,
        "delivery_date",
        "click_date IS NOT NULL AS clicked",
        f"int(delivery_date {before_cutoff}) AS known",
        f"int((delivery_date {before_cutoff} AND open_date {before_cutoff}) IS TRUE) AS known_open",
        f"int((delivery_date {before_cutoff} AND click_date {before_cutoff}) IS TRUE) AS known_click",
    )
    categories = detail.select(KEY, "category")
    return lookup_join(outcomes, categories, KEY, "left", hot_keys_from=interactions)


def _fit_click_model(training_df: DataFrame) -> str:
    """Fit a logistic regression on ``signals`` and return it as a SQL scoring expression."""
    vectors = training_df.withColumn("features", array_to_vector("signals"))
    lr_model = LogisticRegression(labelCol="known_click", regParam=1e-3, tol=1e-5).fit(
        vectors
    )
    weights = lr_model.coefficients.toArray().tolist()
    terms = "".join(
        f" + {weight!r}D * signals[{index}]" for index, weight in enumerate(weights)
    )
    return f"1 / (1 + exp(-({lr_model.intercept!r}D{terms})))"


def _add_customer_features(
    history: DataFrame, open_rate: float, click_rate: float
) -> DataFrame:
    """Add each customer's log response rates, computed leave-one-out to prevent label leakage.

    Both windows share one shuffle. Skew is bounded because each customer has at most one row per
    campaign here, regardless of how many events they have in the log.
    """
    sum_cols = {"sent": "known", "opens": "known_open", "clicks": "known_click"}
    customer_stats = repartition_by_keys(history, ["customer_id"])
    for suffix, partition_cols in (
        ("_here", "customer_id, category"),
        ("", "customer_id"),
    ):
        window = f"OVER (PARTITION BY {partition_cols})"
        customer_stats = with_columns(
            customer_stats,
            **{
                name + suffix: f"sum({column}) {window}"
                for name, column in sum_cols.items()
            },
        )

    def log_rate_expr(
        total_col: str, flag_col: str, suffix: str, prior_rate: float
    ) -> str:
        numerator = (
            f"{total_col}{suffix} - {flag_col} + {PRIOR_MESSAGES * prior_rate!r}D"
        )
        return f"ln(({numerator}) / (sent{suffix} - known + {PRIOR_MESSAGES}))"

    return with_columns(
        customer_stats,
        opening=log_rate_expr("opens", "known_open", "", open_rate),
        clicking=log_rate_expr("clicks", "known_click", "", click_rate),
        opening_here=log_rate_expr("opens", "known_open", "_here", open_rate),
        clicking_here=log_rate_expr("clicks", "known_click", "_here", click_rate),
    )


def _campaign_features(
    history: DataFrame, detail: DataFrame, bridge: DataFrame, click_rate: float
) -> DataFrame:
    """Compute the log click-rate lift of each campaign's ``planning`` values and ``products``."""
    planning_terms = detail.selectExpr(
        KEY, f"explode({_categorical_terms(PLANNING_COLUMNS)}) AS term"
    )
    terms = with_columns(planning_terms, is_product="false").union(
        with_columns(campaign_products(bridge), is_product="true")
    )
    campaign_totals = aggregate(
        history, [KEY], sent="sum(known)", clicks="sum(known_click)"
    )
    expected_clicks = f"sum(sent) * {click_rate!r}D"
    lifts = aggregate(
        terms.join(campaign_totals, KEY),
        ["term"],
        lift=f"ln((sum(clicks) + {PRIOR_CLICKS}) / ({expected_clicks} + {PRIOR_CLICKS}))",
    )
    features = aggregate(
        lookup_join(terms, materialize(lifts, "term-lifts"), "term"),
        [KEY],
        planning="sum(if(is_product, 0, lift))",
        products="avg(if(is_product, lift, NULL))",
    )
    return materialize(features, "campaign-appeal")
