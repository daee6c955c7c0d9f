"""Customer models: product recommendations and behavioural segmentation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.ranking import add_group_row_numbers, top_n_per_group
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import lookup_join
from promolens.functions import events
from promolens.functions.sql import literal
from promolens.operators import products
from promolens.schemas import KEY

# Pseudo-count in the affinity denominator, to down-weight products that few customers clicked.
SHRINKAGE = 10
FAMILIES = 64

_SEGMENT_COUNTS = {
    "received": events.IS_DELIVERY,
    "opened": events.IS_OPEN,
    "clicked": events.IS_CLICK,
}


def recommend_products(
    interactions: DataFrame,
    bridge: DataFrame,
    cutoff: date,
    top_n: int = 5,
    families: int = FAMILIES,
) -> DataFrame:
    """Recommend the top unclicked products to each customer who clicked before ``cutoff``.

    Uses neighbourhood-based collaborative filtering over a fixed number of product ``families``.
    Each family ranks products by affinity: the share of its customers who clicked them. Each of a
    customer's families contributes enough top candidates to yield ``top_n`` unclicked products, and
    ``score`` is the mean affinity over the customer's clicked products. The most popular products
    fill any remaining slots.

    Cost scales with customer-product pairs times families, not with product pairs. Customers who
    clicked the same set of products share a profile (``taste``) and are scored once.
    """
    clicks = interactions.where(
        f"{events.IS_COMPLETE} AND {events.IS_CLICK} AND ia_date < {literal(cutoff)}"
    ).select("customer_id", KEY)
    product_sets = products.collect_product_sets(
        products.join_products(clicks, bridge), "customer_id"
    )
    customers = materialize(
        with_columns(product_sets, taste="unhex(md5(to_json(models)))"), "customers"
    )
    profiles = aggregate(customers, ["taste", "models"], owners="count(*)")
    profile_products = materialize(
        with_columns(profiles, liked="size(models)").selectExpr(
            "taste", "owners", "liked", "explode(models) AS model"
        ),
        "likes",
    )
    popularity = _rank_by_popularity(profile_products, bridge)
    family_shares = materialize(
        _compute_family_shares(
            profile_products, popularity.where(f"rank <= {families}")
        ),
        "leanings",
    )

    # Family 0 is the popularity fallback for all customers. Its weight is tiny, so it only orders
    # products that no other family recommends.
    fallback_shares = profile_products.selectExpr(
        "taste", "liked", "0L AS family", "1D AS share"
    ).distinct()
    family_rankings = _rank_products_per_family(profile_products, family_shares).union(
        popularity.selectExpr("struct(0L, rank)", "model", "1e-9 / rank")
    )
    lookup_keys = with_columns(
        union_by_name([family_shares, fallback_shares]),
        rank=f"explode(sequence(1L, liked + {top_n}))",
    )
    lookup_keys = lookup_keys.selectExpr(
        "taste", "share", "struct(family, rank) AS offer"
    )
    candidates = lookup_join(lookup_keys, family_rankings, "offer")
    scores = aggregate(
        candidates, ["taste", "model"], score="round(sum(share * pull), 14)"
    )
    unclicked = scores.join(profile_products, ["taste", "model"], "left_anti")
    top_products = top_n_per_group(unclicked, ["taste"], "score DESC, model", top_n)
    recommendations = lookup_join(
        customers.select("customer_id", "taste"), top_products, "taste"
    )
    return recommendations.select("customer_id", "place", "model", "score")


def _rank_by_popularity(profile_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return each catalogue ``model`` with its customer count (``fans``) and 1-based ``rank``."""
    catalogue = bridge.where("model != ''").selectExpr("model", "0L AS owners")
    customer_counts = aggregate(
        union_by_name([catalogue, profile_products]),
        ["model", "true AS listed"],
        fans="sum(owners)",
    )
    ranked = add_group_row_numbers(customer_counts, ["listed"], desc("fans"), "model")
    return materialize(
        ranked.selectExpr("model", "fans", "row_no AS rank"), "popularity"
    )


def _compute_family_shares(
    profile_products: DataFrame, seed_products: DataFrame
) -> DataFrame:
    """Compute the ``share`` of each profile's products that belongs to each ``family``.

    Each of the most popular products seeds a family, numbered by its rank. Every other product is
    assigned to the seed with the highest affinity for it or, if it co-occurs with no seed, to a
    family chosen by hashing its name.
    """
    seed_products = seed_products.selectExpr("model", "fans", "rank AS family")
    seed_profiles = profile_products.join(broadcast(seed_products), "model").select(
        "taste", "family", "fans"
    )
    non_seed_products = profile_products.join(
        broadcast(seed_products), "model", "left_anti"
    )
    affinities = aggregate(
        non_seed_products.join(seed_profiles, "taste"),
        ["model", "family"],
        pull=f"sum(owners) / (max(fans) + {SHRINKAGE})",
    )
    assignments = aggregate(
        affinities, ["model"], family="min(struct(-pull, family)).family"
    )
    product_families = materialize(
        seed_products.select("model", "family").union(assignments), "families"
    )
    family_expr = f"coalesce(family, -1 - pmod(xxhash64(model), {FAMILIES})) AS family"
    return aggregate(
        lookup_join(profile_products, product_families, "model", "left"),
        ["taste", "owners", "liked", family_expr],
        share="count(*) / liked",
    )


def _rank_products_per_family(
    profile_products: DataFrame, family_shares: DataFrame
) -> DataFrame:
    """Return the ``model`` and its affinity (``pull``) for each (family, rank) key, ``offer``."""
    customer_counts = aggregate(family_shares, ["family"], fans="sum(owners)")
    cooccurrences = aggregate(
        profile_products.join(family_shares.select("taste", "family"), "taste"),
        ["family", "model"],
        together="sum(owners)",
    )
    ranked = add_group_row_numbers(cooccurrences, ["family"], desc("together"), "model")
    return ranked.join(broadcast(customer_counts), "family").selectExpr(
        "struct(family, row_no AS rank) AS offer",
        "model",
        f"together / (fans + {SHRINKAGE}) AS pull",
    )


def segment_customers(
    interactions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by their log-scaled counts of campaigns received, opened and clicked.

    K-means runs on the distinct count triples, weighted by customer count, as there are far fewer
    triples than customers. Segments are numbered in ascending order of mean opens.
    """
    per_campaign = aggregate(
        interactions.where(
            f"{events.HAS_CUSTOMER_AND_CAMPAIGN} AND {events.IS_DELIVERY_OR_RESPONSE}"
        ),
        ["customer_id", KEY],
        **{
            name: f"bool_or({condition})" for name, condition in _SEGMENT_COUNTS.items()
        },
    )
    count_exprs = {name: f"count_if({name})" for name in _SEGMENT_COUNTS}
    customers = materialize(
        aggregate(per_campaign, ["customer_id"], **count_exprs), "customers"
    )
    points, metrics = materialize_with_metrics(
        aggregate(customers, list(count_exprs), customers="count(*)"),
        "points",
        points="count(*)",
    )
    num_segments = min(num_segments, metrics["points"])
    if num_segments < 2:
        return with_columns(customers, segment="1")

    nearest_expr = _nearest_centroid(_fit_centroids(points, num_segments, seed))
    clusters = aggregate(
        points,
        [f"{nearest_expr}.centre AS centre"],
        opening="sum(opened * customers) / sum(customers)",
    )
    cluster_order = [
        row.centre for row in clusters.orderBy("opening", "centre").take(num_segments)
    ]
    segment_expr = f"array_position(array({', '.join(map(str, cluster_order))}), {nearest_expr}.centre)"
    return with_columns(customers, segment=f"int({segment_expr})")


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> str:
    """Build a SQL struct of the nearest centroid's squared ``distance`` and index (``centre``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(log1p({name}) - {float(value)!r}D, 2)"
            for name, value in zip(_SEGMENT_COUNTS, centroid, strict=True)
        )
        candidates.append(f"named_struct('distance', {distance}, 'centre', {index})")
    return f"array_min(array({', '.join(candidates)}))"


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Sequence[float]]:
    """Fit exactly ``k`` centroids with non-empty clusters. K-means alone can return fewer."""
    features = with_columns(
        points, point=f"array({', '.join(f'log1p({n})' for n in _SEGMENT_COUNTS)})"
    )
    k_means = KMeans(k=k, weightCol="customers", seed=seed, tol=1e-2, maxIter=100)
    centroids = k_means.fit(
        features.withColumn("features", array_to_vector("point"))
    ).clusterCenters()
    while True:
        clusters = aggregate(
            with_columns(features, nearest=_nearest_centroid(centroids)),
            ["nearest.centre AS centre"],
            outlier="max(struct(nearest.distance, point))",
        ).collect()
        if len(clusters) == k:
            return centroids
        farthest_point = max(cluster.outlier for cluster in clusters).point
        centroids = [
            *(centroids[cluster.centre] for cluster in clusters),
            farthest_point,
        ]
