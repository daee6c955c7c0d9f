"""Graph analysis of campaigns linked by shared programs, target groups or customer clicks."""

from itertools import count

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns, union_by_name
from promolens.core.graphs import connected_components, page_rank
from promolens.core.ranking import add_group_row_numbers
from promolens.core.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from promolens.core.skew import fits_broadcast, lookup_join, bloom_prefilter
from promolens.functions import events
from promolens.schemas import KEY

_EXPLODE_LINKS = "explode(array_compact(array(pair.program, pair.target_group)))"


def _campaign_links(detail: DataFrame) -> DataFrame:
    """Select each campaign's program and target group links, prefixed to avoid ID collisions."""
    return detail.selectExpr(
        KEY,
        "concat('p:', nullif(program_id, '')) AS program",
        "concat('t:', nullif(target_group_id, '')) AS target_group",
        "nullif(model, '') AS model",
    )


def campaign_families(detail: DataFrame) -> DataFrame:
    """Assign each campaign to a family: its connected component over shared links.

    The graph has programs and target groups as nodes and campaigns as edges, so a large target
    group adds one edge per member instead of one per pair of members.
    """
    campaigns = _campaign_links(detail)
    edges = campaigns.selectExpr("program AS a", "target_group AS b").dropna()
    with_components = lookup_join(
        campaigns.selectExpr(KEY, "model", "coalesce(program, target_group) AS node"),
        connected_components(edges),
        "node",
        "left",
    )
    members = materialize(
        with_components.selectExpr(
            KEY, "model", f"coalesce(component, node, 'c:' || {KEY}) AS family"
        ),
        "family-members",
    )
    families = aggregate(
        members,
        ["family"],
        family_key=f"min({KEY})",
        family_size="count(*)",
        family_models="count(DISTINCT model)",
    )
    return lookup_join(members.drop("model"), families, "family").drop("family")


def propagate_tags(detail: DataFrame) -> DataFrame:
    """Run label propagation: untagged campaigns take their tagged neighbours' most common product.

    Untagged campaigns with the same two links get the same tag, so they are grouped into a *pair*.
    A pair is tagged as soon as any neighbour is, so only the previous round (the frontier) votes,
    and it can only reach pairs that are untagged or were tagged in the last two rounds. Each round
    therefore joins only the frontier and writes only the newly tagged pairs.
    """
    campaigns = with_columns(
        _campaign_links(detail), pair="struct(program, target_group)"
    )
    tagged = campaigns.where("model IS NOT NULL")
    untagged = campaigns.where("model IS NULL")
    pairs = aggregate(untagged, ["pair"], members="count(*)")
    pair_links = materialize(with_columns(pairs, link=_EXPLODE_LINKS), "listeners")

    spark = detail.sparkSession
    scratch_path = new_scratch_path(detail.sparkSession, "tag-waves")
    frontier = with_columns(tagged, members="1L")
    recent_rounds = []
    for round_no in count(1):
        newly_tagged = _majority_vote(frontier, pair_links, recent_rounds)
        newly_tagged.write.parquet(f"{scratch_path}/tagged_round={round_no}")
        frontier = spark.read.schema(newly_tagged.schema).parquet(
            f"{scratch_path}/tagged_round={round_no}"
        )
        recent_rounds = [*recent_rounds[-1:], frontier]
        if frontier.isEmpty():
            break
    all_rounds = spark.read.parquet(scratch_path).drop("members")
    propagated = lookup_join(untagged.select(KEY, "pair"), all_rounds, "pair", "left")
    results = union_by_name([with_columns(tagged, tagged_round="0"), propagated])
    return results.select(KEY, "model", "tagged_round", "votes")


def _majority_vote(
    frontier: DataFrame, pair_links: DataFrame, recent_rounds: list[DataFrame]
) -> DataFrame:
    """Return the winning ``model`` and its ``votes`` for untagged pairs linked to ``frontier``.

    The winner either ranks first on one of the pair's links or has votes on both. Each pair is
    therefore joined only to the top model per link. If both links have votes, the models of the
    link with fewer candidates are also looked up in the other link's vote counts.
    """
    sort_key = "struct(-votes AS against, model)"
    vote_counts = aggregate(
        with_columns(frontier, link=_EXPLODE_LINKS),
        ["link", "model"],
        votes="sum(members)",
    )
    top_per_link = aggregate(
        vote_counts, ["link"], best=f"min({sort_key})", size="count(*)"
    )
    candidate_links = (
        pair_links
        if fits_broadcast(top_per_link)
        else bloom_prefilter(pair_links, top_per_link, "link")
    )
    pair_votes = lookup_join(
        candidate_links, top_per_link, "link", hot_keys_from=pair_links
    )
    if recent_rounds:
        pair_votes = pair_votes.join(union_by_name(recent_rounds), "pair", "left_anti")
    pair_votes, metrics = materialize_with_metrics(
        aggregate(
            pair_votes,
            ["pair", "members"],
            best="min(best)",
            shorter="min(struct(size, link)).link",
            longer="max(struct(size, link)).link",
        ),
        "heard",
        from_both="count_if(shorter != longer)",
    )
    if metrics["from_both"]:
        two_link_pairs = pair_votes.where("shorter != longer").selectExpr(
            "pair", "members", "shorter", "longer"
        )
        shorter_votes = lookup_join(
            two_link_pairs, vote_counts.toDF("shorter", "model", "some"), "shorter"
        )
        with_join_key = with_columns(
            shorter_votes, entry="struct(longer AS link, model)"
        )
        longer_votes = vote_counts.selectExpr(
            "struct(link, model) AS entry", "votes AS more"
        )
        combined_votes = with_columns(
            lookup_join(with_join_key, longer_votes, "entry"), votes="some + more"
        )
        candidates = union_by_name(
            [pair_votes, with_columns(combined_votes, best=sort_key)]
        )
        pair_votes = aggregate(candidates, ["pair", "members"], best="min(best)")
    return pair_votes.selectExpr(
        "pair", "members", "best.model", "-best.against AS votes"
    )


def journey_rank(interactions: DataFrame) -> DataFrame:
    """Compute PageRank over customers' transitions from one clicked campaign to the next."""
    first_clicks = aggregate(
        interactions.where(f"{events.IS_COMPLETE} AND {events.IS_CLICK}"),
        ["customer_id", KEY],
        first_click="min(ia_date)",
    )
    journeys = add_group_row_numbers(first_clicks, ["customer_id"], "first_click", KEY)
    sources = journeys.selectExpr(
        "customer_id", "row_no + 1 AS row_no", f"{KEY} AS src"
    )
    destinations = journeys.selectExpr("customer_id", "row_no", f"{KEY} AS dst")
    edges = aggregate(
        sources.join(destinations, ["customer_id", "row_no"]),
        ["src", "dst"],
        weight="count(*)",
    )
    ranks = page_rank(journeys.selectExpr(f"{KEY} AS node"), edges)
    return ranks.withColumnRenamed("node", KEY)
