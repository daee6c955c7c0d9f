"""Compare the graph reports with brute-force reference implementations."""

import random
from collections import Counter
from itertools import count, pairwise

import pytest

from promolens.core import graphs
from promolens.functions.events import CLICKS
from promolens.insights import campaign_graph
from tests.awkward import generate_edge_case_tables
from tests.helpers import create_df, collect_sorted_rows, table

LINK_COLUMNS = ("program_id", "target_group_id")


def count_shared_links(a, b):
    return sum(
        bool(a.get(column)) and a.get(column) == b.get(column)
        for column in LINK_COLUMNS
    )


def build_campaign_chain(length):
    """Build campaigns with shuffled keys, each sharing one link value with the next."""
    keys = random.Random(5).sample(range(1000, 1000 + length), length)
    return [
        {
            "campaign_key": str(key),
            LINK_COLUMNS[0]: f"c{n // 2}",
            LINK_COLUMNS[1]: f"c{(n + 1) // 2}",
        }
        for n, key in enumerate(keys)
    ]


def reference_page_rank(nodes, weights, iterations):
    out_weights = {
        node: sum(w for (src, _), w in weights.items() if src == node) for node in nodes
    }

    def transition_prob(src, dst):
        return (
            weights[src, dst] / out_weights[src] if out_weights[src] else 1 / len(nodes)
        )

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        scores = {
            dst: 0.15 / len(nodes)
            + 0.85 * sum(scores[src] * transition_prob(src, dst) for src in nodes)
            for dst in nodes
        }
    return scores


def test_long_chain_forms_single_connected_component(spark):
    isolated_campaigns = [
        {"campaign_key": "a", "program_id": "7", "target_group_id": "", "model": "M"},
        {"campaign_key": "b", "program_id": "", "target_group_id": "7", "model": ""},
        {"campaign_key": "c"},
    ]
    families_df = campaign_graph.campaign_families(
        table(spark, "campaign_detail", build_campaign_chain(60) + isolated_campaigns)
    )
    assert Counter(
        collect_sorted_rows(families_df, "family_key", "family_size", "family_models")
    ) == {
        ("1000", 60, 0): 60,
        ("a", 1, 1): 1,
        ("b", 1, 0): 1,
        ("c", 1, 0): 1,
    }


def test_propagate_tags_matches_brute_force_label_propagation(spark):
    chain = build_campaign_chain(4)
    chain[0]["model"] = "Far"
    # For the last campaign, "Both" wins neither link on its own but has the most votes in total.
    peers = [("p", None, "One")] * 3 + [(None, "t", "Other")] * 3
    peers += [("p", None, "Both"), (None, "t", "Both")] * 2 + [("p", "t", None)]
    split_vote_campaigns = [
        dict(zip((*LINK_COLUMNS, "model", "campaign_key"), (*p, f"torn{n}")))
        for n, p in enumerate(peers)
    ]
    campaigns = (
        generate_edge_case_tables()["campaign_detail"] + chain + split_vote_campaigns
    )
    tags = {
        c["campaign_key"]: (c["model"], 0, None) for c in campaigns if c.get("model")
    }
    for iteration in count(1):
        new_tags = {}
        for campaign in campaigns:
            votes = Counter()
            for peer in campaigns:
                if peer["campaign_key"] in tags:
                    votes[tags[peer["campaign_key"]][0]] += count_shared_links(
                        campaign, peer
                    )
            if +votes and campaign["campaign_key"] not in tags:
                winner = max(sorted(votes), key=votes.get)
                new_tags[campaign["campaign_key"]] = (winner, iteration, votes[winner])
        if not new_tags:
            break
        tags |= new_tags

    actual = collect_sorted_rows(
        campaign_graph.propagate_tags(table(spark, "campaign_detail", campaigns))
    )
    keys = sorted(campaign["campaign_key"] for campaign in campaigns)
    assert actual == [(key, *tags.get(key, (None, None, None))) for key in keys]
    assert {row[2] for row in actual} >= {None, 0, 1, 2, 3}


def test_journey_rank_matches_reference_page_rank(spark):
    interactions = generate_edge_case_tables()["interactions"][:900]
    clicks = [row for row in interactions if row[2] in CLICKS and None not in row]
    journeys = {}
    for customer, key, *_ in sorted(clicks, key=lambda row: (row[3], row[1])):
        journeys.setdefault(customer, {})[key] = None
    weights = Counter(
        edge for journey in journeys.values() for edge in pairwise(journey)
    )
    expected = reference_page_rank({row[1] for row in clicks}, weights, 20)

    actual = campaign_graph.journey_rank(
        table(spark, "interactions", interactions)
    ).collect()
    assert {row.campaign_key: row.score for row in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert any(row.out_weight == 0 for row in actual)
    for row in actual:
        assert row.in_weight == sum(
            w for (_, dst), w in weights.items() if dst == row.campaign_key
        )
        assert row.out_weight == sum(
            w for (src, _), w in weights.items() if src == row.campaign_key
        )


@pytest.mark.parametrize("dead_end", [False, True])
def test_salting_high_degree_nodes_preserves_scores(
    spark_without_broadcast, monkeypatch, dead_end
):
    monkeypatch.setattr(graphs, "ROWS_PER_SLICE", 2)
    weights = Counter(
        {("", "a"): 5, ("", "b"): 1, ("", "c"): 2, ("a", ""): 1, ("b", "c"): 3}
    )
    if not dead_end:
        weights["c", "a"] = 1
    edge_rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(
        spark_without_broadcast, "src STRING, dst STRING, weight BIGINT", edge_rows
    )
    ranks_df = graphs.page_rank(
        edges_df.selectExpr("dst AS node"), edges_df, iterations=3
    )
    expected = reference_page_rank({"", "a", "b", "c"}, weights, 3)
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        expected, rel=1e-9
    )
