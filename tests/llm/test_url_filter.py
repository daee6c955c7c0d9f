import random

import numpy as np
import pytest

from promolens.llm import queries, url_filter
from promolens.llm.url_filter import host_links, classify_urls, propagate_trust
from tests.helpers import to_multiset, create_df, collect_sorted_rows
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

# All hosts and pages in these tests are synthetic.
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
LINK_SCHEMA = "src STRING, dst STRING, weight BIGINT"
PAGE_SCHEMA = "url STRING, html STRING"


def solve_personalised_page_rank(weights, seeds):
    """Solve personalised PageRank exactly, with dangling nodes teleporting to the seeds."""
    restart_probs = seeds / seeds.sum()
    transition_matrix = np.array(
        [row / row.sum() if row.sum() else restart_probs for row in weights]
    )
    return np.linalg.solve(
        np.eye(len(seeds)) - 0.85 * transition_matrix.T, 0.15 * seeds
    )


def test_trust_propagates_forward_and_distrust_propagates_backward(
    spark_without_broadcast, monkeypatch
):
    monkeypatch.setattr(url_filter, "ROWS_PER_SLICE", 4)
    rng = random.Random(6)
    weights = np.zeros((30, 30))
    for _ in range(45):
        source, target = rng.sample(range(1, 30), 2)
        weights[rng.choice([0, source, source]), target] = rng.randint(1, 5)
    trust, distrust = np.zeros(30), np.zeros(30)
    trust[[0, 1]], distrust[[2, 3]] = (1, 0.5), (1, 1)

    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*np.nonzero(weights))
    ]
    seeds = [(str(host), trust[host], distrust[host]) for host in range(30)]
    scores_df = propagate_trust(
        create_df(
            spark_without_broadcast, "host STRING, trust DOUBLE, distrust DOUBLE", seeds
        ),
        create_df(spark_without_broadcast, LINK_SCHEMA, edges),
    )
    actual = np.array(
        collect_sorted_rows(scores_df.selectExpr("int(host)", "trust", "distrust"))
    )
    assert actual[:, 1] == pytest.approx(
        solve_personalised_page_rank(weights, trust), abs=2e-3
    )
    assert actual[:, 2] == pytest.approx(
        solve_personalised_page_rank(weights.T, distrust), abs=2e-3
    )


def test_only_visible_cross_host_links_become_edges(spark):
    html = """<a href="https://B.test/x">1</a> <A class=c HREF='//b.test?q'>2</A>
        <a href=http://c.test> <a href="/local"> <a href="http://a.test/self">
        <img src="http://image.test/">
        <!-- <a href="http://comment.test"> --> <script>'<a href="http://script.test">'</script>"""
    pages = [
        ("http://a.test/1", html),
        ("http://a.test/2", html[:40]),
        (None, html),
        ("x://y", None),
    ]
    actual = collect_sorted_rows(host_links(create_df(spark, PAGE_SCHEMA, pages)))
    assert actual == [("a.test", "b.test", 2), ("a.test", "c.test", 1)]


def test_classifies_by_longest_matching_rule_with_link_graph_fallback(spark):
    expected = [
        (
            "HTTP://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=x://net/es/", "example.com", "", None, "allow"),
        ("http://bad.net/es/\n1", "bad.net", "/es/\n1", "net/es/", "block"),
        ("http://bad.net/de/", "bad.net", "/de/", None, "block"),
        ("http://points-at-bad.org/", "points-at-bad.org", "/", None, "block"),
        ("http://vouched-for.org/", "vouched-for.org", "/", None, "allow"),
        ("http://linked-from-bad.org/", "linked-from-bad.org", "/", None, "allow"),
        ("://É.org#/", "É.org", "", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    links = [
        ("points-at-bad.org", "bad.net", 1),
        ("vouched-for.org", "a.example.com", 1),
        ("points-at-bad.org", "a.example.com", 1),
        ("notexample.com", "vouched-for.org", 1),
        ("bad.net", "linked-from-bad.org", 1),
        (None, "bad.net", None),
    ]
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [*queries.URL_RULES, ("allow", "NET", "/es/"), (None, "org", None)],
    )
    pages_df = with_conflicting_columns(
        create_df(spark, "url STRING, verdict STRING", [r[:1] for r in expected])
    )
    classified_df = classify_urls(
        pages_df, rules_df, create_df(spark, LINK_SCHEMA, links)
    )
    assert to_multiset(
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_empty_inputs_return_empty_result(spark):
    pages_df = create_df(spark, PAGE_SCHEMA, [])
    assert (
        collect_sorted_rows(
            classify_urls(
                pages_df, create_df(spark, RULE_SCHEMA, []), host_links(pages_df)
            )
        )
        == []
    )


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir):
    actual_df = queries.url_verdicts(spark, sample_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        run_duckdb_query(queries.RULED_URLS_SQL, sample_dir)
    )
