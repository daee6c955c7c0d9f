"""URL filtering with allow and block rules, falling back to the link graph if no rule matches.

Hosts with pages that a rule allows or blocks are seeds. Trust propagates from allowed hosts along
links, as personalised PageRank (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates
backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).
"""

import string

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import ROWS_PER_SLICE, lookup_join
from promolens.errors import InputError
from promolens.functions.sql import literal
from promolens.llm.rows import nest_row, unnest_row

DAMPING = 0.85
TOLERANCE = 1e-3
DISTRUST_MARGIN = 0.1

_SCORE_TYPES = ("trust", "distrust")
_ITERATIONS_PER_PLAN = 4
_URL_PATTERN = literal("://([^/?#]*)([^?#]*)")
_LINK_PATTERN = literal(
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_HIDDEN_HTML_PATTERN = literal(r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)")


def _ascii_lower_expr(sql: str) -> str:
    return f"translate({sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


HOST_EXPR = _ascii_lower_expr(f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 1)")
PATH = f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 2)"


def host_links(pages: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` edges counting the pages of one host that link to another.

    Reads the ``url`` and ``html`` columns. Ignores same-host links, links in comments or scripts,
    and links from pages without a host.
    """
    targets = f"regexp_extract_all(regexp_replace(html, {_HIDDEN_HTML_PATTERN}, ''), {_LINK_PATTERN}, 1)"
    distinct_targets = (
        f"array_distinct(transform({targets}, target -> {_ascii_lower_expr('target')}))"
    )
    links = pages.selectExpr(
        f"{HOST_EXPR} AS src", f"explode({distinct_targets}) AS dst"
    )
    return aggregate(
        links.where("src NOT IN ('', dst)"), ["src", "dst"], weight="count(*)"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    margin: float = DISTRUST_MARGIN,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each ``url``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains by path prefix. The longest
    matching rule applies, and ``block`` wins a tie with ``allow``. Rules without a host or one of
    these verdicts are ignored. An unmatched URL is blocked if its host's distrust exceeds its trust
    by more than ``margin``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Every input row
    is returned, and each duplicate counts towards its host's seed score.
    """
    urls_with_rules = materialize(
        _join_best_rule(nest_row(pages, host=HOST_EXPR, path=PATH), rules), "urls"
    )
    seeds = aggregate(
        urls_with_rules,
        ["host"],
        trust="avg(int(best.verdict <=> 'allow'))",
        distrust="avg(int(best.verdict <=> 'block'))",
    )
    return unnest_row(
        lookup_join(urls_with_rules, propagate_trust(seeds, links), "host"),
        host="host",
        path="path",
        rule="best.rule",
        verdict=f"coalesce(best.verdict, if(distrust - trust > {margin}, 'block', 'allow'))",
        trust="trust",
        distrust="distrust",
    )


def _join_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as ``best``, using each suffix of the host as a join key."""
    valid_rules = rules.where(
        "host != '' AND verdict IN ('allow', 'block')"
    ).selectExpr(
        f"{_ascii_lower_expr('host')} AS suffix",
        "coalesce(path, '') AS prefix",
        "verdict",
    )
    max_labels = valid_rules.selectExpr(
        "coalesce(max(size(split(suffix, '[.]'))), 1)"
    ).first()[0]
    suffixes = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    urls_with_address = with_columns(urls, address="concat(host, path)")
    candidates = urls_with_address.selectExpr(
        "address", "path", f"explode(array_distinct({suffixes})) AS suffix"
    )
    matches = lookup_join(candidates, valid_rules, "suffix").where(
        "startswith(path, prefix)"
    )
    best_rules = aggregate(
        with_columns(matches, rule="concat(suffix, prefix)"),
        ["address"],
        best="max(struct(length(rule), verdict, rule))",
    )
    return lookup_join(urls_with_address, best_rules, "address", "left").drop("address")


def propagate_trust(
    seeds: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Propagate ``(host, trust, distrust)`` seeds over ``(src, dst, weight)`` links to all hosts.

    Each score is a personalised PageRank whose dangling nodes teleport to the seeds, normalized to
    its total seed mass. Stops when an iteration adds less than ``tolerance`` times that mass.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise InputError("damping must be in [0, 1), and tolerance positive")
    nodes, transitions = _build_trust_graphs(seeds, links)
    restart_scores = nodes.selectExpr("node", "slices", "seed", "seed AS score")
    metric_exprs = {
        f"{kind}_{column}": f"coalesce(sum({column}) FILTER (WHERE node.kind = '{kind}'), 0)"
        for kind in _SCORE_TYPES
        for column in ("seed", "score")
    }

    # Redistributing dangling-node mass to the seeds would only rescale the result, so it is
    # dropped here. The totals increase until convergence and are normalized at the end.
    scores, n_iterations, previous_growth = restart_scores, 1, {}
    while True:
        for _ in range(n_iterations):
            salted_scores = scores.where("score > 0").selectExpr(
                "node AS origin", "score", "explode(sequence(0, slices - 1)) AS slice"
            )
            contributions = salted_scores.join(
                transitions, ["origin", "slice"]
            ).selectExpr("node", "1L", "0D", f"{damping}D * score * share")
            scores = aggregate(
                restart_scores.union(contributions),
                ["node"],
                slices="max(slices)",
                seed="max(seed)",
                score="sum(score)",
            )
        scores, totals = materialize_with_metrics(scores, "host-scores", **metric_exprs)
        growth = {
            kind: (
                totals[f"{kind}_score"] / totals[f"{kind}_seed"]
                if totals[f"{kind}_seed"]
                else 1.0
            )
            for kind in _SCORE_TYPES
        }
        if all(
            growth[kind] - previous_growth.get(kind, 1) < tolerance * n_iterations
            for kind in growth
        ):
            break
        n_iterations, previous_growth = _ITERATIONS_PER_PLAN, growth
    normalized_exprs = {
        kind: f"sum(if(node.kind = '{kind}', score, 0)) / {growth[kind]!r}D"
        for kind in growth
    }
    return aggregate(scores, ["node.host AS host"], **normalized_exprs)


def _build_trust_graphs(
    seeds: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return nodes and transition probabilities for the trust and reversed distrust graphs.

    Both graphs share the same two DataFrames. Edges of high-degree nodes are salted into slices so
    that no single task processes all of them.
    """

    def node_expr(kind: str, host: str) -> str:
        return f"struct('{kind}' AS kind, {host} AS host)"

    def edge_expr(kind: str, src: str, dst: str) -> str:
        return (
            f"struct({node_expr(kind, src)} AS origin, {node_expr(kind, dst)} AS node)"
        )

    directed_edges = f"inline(array({edge_expr('trust', 'src', 'dst')}, {edge_expr('distrust', 'dst', 'src')}))"
    valid_links = links.where("src != dst AND weight > 0")
    edges = materialize(
        valid_links.selectExpr(directed_edges, "double(weight) AS weight"), "host-links"
    )
    seed_structs = ", ".join(
        f"struct({node_expr(k, 'host')} AS node, double({k}) AS seed)"
        for k in _SCORE_TYPES
    )
    seed_nodes = seeds.selectExpr(
        f"inline(array({seed_structs}))", "double(NULL) AS weight"
    )
    endpoints = edges.selectExpr("origin", "0D", "weight").union(
        edges.selectExpr("node", "0D", "NULL")
    )
    nodes = aggregate(
        seed_nodes.union(endpoints),
        ["node"],
        seed="sum(greatest(seed, 0))",
        out_weight="sum(weight)",
        slices=f"count(weight) DIV {ROWS_PER_SLICE} + 1",
    )
    nodes = materialize(nodes, "hosts")
    transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "origin"), "origin"
    ).selectExpr(
        "origin",
        "pmod(xxhash64(node), slices) AS slice",
        "node",
        "weight / out_weight AS share",
    )
    return nodes, materialize(transitions, "host-shares")
