"""Graph algorithms built on iterative joins and aggregations that handle high-degree node skew."""

from itertools import count

from pyspark.sql import DataFrame

from promolens.core.frames import aggregate, with_columns
from promolens.core.scratch import materialize, materialize_with_metrics
from promolens.core.skew import ROWS_PER_SLICE, lookup_join

_ITERATIONS_PER_CHECKPOINT = 5

# With a fixed hash seed, a star graph contracts in two passes. Reseeding on every pass would only
# halve it each time.
_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass relabels every node
    with the lowest-hash node in its neighbourhood and drops the resulting self-loops. The graph
    shrinks geometrically, regardless of its diameter.
    """
    edges = materialize(edges.distinct(), "edges")
    label_mappings = []
    for iteration in count():
        seed = iteration // _PASSES_PER_HASH
        priority_exprs = [
            f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
            for endpoint in "ab"
        ]
        mapping_df = aggregate(
            with_columns(edges, node="explode(array(a, b))"),
            ["node"],
            component=f"min(least({', '.join(priority_exprs)})).node",
        )
        label_mappings.append(mapping_df)
        relabelled_df = edges
        for endpoint in "ab":
            new_labels_df = mapping_df.toDF(endpoint, f"new_{endpoint}")
            relabelled_df = lookup_join(
                relabelled_df, new_labels_df, endpoint, hot_keys_from=edges
            )
        contracted_df = relabelled_df.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            contracted_df.distinct(), "edges", edges="count(*)"
        )
        if not metrics["edges"]:
            break

    # Compose the mappings in reverse order so that each pass's nodes are processed only once.
    components_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        composed_df = lookup_join(
            mapping_df, components_df.toDF("component", "final"), "component", "left"
        )
        components_df = composed_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct ``(src, dst, weight)`` edges.

    ``nodes`` must have a string column ``node``. Returns ``(node, in_weight, out_weight, score)``.
    A dangling node (one with no outgoing edges) distributes its score over all nodes. A virtual
    node holds the total dangling score, so each iteration is one join and one aggregation, with
    no collect to the driver in between.
    """
    edges = materialize(edges, "edges")
    endpoint_weights_df = edges.selectExpr("stack(2, dst, weight, 0L, src, 0L, weight)")
    degrees_df = aggregate(
        nodes.selectExpr("node", "0L AS incoming", "0L AS outgoing").union(
            endpoint_weights_df
        ),
        ["node"],
        in_weight="sum(incoming)",
        out_weight="sum(outgoing)",
    )
    degrees_df, counts = materialize_with_metrics(
        degrees_df,
        "nodes",
        nodes="greatest(count(*), 1)",
        dead_ends="count_if(out_weight = 0)",
    )

    # Prefix real ids to reserve the empty id for the virtual node. Salt the outgoing edges of
    # high-degree nodes so that joining them to the node's score is spread across tasks.
    vertices_df = with_columns(
        degrees_df,
        id="concat(':', node)",
        slices=f"out_weight DIV {ROWS_PER_SLICE} + 1",
        initial=f"1 / {counts['nodes']}",
    )
    virtual_node_expr = f"""struct('' AS id, {counts["nodes"]}L DIV {ROWS_PER_SLICE} + 1 AS slices,
        {counts["dead_ends"]} / {counts["nodes"]} AS initial)"""
    transitions_df = materialize(
        _build_transitions(edges, vertices_df, virtual_node_expr), "links"
    )

    scores_df = vertices_df.selectExpr("id", "slices", "initial AS score").union(
        edges.sparkSession.sql(f"SELECT inline(array({virtual_node_expr}))")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df, "scores")
        replicated_df = scores_df.selectExpr(
            "id AS origin", "score", "explode(sequence(1, slices)) AS slice"
        )
        scores_df = aggregate(
            replicated_df.join(transitions_df, ["origin", "slice"]),
            ["id"],
            slices="max(slices)",
            score=f"(1 - {damping}D) * max(initial) + {damping}D * sum(score * share)",
        )
    return vertices_df.join(scores_df, "id").select(
        "node", "in_weight", "out_weight", "score"
    )


def _build_transitions(
    edges: DataFrame, vertices_df: DataFrame, virtual_node_expr: str
) -> DataFrame:
    """Build the transition probabilities (``share``) from each ``origin``, salted by ``slice``.

    The virtual node links to every node and also receives all score sent to a dangling node.
    """
    sources_df = vertices_df.withColumnRenamed("node", "src")
    edge_transitions_df = lookup_join(edges, sources_df, "src").selectExpr(
        "id AS origin", "slices", "dst", "weight / out_weight AS share"
    )
    virtual_transitions_df = vertices_df.selectExpr(
        f"{virtual_node_expr}.id", f"{virtual_node_expr}.slices", "node", "initial"
    )
    salted_df = with_columns(
        edge_transitions_df.union(virtual_transitions_df),
        slice="pmod(xxhash64(dst), slices) + 1",
    )
    vertex_expr = "struct(id, slices, initial)"
    destinations_df = vertices_df.selectExpr(
        "node AS dst",
        f"inline(if(out_weight = 0, array({vertex_expr}, {virtual_node_expr}), array({vertex_expr})))",
    )
    return lookup_join(
        salted_df.drop("slices"), destinations_df, "dst", hot_keys_from=edges
    ).drop("dst")
