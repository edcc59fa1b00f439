"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame

from kindred.operators.relational import summarise
from kindred.runtime import force_shuffle_join, materialise_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a materialised edge list ``(node, node)``.

    ``component`` is the ID of a representative node. Each level merges every node into the one with
    the lowest hash among itself and its neighbours, until no edges remain. A level removes a
    constant fraction of the nodes, so even a long chain takes only a logarithmic number of levels.
    """
    edges, levels = edges.toDF("a", "b"), []
    while not (levels and edges.isEmpty()):
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_hash_node = f"min(struct(xxhash64(other, {len(levels)}), other)).other"
        leaders = materialise_to_parquet(
            summarise(adjacency, ["node"], component=min_hash_node)
        )
        levels.append(leaders)
        edges = materialise_to_parquet(
            edges.join(force_shuffle_join(leaders.toDF("a", "a_leader")), "a")
            .join(force_shuffle_join(leaders.toDF("b", "b_leader")), "b")
            .filter("a_leader != b_leader")
            .selectExpr(
                "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
            )
            .distinct()
        )

    labels = levels.pop()
    for leaders in reversed(levels):
        parent_labels = force_shuffle_join(labels.toDF("component", "label"))
        labels = leaders.join(parent_labels, "component", "left")
        labels = labels.selectExpr("node", "coalesce(label, component) AS component")
    return materialise_to_parquet(labels)
