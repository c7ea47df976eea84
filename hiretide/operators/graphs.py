"""Iterative graph algorithms that run in a number of Spark jobs logarithmic in the path length.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns
from hiretide.sources.scratch import delete_materialized, materialize_and_count


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth` in a forest given as (node, parent) edges.

    Each iteration applies two pointer-jumping steps, tripling the distance covered. Root nodes are
    omitted from the result. `edges` is read several times, so it should be cheap to compute.
    """
    paths = edges.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS finished"
    )
    previous_dfs = []
    while True:
        next_hops = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS further",
            "finished AS next_finished",
        )
        for _ in range(2):
            paths = paths.join(next_hops, "root", "left").selectExpr(
                "node",
                "nvl(next_root, root) AS root",
                "depth + nvl(further, 0) AS depth",
                "nvl(next_finished, true) AS finished",
            )
        paths, num_unfinished = materialize_and_count(paths, "NOT finished")
        delete_materialized(*previous_dfs)
        if not num_unfinished:
            return paths.drop("finished")
        previous_dfs = [paths]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its `component`, given undirected edges (a, b).

    The minimum node itself is omitted from the result. Each iteration links every node to its
    smallest neighbour and contracts the resulting trees, so the number of nodes with edges at least
    halves every two iterations.
    """
    labels = edges.limit(0).selectExpr("a AS node", "a AS component")
    previous_dfs = []
    while True:
        oriented_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, num_edges = materialize_and_count(oriented_edges.distinct())
        delete_materialized(*previous_dfs)
        if not num_edges:
            return labels
        previous_dfs = [edges]
        parents = (
            edges.groupBy("a")
            .agg(*to_columns("min(b) AS parent"))
            .withColumnRenamed("a", "node")
        )
        roots = find_roots(parents).drop("depth")
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        labels = _replace_with_roots(labels, "component", roots).union(roots)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its root, leaving unmatched ids unchanged."""
    joined_df = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined_df.selectExpr(
        *(
            f"nvl(root, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
