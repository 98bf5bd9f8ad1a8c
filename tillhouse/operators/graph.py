"""Transitive closure and connected components using iterative joins.

Both run to convergence, in a number of iterations logarithmic in the longest path length. Each iteration is
checkpointed to shared scratch storage and releases the previous one, so executor loss costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, release


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (`source`, `target`) pair connected by a directed path, with its minimum `depth`.

    Every node reaches itself at depth 0. Cycles and duplicate edges produce no duplicate rows. Each iteration
    extends the longest known paths by all known paths, doubling the maximum depth covered.
    """
    initial_paths_expr = "stack(3, source, source, 0, target, target, 0, source, target, 1) AS (source, target, depth)"
    paths = materialize(_shortest_paths(edges.selectExpr(initial_paths_expr)))
    max_depth = 1
    while True:
        frontier = paths.filter(col("depth") == max_depth).selectExpr(
            "source", "target AS via"
        )
        extended = frontier.join(paths.withColumnRenamed("source", "via"), "via")
        extended = extended.selectExpr(
            "source", "target", f"depth + {max_depth} AS depth"
        )
        paths = _materialize_iteration(paths, _shortest_paths(paths.union(extended)))
        max_depth = 2 * max_depth
        if paths.filter(col("depth") == max_depth).isEmpty():
            return paths


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, given undirected (`left`, `right`) edges.

    The minimum node of each component is omitted. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are only aggregated
    to their minimum, never collected, so nodes may have any degree.
    """
    edges = undirected_edges.selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    ).filter("high > low")
    edges = materialize(edges)
    while True:
        edges = _materialize_iteration(edges, _small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _materialize_iteration(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    materialized_df = materialize(current_df)
    release(previous_df)
    return materialized_df


def _shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("depth").alias("depth"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its `low` endpoint, if that neighbour is smaller."""
    joined = lookup(
        edges.select("high", "low"),
        _min_neighbours(edges, "low"),
        "low",
        spread=["high"],
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    relinked = lookup(edges, _min_neighbours(edges, "high"), "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low > least AS moved",
    )
    return relinked.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
