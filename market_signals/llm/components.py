"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.llm.joins import with_group_summary
from market_signals.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges have ``node`` and ``other`` columns. Roots themselves have no output row. Every step
    is materialized to shared storage.
    """
    edges_df = materialize(_orient_edges(edges_df), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(edges_df), "links")
        edges_df = materialize(_small_star(edges_df), "links")
    return edges_df.withColumnRenamed("other", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter("node != other")
    return non_loop_df.selectExpr(
        "greatest(node, other) node", "least(node, other) other"
    ).distinct()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    summary_df = with_group_summary(edges_df, "node", "other", F.bitwise_not("other"))
    return summary_df.selectExpr("node", "other", "least(node, ~group_best) AS lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbours_df = _with_min_neighbour(bidirectional_df).filter("other > node")
    return larger_neighbours_df.selectExpr("other AS node", "lowest AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = _with_min_neighbour(edges_df)
    return _orient_edges(
        with_min_df.selectExpr("stack(2, node, lowest, other, lowest) AS (node, other)")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, points)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS is_busy")
    )
    return not node_flags_df.agg(F.count_if("is_busy")).first()[0]
