"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from windrow.operators.skew import HotKeys, detect_hot_keys, salted_join
from windrow.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` linked by the edges (``left``, ``right``).

    The label is one of the component's nodes. Each iteration merges every node into the node with
    the smallest hash within two hops, until no edges remain. A star graph of any size takes one
    iteration, and a path graph O(log n). Each iteration is materialized in the scratch directory.
    """
    both_directions = array(
        struct(col("left").alias("node"), col("right").alias("neighbour")),
        struct(col("right").alias("node"), col("left").alias("neighbour")),
    )
    adjacency_df = _deduplicate_edges(edges_df.select(inline(both_directions)))
    leader_mappings: list[DataFrame] = []
    while not adjacency_df.isEmpty():
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = detect_hot_keys(adjacency_df, ["node"])
        leader_mappings.append(
            materialize(
                _choose_leaders(adjacency_df, hot_keys, seed=len(leader_mappings)),
                "leaders",
            )
        )
        adjacency_df = _deduplicate_edges(
            _contract_edges(adjacency_df, leader_mappings[-1], hot_keys)
        )

    labels_df = (leader_mappings.pop() if leader_mappings else adjacency_df).toDF(
        "node", "component"
    )
    for leaders_df in reversed(leader_mappings):
        leader_labels_df = labels_df.withColumnRenamed("node", "leader")
        joined_df = salted_join(
            leaders_df, leader_labels_df, ["leader"], "left", spread_by=["node"]
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize(labels_df, "components") if leader_mappings else labels_df


def _deduplicate_edges(adjacency_df: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return materialize(
        adjacency_df.filter(col("node") != col("neighbour")).distinct(), "arcs"
    )


def _choose_leaders(adjacency_df: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    min_priority = F.min(least(hash_priority("node"), hash_priority("neighbour")))
    one_hop_min_df = adjacency_df.groupBy("neighbour").agg(min_priority.alias("ticket"))
    candidates_df = hot_keys.join(
        adjacency_df, one_hop_min_df, ["neighbour"], spread_by=["node"]
    )
    return candidates_df.groupBy("node").agg(F.min("ticket")["node"].alias("leader"))


def _contract_edges(
    adjacency_df: DataFrame, leaders_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for join_col, salt_col in (("node", "neighbour"), ("neighbour", "node")):
        adjacency_df = hot_keys.join(
            adjacency_df,
            leaders_df.toDF(join_col, f"{join_col}_leader"),
            [join_col],
            spread_by=[salt_col],
        )
    return adjacency_df.select("node_leader", "neighbour_leader").toDF(
        "node", "neighbour"
    )
