"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; component is its smallest reachable node.

    Every round moves each node to its smallest neighbour and contracts the
    edges, so at least half of the remaining nodes vanish per round, chains
    included. Neighbour minima are partial aggregates and every round is
    written to the shared folder, so a hub with a third of all edges neither
    meets in one task nor is recomputed after a lost executor.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = materialize(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.col("node"), F.min("b")).alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            labels = materialize(
                labels.join(moves.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")), "labels")
        edges = materialize(
            edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
