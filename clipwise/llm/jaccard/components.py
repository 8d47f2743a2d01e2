"""Connected components by repeated hooking and pointer jumping (Liu and Tarjan 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.operators.skew import find_hot_keys, salted_join
from clipwise.sources.scratch import materialize, release


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to a smaller one.

    ``links`` is an edge list with two columns of the same orderable type. Each iteration redirects
    a node's edge to its parent (its smallest neighbour) to its grandparent, and reattaches its other
    edges to the parent. The edge count never grows, and each component converges to a star. Every
    iteration is materialized and uses salted joins.
    """
    src, dst = map(F.col, links.columns)
    oriented_edges = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = oriented_edges.filter(F.col("high") != F.col("low"))
    while True:
        next_edges = materialize(_contract_edges(edges.select("high", "low")))
        release(edges)
        edges = next_edges
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _contract_edges(edges: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(edges, ["high"], ["low"])
    parents = edges.groupBy("high").agg(F.min("low"))
    edges = salted_join(
        edges, parents.toDF("high", "parent"), ["high"], "left", hot_keys
    )
    edges = salted_join(edges, parents.toDF("low", "ahead"), ["low"], "left", hot_keys)
    is_parent_edge = F.col("low") == F.col("parent")
    return (
        edges.select(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.coalesce(F.when(is_parent_edge, F.col("ahead")), "parent").alias("low"),
            (~is_parent_edge | F.col("ahead").isNotNull()).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
