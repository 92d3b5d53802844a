"""Connected components of an undirected graph, by alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Each round is a few joins and aggregations over the edge list; the number of
rounds grows with the logarithm of the component size, not with its diameter.
The edge list is checkpointed after every round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root


def _normalized(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour (or itself)."""
    nb = _both_ways(edges)
    mins = nb.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    return _normalized(nb.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalized(spokes.unionByName(centre))


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """``node, component, size``: component = the smallest node of the component.

    Nodes compare as their values (strings in byte order). Self-loops and NULL
    endpoints are ignored; only nodes with at least one edge appear.
    """
    checkpoint_root(edges.sparkSession)
    current = _normalized(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(F.col(src).alias("a"), F.col(dst).alias("b"))
    ).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    nb = _both_ways(current)
    labels = nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.select(F.col("u").alias("node"), "component").join(sizes, "component").select("node", "component", "size")
