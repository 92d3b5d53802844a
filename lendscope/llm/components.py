"""Connected components by contraction: every node follows its smallest neighbour
up to a node that has none, links within a joined group vanish, and the rest links
the groups anew. Star-shaped groups, however large, are done after one step; any
other shape loses half its nodes at least in each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import reusable


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is
    named by its smallest node. Links with a null end or of a node with itself
    count for nothing.

    Tables are written to the checkpoint folder at each step, so that both sides
    of a join come straight from a shuffle and Spark can split a hub's rows.
    """
    links = reusable(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = reusable(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
        joined = _followed(joined)
        steps.append(joined)
        links = _renamed(_renamed(links, joined, "a"), joined, "b")
        links = reusable(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0]
    for step in steps[1:]:
        labels = _renamed(labels, step, "component")
    return labels


def _followed(parents: DataFrame) -> DataFrame:
    """``node, component`` with each node's last forebear, found by doubling the way."""
    while True:
        up = parents.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        further = reusable(parents.join(up, F.col("component") == F.col("_node")).drop("_node"))
        if further.where("component <> _component").isEmpty():
            return parents
        parents = further.select("node", F.col("_component").alias("component"))


def _renamed(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their component, if any."""
    names = names.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    joined = rows.join(names, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_component", column)).drop("_node", "_component")
