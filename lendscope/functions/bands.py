"""Labelled bands over a numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_label(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding ``col``.

    ``labels[i]`` covers ``[edges[i-1], edges[i])``; the first band has no lower
    bound and the last no upper bound, so a value on an edge takes the upper
    band. A NULL value gives a NULL label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one label more than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must ascend")
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(col < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
