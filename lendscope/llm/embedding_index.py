"""Near-duplicate embeddings by pivot permutations.

Each vector is described by its nearest reference points, the pivots, in a fixed
order. Vectors at a small angle have most of these in common. A pivot's inverted
list brings together all vectors that name it; within it, only those that share a
second pivot are compared, and pairs are confirmed by their cosine.

There are more pivots the more vectors there are, so that each vector meets about
as many others in a large table as in a small one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import component_labels
from lendscope.session import reusable

#: Vectors are listed under so many pivots. A pair at a cosine of 0.93 shares two
#: of them with a chance of 99.8 % or more from 64 dimensions on, 99.3 % in 16.
NEAREST = 10
#: Vectors that each one is compared with, roughly, and the bounds of the number of
#: pivots. In few dimensions, many pivots would lie closer together than near vectors.
CANDIDATES, FEWEST, MOST, MOST_IN_PLANE = 1000, 64, 4096, 128
#: Members of an inverted list that one task compares with as many others.
BLOCK = 3000


def pivot_count(vectors: int, dimensions: int) -> int:
    """How many pivots keep the comparisons of each of ``vectors`` near ``CANDIDATES``."""
    wanted = int(NEAREST**2 * (vectors / (2 * CANDIDATES)) ** 0.5)
    return min(max(wanted, FEWEST), MOST if dimensions >= 16 else MOST_IN_PLANE)


@functools.lru_cache(maxsize=4)
def pivots(dimensions: int, count: int) -> np.ndarray:
    points = np.random.default_rng(17).normal(size=(dimensions, count))
    return points / np.linalg.norm(points, axis=0)


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1; None if it has no direction."""
    if vector is None or not len(vector):
        return None
    own = np.asarray([np.nan if v is None else v for v in vector], np.float64)
    largest = np.abs(own).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    own = own / largest
    return own / np.linalg.norm(own)


def directions(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, size, unit, node`` of the vectors that can be linked; ``unit``
    holds doubles, and equal vectors of a label are one ``node``."""

    def scale(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            units = [_unit(v) for v in part["embedding"]]
            part = part.assign(size=[0 if u is None else len(u) for u in units], unit=[None if u is None else u.tobytes() for u in units])
            yield part.loc[part["size"] > 0, ["vec_id", "label", "size", "unit"]]

    kind = vectors.schema["label"].dataType.simpleString()
    known = vectors.where("label is not null").select("vec_id", "label", "embedding")
    rows = known.mapInPandas(scale, f"vec_id long, label {kind}, size int, unit binary")
    return rows.withColumn("node", F.md5(F.concat(F.col("label").cast("string").cast("binary"), F.lit(b" "), F.col("unit"))))


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """``label, size, pivot, near`` beside the other columns of ``nodes (label, size,
    members, unit, ...)``: a row for each of the node's pivots, all of which are in ``near``."""

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            near = []
            for size, members, unit in zip(part["size"], part["members"], part["unit"]):
                points = pivots(size, pivot_count(members, size))
                near.append(np.sort(np.argpartition(-(np.frombuffer(unit) @ points), NEAREST)[:NEAREST]).astype(np.int16))
            part = part.assign(near=[n.tobytes() for n in near], pivot=[n.astype(np.int32) for n in near])
            yield part.explode("pivot").astype({"pivot": "int32"})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInPandas(describe, f"{fields}, near binary, pivot int")


def _linked(near: np.ndarray, units: np.ndarray, second: int, cosine: float) -> np.ndarray:
    """Which of the vectors are linked, but for pairs that share another pivot before ``second``."""
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    if len(some):
        values, codes = np.unique(np.where(near[some] < second, near[some], -1), return_inverse=True)
        named = np.zeros((len(some), len(values)), np.float32)
        np.put_along_axis(named, codes.reshape(len(some), -1), 1, axis=1)
        named = named[:, values >= 0]
        # All of them share the pivot of the list.
        linked[np.ix_(some, some)] &= named @ named.T == 1
    return linked


def linked_in_list(rows: pd.DataFrame, pivot: int, cosine: float, across: bool) -> pd.DataFrame:
    """``node, vec_id, n_links, joined``: links among ``rows`` (``across``: only
    between its two sides) that share ``pivot`` and a later one, and the smallest
    vector that each is joined with.

    A pair counts only where it shares no pivot before these two.
    """
    near = np.frombuffer(b"".join(rows["near"]), np.int16).reshape(-1, NEAREST)
    units = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
    keys, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    n_links, joined = np.zeros(len(rows), np.int64), keys.copy()
    order = np.argsort(near, axis=None, kind="stable")
    values, first = np.unique(near.ravel()[order], return_index=True)
    for second, members in zip(values, np.split(order // NEAREST, first[1:])):
        if second <= pivot or len(members) < 2:
            continue
        linked = _linked(near[members], units[members], second, cosine)
        if across:
            side = rows["side"].to_numpy()[members]
            linked &= side[:, None] != side[None, :]
        n_links[members] += linked @ copies[members]
        some = np.flatnonzero(linked.any(1))
        linked, members = linked[np.ix_(some, some)], members[some]
        while len(members):
            smallest = np.minimum(joined[members], np.where(linked, joined[members][None, :], np.iinfo(np.int64).max).min(1))
            if (smallest == joined[members]).all():
                break
            joined[members] = smallest
    return pd.DataFrame({"node": rows["node"], "vec_id": keys, "n_links": n_links, "joined": joined})[n_links > 0]


def near_vectors(vectors: DataFrame, cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of the same label and size are linked from ``cosine`` on. A vector
    without a label or a direction has no links. ``component_id`` is the smallest
    ``vec_id`` reachable over links, and that vector is ``kept``. Lists longer than
    ``block`` are compared block by block. Rows that repeat a ``vec_id`` count as
    vectors of their own; each shows all links of that id.
    """
    rows = reusable(directions(vectors))
    nodes = rows.groupBy("label", "size", "node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")
    )
    nodes = reusable(nodes)
    members = nodes.groupBy("label", "size").agg(F.count("*").alias("members"))
    lists = reusable(inverted_lists(nodes.join(members, ["label", "size"])).drop("members"))
    group = ["label", "size", "pivot"]
    sizes = lists.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where(F.count("*") > 1)
    dealt = lists.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each pair of blocks meets once; a block also meets itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("*", other).select(
        *group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("own").alias("side"),
        "node", "vec_id", "copies", "unit", "near",
    )

    def compare(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return linked_in_list(found, int(key[2]), cosine, across=key[3] != key[4])

    fields = "node string, vec_id long, n_links long, joined long"
    found = reusable(met.groupBy(*group, "low", "high").applyInPandas(compare, fields))
    others = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    shared = nodes.join(others, "node", "left").where("copies > 1 or others > 0").select(
        "node", F.col("vec_id").alias("first"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    linked = reusable(rows.select("vec_id", "node").join(shared, "node"))
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b"))
    labels = component_labels(joined.unionByName(linked.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))))
    every = vectors.select("vec_id").join(counts, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.join(labels, every["vec_id"] == labels["node"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings below ``root``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
