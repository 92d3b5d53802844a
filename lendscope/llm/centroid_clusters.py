"""Clustering of embeddings around moving centroids, in exact integers.

Each vector keeps the distances to its nearest and second-nearest centroid from one
earlier scan. When centroids have moved since, the vectors of a cluster lie in a sphere
whose centre and radius are known, and plane geometry bounds how much nearer a moved
centroid can be to any point of it: seen from the centroid's old place, the move counts
only by the cosine of its angle to the sphere. The second distance is therefore loosened
by less than the whole drift, and most vectors provably keep their cluster without a
look at any centroid. The others are compared with every centroid.

The scanned vectors are written once and then only read; they are written anew when
too many of them have become doubtful.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import reusable

#: Grid steps per unit of a component.
SCALE = 1024
#: Largest component, in steps, whose squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of doubtful vectors beyond which the scanned vectors are written anew.
REWRITE_SHARE = 0.2
#: Covers the rounding of distances and bounds.
MARGIN = 1e-9


def grid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, vector``: the vectors of exactly ``dimensions`` finite components, each
    as whole steps of 1/1024, rounded down, in little-endian 32-bit integers.

    Null vectors and those of another length or with a null, NaN or infinite component
    are left out. A component beyond 131,072 fails the job: its squared distances would
    not fit 64 bits.
    """

    def snap(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            steps = np.floor(np.array(part["embedding"].tolist(), np.float64).reshape(-1, dimensions) * SCALE)
            if len(steps) and np.abs(steps).max() > LARGEST:
                raise ValueError(f"a vector component is larger than {LARGEST // SCALE}")
            yield pd.DataFrame({"vec_id": part["vec_id"], "vector": [v.tobytes() for v in steps.astype("<i4")]})

    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = embeddings.where((F.size("embedding") == dimensions) & ~odd)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return kept.select("vec_id", "embedding").mapInPandas(snap, f"vec_id {kind}, vector binary")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every vector (row) to every centroid (column)."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Below this bound every term is a whole number that a double holds exactly.
    kind = np.float64 if largest * largest * vectors.shape[1] * 4 < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


@dataclass(frozen=True)
class Slack:
    """How far centroids moved since vectors were scanned, as their bounds see it."""

    #: By cluster: the most that its vectors' own centroid can have moved away.
    rise: np.ndarray
    #: By cluster: the most that any other centroid can have come nearer.
    fall: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Slack:
        """For clusters within ``radii`` of the centroids ``old``, now at ``new``.

        While a centroid moves, its distance to a point shrinks by the cosine of the
        angle between its way and the point, which is largest at the start. All
        points of a sphere lie within a cone around its centre, so the smallest
        angle to the cone bounds the loss. From inside the sphere it is the drift.
        """
        old, moves = old.astype(float), (new - old).astype(float)
        drift = np.sqrt((moves * moves).sum(1))
        to_sphere = old[:, None] - old[None]
        apart = np.sqrt((to_sphere * to_sphere).sum(2))
        outside = apart > radii[:, None] * (1 + MARGIN)
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip(np.einsum("ijd,jd->ij", to_sphere, moves) / (apart * drift), -1, 1))
            cone = np.arcsin(np.clip(radii[:, None] / apart, 0, 1))
            loss = np.where(outside, drift * np.cos(np.maximum(angle - cone, 0)), drift)
        loss = np.where(drift == 0, 0, loss)
        np.fill_diagonal(loss, -np.inf)
        return cls(drift, loss.max(1))


class Assigner:
    """Gives vectors their nearest centroid (of equally near ones the first)."""

    def __init__(self, centroids: np.ndarray, slack: Slack | None):
        self.centroids, self.slack = centroids, slack

    def vectors(self, part: pd.DataFrame) -> np.ndarray:
        flat = np.frombuffer(b"".join(part["vector"]), "<i4")
        return flat.reshape(-1, self.centroids.shape[1]).astype(np.int64)

    def __call__(self, part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``vectors, clusters, doubtful``: the last says which vectors were compared
        with every centroid, because they never were or their bounds cross."""
        vectors = self.vectors(part)
        if self.slack is None:
            clusters, doubtful = np.zeros(len(part), np.int64), np.ones(len(part), bool)
        else:
            clusters = part["cluster"].to_numpy().copy()
            upper = part["nearest"].to_numpy() + self.slack.rise[clusters]
            lower = part["second"].to_numpy() - self.slack.fall[clusters]
            doubtful = ~(upper * (1 + MARGIN) + MARGIN < lower * (1 - MARGIN))
        clusters[doubtful] = squared_distances(vectors[doubtful], self.centroids).argmin(1)
        return vectors, clusters, doubtful


SCANNED = "vector binary, cluster long, nearest double, second double"


def _scanned(rows: DataFrame, assign: Assigner) -> DataFrame:
    """The vectors with their cluster and their two smallest distances."""

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            squares = squared_distances(assign.vectors(part), assign.centroids)
            clusters = squares.argmin(1)
            two = np.sqrt(np.sort(squares, axis=1)[:, :2])
            second = two[:, 1] if two.shape[1] > 1 else np.full(len(part), np.inf)
            yield part[["vec_id", "vector"]].assign(cluster=clusters, nearest=two[:, 0], second=second)

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"vec_id {kind}, {SCANNED}")


def _moved(rows: DataFrame, assign: Assigner) -> tuple[np.ndarray, int]:
    """What the clusters' component sums and sizes (last column) gain and lose against
    the clusters noted in ``rows``, and how many vectors were doubtful."""
    k, dimensions = assign.centroids.shape

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((k, dimensions + 2), np.int64)
        for part in parts:
            vectors, clusters, doubtful = assign(part)
            before = part["cluster"].to_numpy() if "cluster" in part else np.full(len(part), -1)
            moved = clusters != before
            for c in range(k):
                for own, sign in ((moved & (clusters == c), 1), (moved & (before == c), -1)):
                    totals[c, :dimensions] += sign * vectors[own].sum(0)
                    totals[c, dimensions] += sign * np.count_nonzero(own)
            totals[0, -1] += np.count_nonzero(doubtful)
        yield pd.DataFrame({"cluster": np.arange(k), "totals": list(totals)})

    parts = rows.mapInPandas(add_up, "cluster long, totals array<long>")
    sums = [F.sum(F.get("totals", F.lit(i))) for i in range(dimensions + 2)]
    found = np.zeros((k, dimensions + 2), object)
    for cluster, *own in parts.groupBy("cluster").agg(*sums).collect():
        found[cluster] = own
    return found[:, :-1], int(found[0, -1])


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, or all if there are fewer."""
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(k).collect()
    return np.array([np.frombuffer(r["vector"], "<i4") for r in rows], np.int64)


def centroid_clusters(
    embeddings: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared, in grid steps) for every usable vector,
    and the centroids after ``rounds`` rounds.

    A centroid moves to the mean of its vectors, rounded down; one without vectors
    stays. Repeated rows count each time. Without vectors there are no centroids.
    """
    rows = grid_vectors(embeddings, dimensions)
    centroids = first_centroids(rows, k, seed)
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    scanned_at = radii = None
    noted = np.zeros((len(centroids), dimensions + 1), object)
    for _ in range(rounds):
        slack = None if scanned_at is None else Slack.between(scanned_at, centroids, radii)
        assign = Assigner(centroids, slack)
        change, doubtful = _moved(rows, assign)
        totals = noted + change
        if slack is None or doubtful > REWRITE_SHARE * totals[:, -1].sum():
            rows, scanned_at, noted = reusable(_scanned(rows, assign)), centroids, totals
            radii = np.zeros(len(centroids))
            for cluster, radius in rows.groupBy("cluster").agg(F.max("nearest")).collect():
                radii[cluster] = radius
        centroids = np.array(
            [[s // own[-1] for s in own[:-1]] if own[-1] else old.tolist() for own, old in zip(totals, centroids)], np.int64
        )
    assign = Assigner(centroids, None if scanned_at is None else Slack.between(scanned_at, centroids, radii))

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            vectors, clusters, _ = assign(part)
            gaps = vectors - assign.centroids[clusters]
            yield pd.DataFrame({"vec_id": part["vec_id"], "cluster": clusters, "distance": (gaps * gaps).sum(1)})

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInPandas(measure, f"vec_id {kind}, cluster int, distance long"), centroids


def clusters_with_inertia(spark: SparkSession, embeddings: DataFrame, **options: int) -> DataFrame:
    """Each vector's cluster and squared distance, with the distances summed over its
    cluster and over all, and a digest of its centroid."""
    found, centroids = centroid_clusters(embeddings, **options)
    found = reusable(found)
    own = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (c, own.get(c, 0), sum(own.values()), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for c, centroid in enumerate(centroids)
    ]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])


def centroid_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings below ``root`` in eight clusters."""
    return clusters_with_inertia(spark, spark.read.parquet(f"{root}/embeddings.parquet"))
