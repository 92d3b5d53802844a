"""Centroid clusters against plain rounds over all vectors."""

import hashlib

import numpy as np

from lendscope.llm import centroid_clusters as cc

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_rounds(ids, vectors, k=8, rounds=10):
    grid = [[int(np.floor(1024 * float(x))) for x in v] for v in vectors]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [grid[i] for i in order[:k]]

    def nearest(v):
        distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return min(range(len(centroids)), key=lambda c: (distances[c], c)), min(distances)

    for _ in range(rounds):
        found = [nearest(v)[0] for v in grid]
        for c in range(len(centroids)):
            own = [v for v, f in zip(grid, found) if f == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return [nearest(v) for v in grid], centroids


def rows_of(vectors):
    return [(i, [float(x) for x in v], i % 3, "x") for i, v in enumerate(vectors)]


def test_equals_plain_rounds_on_groups_noise_and_ties(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 64))
    grouped = centres[draw.integers(0, 6, 300)] + draw.normal(scale=0.2, size=(300, 64))
    for vectors in (grouped, draw.normal(size=(200, 64)), np.round(draw.random((150, 64))), np.ones((20, 64)), grouped[:5]):
        vectors = vectors.astype(np.float32)
        rows = rows_of(vectors)
        odd = [(900, None, 1, ""), (901, [1.0], 1, ""), (902, [None] * 64, 1, ""), (903, [float("nan")] * 64, 1, ""), (904, [float("inf")] * 64, 1, "")]
        found = cc.clusters_with_inertia(spark, spark.createDataFrame(rows + odd, SCHEMA)).toPandas().sort_values("vec_id")
        expected, centroids = plain_rounds(range(len(rows)), vectors)
        assert list(zip(found["cluster"], found["distance"])) == expected
        assert found["inertia"].unique().tolist() == [sum(d for _, d in expected)]
        for cluster, own in found.groupby("cluster"):
            assert own["cluster_inertia"].unique().tolist() == [own["distance"].sum()]
            digest = hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
            assert own["centroid_sha256"].unique().tolist() == [digest]


def test_bounds_hold_and_are_tighter_than_the_drift():
    draw = np.random.default_rng(1)
    tighter = 0
    for _ in range(200):
        old = draw.integers(-500, 500, (4, 3))
        new = old + draw.integers(-60, 60, (4, 3))
        radii = draw.random(4) * 300
        slack = cc.Slack.between(old, new, radii)
        directions = draw.normal(size=(4, 400, 3))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        points = old[:, None] + directions * (radii[:, None] * draw.random((4, 400)) ** 0.2)[..., None]
        gone = np.linalg.norm(points[:, :, None] - old, axis=3) - np.linalg.norm(points[:, :, None] - new, axis=3)
        for c in range(4):
            others = [j for j in range(4) if j != c]
            assert gone[c][:, others].max() <= slack.fall[c] + 1e-6
            assert (-gone[c][:, c]).max() <= slack.rise[c] + 1e-6
            tighter += slack.fall[c] < slack.rise[others].max() - 1e-6
    assert tighter > 400


def test_no_usable_vectors_and_repeated_rows(spark):
    rows = spark.createDataFrame(rows_of(np.eye(64)[:3]) * 2, SCHEMA)
    found = cc.clusters_with_inertia(spark, rows)
    assert found.count() == 6 and found.agg({"inertia": "max"}).first()[0] == 0
    assert cc.clusters_with_inertia(spark, rows.limit(0)).count() == 0
