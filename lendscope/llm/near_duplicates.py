"""Near-duplicate documents by one-permutation MinHash.

A document is its set of distinct five-word shingles. One hash per shingle
fills all positions of the signature: the shingles are dealt over the positions
and each keeps its smallest. A position without a shingle takes the value of
another, found by a sequence of hashed probes that is the same in every document
(optimal densification). Bands of positions are the keys of buckets.

Members of a bucket whose signatures agree well enough are joined into stars, one
edge per member instead of all pairs, and the stars of all buckets into clusters.
A cluster's full shingle sets then settle which of its documents are linked. Both
steps compare a document only with those not yet reached from it, which finds the
same groups as comparing all pairs. Groups too large for one task are split into
blocks that meet pair by pair.

Signatures say little about short texts, whose few shingles fill all positions.
Short texts are therefore also grouped by the shingles themselves: of two linked
sets in one order, the first few of each have one in common.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.components import component_labels
from lendscope.llm.words import mixed, window_hashes, word_hashes
from lendscope.session import reusable

SHINGLE_WORDS = 5
#: A pair at the threshold of 0.75 misses all buckets with a chance of 4 in a million.
BANDS, BAND_ROWS = 64, 6
PROBES = 64
#: A pair is looked at only if its signatures agree on this share of positions,
#: as those at the threshold do but for about 2 pairs in a million.
LEAST_AGREEMENT = 0.55
#: Sets of up to so many shingles are also grouped by their shingles.
SHORT = 32
#: What one task compares: members of buckets, and shingles of clusters.
BLOCK_MEMBERS, BLOCK_SHINGLES = 20_000, 1_000_000


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes; a shorter text is one shingle."""
    words = word_hashes(text or "", lower=True)
    found = window_hashes(words, min(SHINGLE_WORDS, max(len(words), 1)))
    return np.unique(found)


@functools.lru_cache(maxsize=1)
def _probes(positions: int) -> np.ndarray:
    """For each position, the positions that it asks for a value, in order."""
    return np.random.default_rng(3).integers(0, positions, (PROBES, positions))


def signature_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket keys of a non-empty shingle set, and one bit of each position of
    its signature, 64 to a number."""
    positions = BANDS * BAND_ROWS
    dealt = mixed(found)
    place = (dealt >> np.uint64(32)) * np.uint64(positions) >> np.uint64(32)
    order = np.lexsort((dealt, place))
    filled, first = np.unique(place[order], return_index=True)
    signature, has = np.zeros(positions, np.uint64), np.zeros(positions, bool)
    signature[filled], has[filled] = dealt[order][first], True
    source = np.where(has, np.arange(positions), -1)
    for probe in _probes(positions):
        source = np.where((source < 0) & has[probe], probe, source)
    if (source < 0).any():  # few shingles: the nearest position to the last probe that has one
        ring = filled[np.searchsorted(filled, _probes(positions)[-1]) % len(filled)].astype(np.int64)
        source = np.where(source < 0, ring, source)
    signature = signature[source]
    digits = (signature & np.uint64(1)).reshape(-1, 64) << np.arange(64, dtype=np.uint64)
    rows = signature.reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys, np.bitwise_or.reduce(digits, axis=1)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, digits, short`` per row; equal sets have
    equal digests, an empty set has none and no bands. ``short`` is the whole set of
    a short text and empty for others."""

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part["text"]:
                found = shingles(text)
                if len(found):
                    digest = np.array([mixed(found + np.uint64(k)).sum() for k in (1, 2)], np.uint64).tobytes()
                    rows.append((len(found), digest, *(k.view(np.int64) for k in (*signature_keys(found), found[: len(found) if len(found) <= SHORT else 0]))))
                else:
                    rows.append((0, None, [], [], []))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "digits", "short"]).assign(doc_id=part["doc_id"].to_numpy())

    fields = "n_shingles long, digest binary, bands array<long>, digits array<long>, short array<long>, doc_id long"
    return docs.select("doc_id", "text").mapInPandas(sketch, fields)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles`` with the whole set as an array."""

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [shingles(t).view(np.int64) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(sets, "doc_id long, shingles array<long>")


def star_roots(count: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first one reachable over links; ``linked``
    marks the items that a given one is linked with."""
    roots, rest = np.arange(count), np.arange(count)
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = linked(reached.pop())[rest]
            roots[rest[near]] = root
            reached.extend(rest[near])
            rest = rest[~near]
    return roots


def alike_roots(digits: np.ndarray) -> np.ndarray:
    """Stars of the signatures that agree on ``LEAST_AGREEMENT`` of their positions."""
    bits = np.stack(digits).view(np.uint64)
    # Half the bits of the positions that differ do so.
    most = int((1 - LEAST_AGREEMENT) * BANDS * BAND_ROWS / 2)
    return star_roots(len(bits), lambda k: np.bitwise_count(bits ^ bits[k]).sum(1) <= most)


def linked_roots(sets: np.ndarray, percent: int) -> np.ndarray:
    """Stars of the shingle sets that share ``percent`` of their union."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes

    def linked(k: int) -> np.ndarray:
        own = np.zeros(len(values), np.int32)
        own[codes[starts[k] : ends[k]]] = 1
        shared = np.add.reduceat(own[codes], starts)
        return shared * 100 >= percent * (sizes + sizes[k] - shared)

    return star_roots(len(sizes), linked)


def _stars(rows: DataFrame, value: str, weight: Column, block: int, roots: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``a, b`` that join the rows ``group, doc_id, value`` of each group as
    ``roots`` does.

    A task takes many small groups or, of a group that weighs more than ``block``,
    two blocks.
    """
    weights = reusable(rows.groupBy("group").agg(F.sum(weight).alias("weight"), F.count("*").alias("n")).where("n > 1"))
    shares = int((weights.agg(F.sum("weight")).first()[0] or 0) // block) + 1
    blocks = F.ceil(F.col("weight") / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.when(blocks > 1, F.array_remove(F.sequence(F.lit(0), blocks - 1), own)).otherwise(F.array(F.lit(-1)))
    share = F.when(F.col("other") < 0, F.pmod(F.xxhash64("group"), F.lit(shares))).otherwise(F.col("group"))
    dealt = (
        rows.join(weights, "group")
        .select("group", "doc_id", value, own.alias("own"), F.explode(others).alias("other"))
        .select("group", "doc_id", value, share.alias("share"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["group", "doc_id"], ignore_index=True)
        keys, values, groups = (part[name].to_numpy() for name in ("doc_id", value, "group"))
        found = np.arange(len(part))
        edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                found[start:end] = start + roots(values[start:end])
        links = pd.DataFrame({"a": keys[found], "b": keys})
        return links[links["a"] != links["b"]].drop_duplicates()

    return dealt.groupBy("share", "low", "high").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 x the shingles they share is at least
    ``percent`` x those of either. ``component_id`` is the smallest ``doc_id``
    reachable over links, and that document is ``kept``. A null or blank text
    has no shingles and no links. Rows that repeat a ``doc_id`` each keep their
    row and share its component.
    """
    sketch = reusable(sketches(docs))
    # Equal sets are one node from here on.
    nodes = reusable(
        sketch.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *(F.first(x).alias(x) for x in ("bands", "digits", "short")))
    )
    firsts = nodes.where("n > 1").select("digest", F.col("doc_id").alias("a"))
    copy_links = sketch.select("digest", F.col("doc_id").alias("b")).join(firsts, "digest").select("a", "b")

    buckets = nodes.select("doc_id", F.explode("bands").alias("group"))
    members = reusable(buckets.withColumn("n", F.count("*").over(Window.partitionBy("group"))).where("n > 1").drop("n"))
    members = members.join(nodes.select("doc_id", "digits"), "doc_id")
    alike = _stars(members, "digits", F.lit(1), BLOCK_MEMBERS, alike_roots)
    clusters = reusable(component_labels(alike).select(F.col("node").alias("doc_id"), F.col("component").alias("group")))

    sets = shingle_sets(docs.join(clusters, "doc_id", "left_semi")).where(F.size("shingles") > 0)
    sets = reusable(sets.join(clusters, "doc_id"))
    links = _stars(sets, "shingles", F.size("shingles"), BLOCK_SHINGLES, lambda found: linked_roots(found, percent))
    # Linked sets share ``percent`` of either at least, hence one of the first shingles beyond the rest.
    size = F.size("short")
    first = F.slice("short", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    short = nodes.where(size > 0).select("doc_id", F.col("short").alias("shingles"), F.explode(first).alias("group"))
    short_links = _stars(short, "shingles", F.size("shingles"), BLOCK_SHINGLES, lambda found: linked_roots(found, percent))
    labels = component_labels(copy_links.unionByName(links).unionByName(short_links))
    component = F.coalesce("component", "doc_id")
    return sketch.join(labels, sketch["doc_id"] == labels["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents below ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
