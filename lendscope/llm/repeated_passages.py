"""Passages that occur more than once, found with suffix trees split by prefix.

Every word of a text starts a suffix, of which ``window`` words matter. They are read as
five symbols, each a hash of a fifth of them, so a node five symbols deep stands for a
whole window. A suffix whose first symbols few others share goes to a small tree;
where many share them, more symbols are taken, until the suffixes below each prefix fit
the memory of a task. Trees are built apart from one another. The leaves below their
deepest inner nodes are windows that occur again, and overlapping windows join to maximal
repeated passages.

Most suffixes never reach a tree: of the word runs in a window, the one with the smallest
hash must occur twice if the window does. Equal texts take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import batches
from lendscope.llm.words import window_hashes, word_hashes
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.session import work_folder

WINDOW = 35
SYMBOLS = [f"symbol{i}" for i in range(5)]
#: Suffixes whose tree one task builds.
SUFFIXES_PER_TREE = 100_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``text_key, text, copies`` for every different text; a null text has no row."""
    texts = docs.where("text is not null").groupBy(text_key()).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    # Joins on the key imply this filter. Stated here, it makes the plans of all readers
    # equal, so that Spark shuffles the texts once for all of them.
    return texts.where("text_key is not null")


def text_key():
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("text_key")


def _anchors(runs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window, where its run of words with the smallest hash starts, and its hash."""
    width = window - window // len(SYMBOLS) + 1
    if len(runs) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = sliding_window_view(runs, width).argmin(1) + np.arange(len(runs) - width + 1)
    return at, runs[at]


def repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``text_key, anchors``: the smallest runs of each text's windows that are also the
    smallest of a window elsewhere."""

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [_own_anchors(text, window) for text in part["text"]]
            keys = np.repeat(part["text_key"].to_numpy(), [len(values) for values, _ in found])
            values, times = (np.concatenate(x) if x else np.zeros(0) for x in zip(*found))
            yield pd.DataFrame({"text_key": keys, "anchor": values.astype(np.uint64).view(np.int64), "times": times})

    anchors = texts.select("text_key", "text").mapInPandas(find, "text_key binary, anchor long, times long")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    return anchors.drop("times").join(repeated, "anchor").groupBy("text_key").agg(F.collect_list("anchor").alias("anchors"))


def _own_anchors(text: str, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The different anchors of a text, and at how many places each stands."""
    at, _ = _anchors(runs := window_hashes(word_hashes(text), window // len(SYMBOLS)), window)
    return np.unique(runs[np.unique(at)], return_counts=True)


def suffixes(texts: DataFrame, window: int) -> DataFrame:
    """``text_key, start, symbol0..symbol4`` for every window that may occur again."""
    step = window // len(SYMBOLS)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys, texts, anchors = (part[c].tolist() for c in ("text_key", "text", "anchors"))
            for block in batches(texts):
                found = []
                for text, known in zip(texts[block], anchors[block]):
                    runs = window_hashes(word_hashes(text), step)
                    _, values = _anchors(runs, window)
                    starts = np.flatnonzero(np.isin(values, np.asarray(known, np.int64).view(np.uint64)))
                    codes = (runs >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    found.append((starts, *(codes[starts + k * step] for k in range(len(SYMBOLS)))))
                columns = dict(zip(["start", *SYMBOLS], map(np.concatenate, zip(*found))))
                owners = np.repeat(np.array(keys[block], object), [len(own[0]) for own in found])
                yield pd.DataFrame({"text_key": owners, **columns})

    fields = ", ".join(f"{s} int" for s in SYMBOLS)
    held = texts.select("text_key", "text").join(repeated_anchors(texts, window), "text_key")
    return held.mapInPandas(read, f"text_key binary, start int, {fields}")


def with_trees(found: DataFrame, trees: int, room: int) -> DataFrame:
    """``found`` with ``tree``, which suffixes of the same first symbols share: as few
    symbols as leave at most ``room`` suffixes together, or null where all are not enough.

    Prefixes are told apart by hash into somewhat more parts than there are trees, so
    counting them takes one small row per part and task.
    """
    parts = 16 * trees
    found = found.withColumn("part", F.pmod(F.xxhash64(SYMBOLS[0]), F.lit(parts)))
    for depth in range(1, len(SYMBOLS) + 1):
        heavy = found.groupBy("part").count().where(F.col("count") > room).select("part", F.lit(True).alias("_heavy"))
        if heavy.isEmpty():
            break
        longer = F.pmod(F.xxhash64(*SYMBOLS[: depth + 1]), F.lit(parts)) + depth * parts if depth < len(SYMBOLS) else F.lit(None)
        found = found.join(bounded_broadcast(heavy), "part", "left")
        found = found.withColumn("part", F.when(F.col("_heavy"), longer).otherwise(F.col("part"))).drop("_heavy")
    tree = F.when(F.col("part").isNotNull(), F.pmod(F.xxhash64("part"), F.lit(trees)))
    return found.withColumn("tree", tree).drop("part")


def deep_leaves(symbols: np.ndarray) -> np.ndarray:
    """Which suffixes (rows of ``symbols``) lie below an inner node of full depth.

    Sorted suffixes stand in the order of the tree's leaves, and two neighbours part
    at the node as deep as the symbols they share.
    """
    order = np.lexsort(symbols.T[::-1])
    leaves = symbols[order]
    shared = np.cumprod(leaves[1:] == leaves[:-1], axis=1).sum(1)
    deep = shared == symbols.shape[1]
    below = np.zeros(len(symbols), bool)
    below[order[1:][deep]] = below[order[:-1][deep]] = True
    return below


def repeated_windows(texts: DataFrame, window: int = WINDOW, room: int = SUFFIXES_PER_TREE) -> DataFrame:
    """``text_key, starts``: the windows of each text that also start elsewhere, in the
    same text or another; texts without any have no row."""
    path = f"{work_folder(texts.sparkSession, 'repeated_passages')}/suffixes"
    suffixes(texts, window).write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    found = with_trees(found, max(1, -(-found.count() // room)), room)

    def climb(part: pd.DataFrame) -> pd.DataFrame:
        return part.loc[deep_leaves(part[SYMBOLS].to_numpy()), ["text_key", "start"]]

    below = found.where("tree is not null").groupBy("tree").applyInPandas(climb, "text_key binary, start int")
    # Where even whole suffixes are too many for a task, most are alike: these are counted.
    crowded = found.where("tree is null")
    alike = crowded.groupBy(*SYMBOLS).count().where(F.col("count") > 1)
    below = below.unionByName(crowded.join(alike, SYMBOLS, "left_semi").select("text_key", "start"))
    return below.groupBy("text_key").agg(F.collect_list("start").alias("starts"))


def repeated_passages(docs: DataFrame, window: int = WINDOW, room: int = SUFFIXES_PER_TREE) -> DataFrame:
    """``text_key, n_words, passages, kept`` for every different text of ``docs``.

    ``passages`` lists the maximal stretches of words (first, and one past the last)
    covered by windows that also start elsewhere, and ``kept`` is the rest, its words
    joined by single spaces. A text held by several rows repeats as a whole if it
    fills a window. ``window`` is a multiple of five.
    """
    if window % len(SYMBOLS):
        raise ValueError(f"window must be a multiple of {len(SYMBOLS)}")
    texts = distinct_texts(docs)
    found = texts.join(repeated_windows(texts, window, room), "text_key", "left")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text, copies, starts in zip(part["text"], part["copies"], part["starts"]):
                words = text.encode("utf-8").split()
                if copies > 1:
                    starts = np.arange(max(len(words) - window + 1, 0))
                passages = merged(np.sort(starts), window) if starts is not None and len(starts) else []
                edges = [0, *(x for p in passages for x in p), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                rows.append((len(words), passages, b" ".join(kept).decode("utf-8")))
            out = pd.DataFrame(rows, columns=["n_words", "passages", "kept"])
            out.insert(0, "text_key", part["text_key"].to_numpy())
            yield out

    return found.select("text_key", "text", "copies", "starts").mapInPandas(
        cut, "text_key binary, n_words long, passages array<array<long>>, kept string"
    )


def merged(starts: np.ndarray, window: int) -> list[list[int]]:
    """Ascending windows as stretches that neither overlap nor touch."""
    breaks = np.flatnonzero(np.diff(starts) > window) + 1
    return [[int(own[0]), int(own[-1]) + window] for own in np.split(starts, breaks)]


def without_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs``; a null
    text has no words."""
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p[1] - p[0])
    by_text = repeated_passages(docs, **options).select(
        "text_key", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
    none = F.lit(0).cast("long")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return docs.select("doc_id", text_key()).join(by_text, "text_key", "left").select(
        "doc_id",
        F.coalesce("n_words", none).alias("n_words"),
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("kept_sha256", nothing).alias("kept_sha256"),
    )


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` without the passages of 35 words or more that they
    share with another or repeat themselves."""
    return without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
