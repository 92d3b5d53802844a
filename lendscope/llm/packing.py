"""Packing documents into fixed-length training sequences by harmonic classes.

A sequence of ``capacity`` tokens is divided into ``k`` equal cells, for every
``k``; a piece of a document belongs to the class whose cell it fills best, and
``k`` pieces of a class fill a sequence. Bins therefore need no search and no
shared state: each worker fills those of its own share of the pieces. Documents
are cut where that saves more padding than ``cut_cost`` tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import batches, default_vocabulary, encoder
from lendscope.session import reusable

CAPACITY = 1024
#: Pieces that one worker packs together.
PIECES_PER_SHARE = 60_000
PIECES = "start long, length long, doc_tokens long, cells int, ids binary"


@functools.lru_cache(maxsize=8)
def cut_plan(capacity: int, cut_cost: int) -> tuple[tuple[tuple[int, int], ...], ...]:
    """For a rest of ``n`` tokens, entry ``n``: the ``(length, cells)`` of its
    pieces with the least padding, where a further cut counts as ``cut_cost``."""
    cells = sorted({capacity // k: k for k in range(1, capacity + 1)}.items())
    best: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0, ())]
    for n in range(1, capacity + 1):
        k = capacity // n
        options = [(capacity / k - n, ((n, k),))]
        for size, k in cells:
            if size < n:
                waste, rest = best[n - size]
                options.append((capacity / k - size + waste + cut_cost, ((size, k), *rest)))
        best.append(min(options, key=lambda option: (option[0], len(option[1]))))
    return tuple(tuple(sorted(pieces, reverse=True)) for _, pieces in best)


def cut_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY, cut_cost: int = 8
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, cut into pieces:
    ``doc_id, start, length, doc_tokens, cells, ids`` (little-endian 32-bit ids).

    A null or empty text is the single token ``end_id``. Repeated rows are
    documents of their own.
    """

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, plan = encoder(vocabulary), cut_plan(capacity, cut_cost)
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for block in batches(texts):
                ids, ends = tokens.encode(texts[block])
                rows, begin = [], 0
                for row, end in zip(range(block.start, block.stop), ends.tolist()):
                    own = np.append(ids[begin:end], end_id).astype("<u4")
                    whole, rest = divmod(len(own), capacity)
                    at = 0
                    for length, cells in ((capacity, 1),) * whole + plan[rest]:
                        rows.append((row, at, length, len(own), cells, own[at : at + length].tobytes()))
                        at += length
                    begin = end
                out = pd.DataFrame(rows, columns=["row", "start", "length", "doc_tokens", "cells", "ids"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy()[out.pop("row")])
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, {PIECES}")


def fill_share(pieces: pd.DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``bin, offset`` of each piece. Full bins hold as many pieces as their class
    has cells; the rest, fewer than ``cells`` of each class, goes longest first
    into the first bin with room."""
    cells, lengths = pieces["cells"].to_numpy(), pieces["length"].to_numpy()
    order = np.argsort(cells, kind="stable")
    kinds, first, counts = np.unique(cells[order], return_index=True, return_counts=True)
    place = np.arange(len(order)) - np.repeat(first, counts)
    own, full = np.repeat(kinds, counts), np.repeat(counts // kinds * kinds, counts)
    before = np.repeat(np.concatenate(([0], np.cumsum(counts // kinds)[:-1])), counts)
    number = before + place // own
    bins = np.empty(len(order), np.int64)
    bins[order] = number
    filled = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(order), np.int64)
    offsets[order] = filled - np.repeat(filled[place % own == 0], np.diff(np.append(np.flatnonzero(place % own == 0), len(order))))
    left = order[place >= full]
    room: list[int] = []
    base = int((counts // kinds).sum())
    for k in left[np.argsort(-lengths[left], kind="stable")].tolist():
        length = int(lengths[k])
        spot = next((b for b, free in enumerate(room) if free >= length), len(room))
        if spot == len(room):
            room.append(capacity)
        bins[k], offsets[k] = base + spot, capacity - room[spot]
        room[spot] -= length
    return bins, offsets


def fill_sequences(pieces: DataFrame, capacity: int = CAPACITY, share: int = PIECES_PER_SHARE) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence
    of ``capacity`` tokens. All other columns stay."""
    pieces = reusable(pieces)
    shares = max(1, -(-pieces.count() // share))
    own = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)).alias("share")

    def fill(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = fill_share(part, capacity)
        return part.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.groupBy(own).applyInPandas(fill, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with
    the checksum of its ids: the plan from which a loader fetches its tokens."""
    pieces = cut_documents(docs, default_vocabulary())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return fill_sequences(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root``, packed into sequences of 1,024 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
