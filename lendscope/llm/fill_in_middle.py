"""Fill-in-the-middle training texts, made from texts stored as seekable frames.

A text is kept as independent zstandard frames, each with the number of units and
characters up to its end. To cut a text at a unit, the counts name the frame that
holds it; only that frame is decompressed, all others are passed on as they are.
A transformed text is again a list of frames, and its frames joined together are one
ordinary zstandard stream, which a reader can decompress piece by piece.

A unit is a run of the letters A-Z and a-z, or any other single character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import batches

#: Bytes after which a frame ends at the next unit.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = {m.encode(): m for m in (PREFIX, SUFFIX, MIDDLE)}
#: The order in which a form writes the parts of a text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

FRAMES = "frames array<binary>, unit_ends array<long>, char_ends array<long>, has_marker boolean"
MADE = "n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def unit_starts(data: np.ndarray, text_starts: np.ndarray | int = 0) -> np.ndarray:
    """Where units start in UTF-8 ``data``; a unit never runs on into another text."""
    letters = ((data | 0x20) - np.uint8(ord("a"))) < 26
    starts = ~letters & ((data & 0xC0) != 0x80)
    starts[1:] |= letters[1:] & ~letters[:-1]
    starts[text_starts] = True
    return np.flatnonzero(starts)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def framed_texts(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``doc_id, frames, unit_ends, char_ends, has_marker`` for every row of ``docs``.

    A null or empty text has no frames. A frame ends at the first unit that starts
    ``frame_bytes`` or more after its own start, so a longer unit stays whole.
    """

    def frame(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for part in parts:
            texts = part["text"].fillna("").tolist()
            for block in batches(texts):
                encoded = [t.encode("utf-8") for t in texts[block]]
                ends = np.cumsum([len(e) for e in encoded])
                begins = np.concatenate(([0], ends[:-1]))
                data = np.frombuffer(b"".join(encoded), np.uint8)
                starts = unit_starts(data, begins[begins < ends]) if len(data) else np.zeros(0, np.int64)
                first = np.searchsorted(starts, np.append(begins, len(data)))
                rows = []
                for k, text in enumerate(encoded):
                    own = starts[first[k] : first[k + 1]]
                    cuts = _frame_cuts(own - begins[k], len(text), frame_bytes)
                    pieces = [text[a:b] for a, b in pairwise(cuts)]
                    chars = [_characters(np.frombuffer(p, np.uint8)) for p in pieces]
                    units = np.searchsorted(own - begins[k], cuts[1:]) if pieces else []
                    marked = any(m in text for m in MARKERS)
                    rows.append(([compress(p) for p in pieces], list(units), list(np.cumsum(chars, dtype=np.int64)), marked))
                out = pd.DataFrame(rows, columns=["frames", "unit_ends", "char_ends", "has_marker"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy()[block])
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(frame, f"doc_id {kind}, {FRAMES}")


def _frame_cuts(starts: np.ndarray, size: int, frame_bytes: int) -> list[int]:
    """Where the frames of a text begin, and its end."""
    if not size:
        return [0]
    cuts = [0]
    while size - cuts[-1] > frame_bytes:
        following = np.searchsorted(starts, cuts[-1] + frame_bytes)
        if following == len(starts):
            break
        cuts.append(int(starts[following]))
    return [*cuts, size]


class FrameCutter:
    """Splits framed texts at units."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress
        self.markers = {text: self._compress(data) for data, text in MARKERS.items()}

    def parts(self, frames: Sequence[bytes], unit_ends, char_ends, cuts: Sequence[int]) -> tuple[list[list[bytes]], list[int]]:
        """The frames, and the number of characters, before the first of the
        ascending ``cuts``, between each two, and after the last."""
        found: list[list[bytes]] = [[] for _ in range(len(cuts) + 1)]
        chars = [0] * len(found)
        units = before = 0
        for frame, unit_end, char_end in zip(frames, unit_ends, char_ends):
            part = sum(c <= units for c in cuts)
            inside = [c - units for c in cuts if units < c < unit_end]
            if inside:
                text = self._decompress(frame)
                data = np.frombuffer(text, np.uint8)
                edges = [0, *unit_starts(data)[inside].tolist(), len(text)]
                for k, (a, b) in enumerate(pairwise(edges), part):
                    if a < b:
                        found[k].append(self._compress(text[a:b]))
                        chars[k] += _characters(data[a:b])
            else:
                found[part].append(frame)
                chars[part] += int(char_end - before)
            units, before = unit_end, char_end
        return found, chars


def fill_in_middle(framed: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every framed text.

    Two cuts, drawn from a hash of ``seed`` and ``doc_id``, divide the ``n`` units of a
    text into prefix, middle and suffix. ``output`` holds the frames of the text in the
    order of its ``form``, each part behind its marker. Empty texts, texts that
    hold a marker and ``plain_percent`` of the others stay ``plain``: unchanged, with null
    counts. A row without ``doc_id`` is drawn from ``seed`` alone.
    """

    def make(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = FrameCutter()
        for part in parts:
            rows = []
            for draw, frames, unit_ends, char_ends, marked in zip(
                part["_draw"], part["frames"], part["unit_ends"], part["char_ends"], part["has_marker"]
            ):
                n = int(unit_ends[-1]) if len(unit_ends) else 0
                one, other, plain, order = (int(draw[k : k + 8], 16) for k in range(0, 32, 8))
                if not n or marked or plain % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, list(frames)))
                    continue
                form = "spm" if order % 100 < spm_percent else "psm"
                cuts = sorted((one % (n + 1), other % (n + 1)))
                (prefix, middle, suffix), chars = cutter.parts(frames, unit_ends, char_ends, cuts)
                own = {PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}
                output = [f for marker in FORMS[form] for f in (cutter.markers[marker], *own[marker])]
                rows.append((n, form, chars[0], chars[1], output))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out = out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            out.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield out

    kind = framed.schema["doc_id"].dataType.simpleString()
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256).alias("_draw")
    columns = ["doc_id", "frames", "unit_ends", "char_ends", "has_marker"]
    return framed.select(*columns, draw).mapInPandas(make, f"doc_id {kind}, {MADE}")


def original_order(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The text behind a transformed one, a frame's bytes at a time, in its first order."""
    decompress = zstandard.ZstdDecompressor().decompress
    if form == "plain":
        yield from map(decompress, output)
        return
    parts: dict[str, list[bytes]] = {}
    for frame in output:
        # A text with a marker in it stays plain, so a marker here opens a part.
        marker = MARKERS.get(decompress(frame)) if zstandard.frame_content_size(frame) == 3 else None
        if marker:
            own = parts[marker] = []
        else:
            own.append(frame)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(decompress, parts[marker])


def stream_digests(made: DataFrame) -> DataFrame:
    """``made`` with ``output_sha256`` and ``restored_sha256`` in place of ``output``:
    digests of the transformed text and of the text restored from it, each read
    frame by frame."""

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor().decompress
        for part in parts:
            written, restored = [], []
            for output, form in zip(part.pop("output"), part["form"]):
                for digests, pieces in ((written, map(decompress, output)), (restored, original_order(output, form))):
                    state = hashlib.sha256()
                    for piece in pieces:
                        state.update(piece)
                    digests.append(state.hexdigest())
            yield part.assign(output_sha256=written, restored_sha256=restored)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in made.schema if f.name != "output")
    return made.mapInPandas(digest, f"{fields}, output_sha256 string, restored_sha256 string")


def fill_in_middle_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` as fill-in-the-middle texts, by their digests."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return stream_digests(fill_in_middle(framed_texts(docs)))
