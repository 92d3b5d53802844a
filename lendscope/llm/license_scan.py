"""Licence notices in documents, found by winnowed fingerprints and alignment.

The templates' three-word runs are thinned by winnowing into a small inverted
index. Fingerprints that a document shares with a template at a constant distance
form segments; the best chain of segments outlines a notice, also where whole
sentences were added or removed. What lies between and beyond the segments is
aligned within a band, which gives the matched share and span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.license_templates import TEMPLATES
from lendscope.llm.words import window_hashes, word_hashes

RUN_WORDS, WINDOW = 3, 2
BAND = 8
#: Words that may be missing or added between two segments of one notice.
REACH = 300
#: Shared fingerprints further apart than this belong to two segments.
APART = 16
#: An alignment ends where its score has fallen by this from its best.
DROP = 12
MIN_COVERAGE = 0.6
#: Texts share some runs with a template beyond ``LONG`` words by chance. It needs two
#: fingerprints in a segment, and more than one for every ``RUNS_APART`` words in all.
LONG, RUNS_APART = 100, 20
FIELDS = "doc_id long, license string, coverage double, matched_words long, first_word long, last_word long"
#: Lower case, and blanks for all ASCII characters but letters and digits.
_PLAIN = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}


def plain_words(text: str) -> np.ndarray:
    return word_hashes(text.translate(_PLAIN))


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``fingerprints, places``: the smallest of every ``WINDOW`` neighbouring runs,
    so that two texts with four words in a row in common share one at least."""
    runs = window_hashes(words, RUN_WORDS)
    if len(runs) <= WINDOW:
        return runs, np.arange(len(runs))
    views = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    places = np.unique(views.argmin(1) + np.arange(len(views)))
    return runs[places], places


#: Alignment values hold the score in units of this and the matched words below it.
_SCORE, _NONE = 1 << 24, -(1 << 60)


def aligned(template: np.ndarray, words: np.ndarray, whole: bool) -> tuple[int, int]:
    """``matched, used``: the best alignment of both from their starts, a match
    scoring 1 and a changed, missing or added word -1. With ``whole`` it spans all
    of both; else it ends where it is best, after ``used`` words."""
    if not len(template) or not len(words):
        return 0, 0
    shift = len(words) - len(template) if whole else 0
    low, high = min(0, shift) - BAND, max(0, shift) + BAND
    # Column k of the row for i template words stands for i + low + k words.
    added = np.arange(high - low + 1) * _SCORE
    row = np.where(added + low * _SCORE >= 0, -added - low * _SCORE, _NONE)
    padded = np.concatenate((np.zeros(-low, np.uint64), words, np.zeros(len(template) + high + 1, np.uint64)))
    best, used = 0, 0
    for i, word in enumerate(template):
        missing = np.append(row[1:], _NONE) - _SCORE
        row = np.maximum(row + np.where(padded[i : i + len(row)] == word, _SCORE + 1, -_SCORE), missing)
        row = np.maximum.accumulate(row + added) - added
        if not whole:
            k = int(row.argmax())
            if row[k] > best:
                best, used = int(row[k]), i + 1 + low + k
            elif row[k] < best - DROP * _SCORE:
                break
    return int(row[shift - low] if whole else best) % _SCORE, used


def segments(places: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``start, end, shift, prints`` of each stretch of a template that a document
    repeats, by its start in the document: ``places`` are those of the shared
    fingerprints in the template, ``found`` those in the document."""
    shifts = found - places
    order = np.lexsort((places, shifts))
    places, shifts = places[order], shifts[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(shifts) != 0) | (np.diff(places) > APART))))
    last = np.append(first[1:], len(places)) - 1
    rows = np.stack((places[first], places[last] + RUN_WORDS, shifts[first], last - first + 1), 1)
    return rows[np.argsort(rows[:, 0] + rows[:, 2], kind="stable")]


def without_echoes(parts: np.ndarray) -> np.ndarray:
    """The segments but for those inside a stretch of the document that one at least
    four times as long explains: phrases that the template itself repeats."""
    sizes, begins, ends = parts[:, 1] - parts[:, 0], parts[:, 0] + parts[:, 2], parts[:, 1] + parts[:, 2]
    longest = np.zeros(ends.max(), np.int64)
    large = np.flatnonzero(sizes >= 4 * sizes.min())
    for k in large[np.argsort(sizes[large])]:
        longest[begins[k] : ends[k]] = sizes[k]
    return parts[np.minimum(longest[begins], longest[ends - 1]) < 4 * sizes]


def chains(parts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The segments of each notice, in order: both texts move on from one segment to
    the next, by ``REACH`` words at most. The heaviest chain comes first."""
    start, end, shift = parts[:, 0], parts[:, 1], parts[:, 2]
    begins, ends = start + shift, end + shift
    nearest = np.searchsorted(begins, begins - REACH - length)
    weights, before = (end - start).astype(float), np.full(len(parts), -1)
    for k in range(1, len(parts)):
        earlier = slice(nearest[k], k)
        in_template, in_words = start[k] - end[earlier], begins[k] - ends[earlier]
        overlap = np.maximum(0, -np.minimum(in_template, in_words))
        gain = weights[earlier] - overlap - (np.abs(in_template) + np.abs(in_words)) / REACH
        fits = (overlap < end[k] - start[k]) & (start[earlier] < start[k]) & (np.maximum(in_template, in_words) <= REACH)
        gain = np.where(fits, gain, 0)
        if len(gain) and gain.max() > 0:
            before[k] = nearest[k] + int(gain.argmax())
            weights[k] += gain.max()
    taken = np.zeros(len(parts), bool)
    for k in np.argsort(-weights, kind="stable"):
        chain = []
        while k >= 0 and not taken[k]:
            taken[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            yield parts[chain[::-1]]


class TemplateIndex:
    """The inverted index of the templates' fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [plain_words(text) for _, text in templates]
        prints, places = zip(*map(winnowed, self.words)) if templates else ((np.zeros(0, np.uint64),), (np.zeros(0, np.int64),))
        owners = np.repeat(np.arange(len(prints)), [len(p) for p in prints])
        every = np.concatenate(prints)
        order = np.argsort(every, kind="stable")
        self.owners, self.places = owners[order], np.concatenate(places)[order]
        self.known, self.first, self.counts = np.unique(every[order], return_index=True, return_counts=True)

    def shared(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``template, places, found`` of the fingerprints that each template shares with ``words``."""
        prints, found = winnowed(words)
        near = np.searchsorted(self.known, prints)
        near[near == len(self.known)] = 0
        hits = np.flatnonzero(self.known[near] == prints) if len(self.known) else np.zeros(0, np.int64)
        counts = self.counts[near[hits]]
        entries = np.repeat(self.first[near[hits]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners, found = self.owners[entries], np.repeat(found[hits], counts)
        for template in np.unique(owners):
            own = owners == template
            yield int(template), self.places[entries[own]], found[own]

    def matches(self, text: str | None, min_coverage: float = MIN_COVERAGE) -> list[tuple[str, float, int, int, int]]:
        """``license, coverage, matched_words, first_word, last_word`` of every notice.

        Of notices that overlap, that with most matched words, less those missing
        from the template, stays; of equal ones, the shorter stretch of the text.
        """
        words = plain_words(text or "")
        found = []
        for template, places, at in self.shared(words):
            own = self.words[template]
            chance = max(0, len(own) - LONG) // RUNS_APART
            if len(at) <= chance:
                continue
            parts = segments(places, at)
            if len(own) > LONG:
                parts = parts[parts[:, 3] > 1]
            if not len(parts):
                continue
            for chain in chains(without_echoes(parts), len(own)):
                if chain[:, 3].sum() <= chance:
                    continue
                match = self._measured(own, words, chain, min_coverage)
                if match:
                    matched, first, last = match
                    rank = (len(own) - 2 * matched, last - first)
                    found.append((rank, (self.names[template], matched / len(own), matched, first, last)))
        kept: list[tuple[str, float, int, int, int]] = []
        for _, one in sorted(found, key=lambda m: (m[0], m[1][0], m[1][3])):
            if not any(self._same_place(one, other) for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda m: (m[3], m[0]))

    @staticmethod
    def _measured(own: np.ndarray, words: np.ndarray, chain: np.ndarray, min_coverage: float) -> tuple[int, int, int] | None:
        """``matched, first, last`` of the notice around a chain; None below the coverage."""
        start, begin = int(chain[0, 0]), int(chain[0, 0] + chain[0, 2])
        end, stop = int(chain[-1, 1]), int(chain[-1, 1] + chain[-1, 2])
        low, high = max(0, begin - start - BAND), stop + len(own) - end + BAND
        if np.isin(own, words[low:high]).sum() < min_coverage * len(own):
            return None
        matched, done, reached = 0, start, begin
        for a, b, shift, _ in chain.tolist():
            skip = max(0, done - a, reached - a - shift)
            a += skip
            matched += aligned(own[done:a], words[reached : a + shift], whole=True)[0]
            matched += int((own[a:b] == words[a + shift : b + shift]).sum())
            done, reached = b, b + shift
        before, used = aligned(own[:start][::-1], words[low:begin][::-1], whole=False)
        after, more = aligned(own[end:], words[stop:high], whole=False)
        matched += before + after
        return (matched, begin - used, stop + more - 1) if matched >= min_coverage * len(own) else None

    @staticmethod
    def _same_place(one: tuple, other: tuple) -> bool:
        """Whether the notices overlap; those of two licences may share less than half of ``one``."""
        shared = min(one[4], other[4]) - max(one[3], other[3]) + 1
        return shared > 0 and (one[0] == other[0] or 2 * shared >= one[4] - one[3] + 1)


def license_matches(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """A row per notice in each whole text; places count the words of letters and
    digits from 0. Texts without a notice, null and empty ones give no row."""

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates)
        names = [f.split(" ")[0] for f in FIELDS.split(", ")]
        for part in parts:
            rows = [(key, *match) for key, text in zip(part["doc_id"], part["text"]) for match in index.matches(text, min_coverage)]
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(scan, FIELDS)


def license_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in the documents below ``root``."""
    return license_matches(spark.read.parquet(f"{root}/documents.parquet"))
