"""Quality rules: word and repetition counts, and tokeniser fertility.

A text that a public vocabulary splits into unusually short or long tokens, into
many partial characters or into few different tokens is seldom prose. What is
usual differs by language, so each language (or script, where the language is
unknown) has its own bands, drawn around the middle of all its documents.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import batches, default_vocabulary, encoder
from lendscope.llm.words import window_hashes, word_hashes
from lendscope.operators.broadcast import bounded_broadcast
from lendscope.session import reusable

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
#: A band reaches this many interquartile ranges from the median, and at least
#: this far in the measure's own unit.
BAND_WIDTH = 5.0
FERTILITY = {"chars_per_token": 0.3, "partial_share": 0.08, "token_entropy": 0.2}

FIELDS = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, partial_share double, token_entropy double"
)


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    words = word_hashes(text)
    windows = window_hashes(words, 3)
    repeated = np.zeros(len(words), bool)
    if len(windows):
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        for k in range(3):
            repeated[starts + k] = True
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
    )


@functools.lru_cache(maxsize=1 << 16)
def _script(letter: str) -> str:
    return unicodedata.name(letter, "UNKNOWN").split(" ")[0]


def script_of(text: str) -> str:
    """The script of most letters of the text, ties by name; ``NONE`` without letters."""
    counts: dict[str, int] = {}
    for code, n in zip(*np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True)):
        if chr(code).isalpha():
            script = _script(chr(code))
            counts[script] = counts.get(script, 0) + int(n)
    return max(sorted(counts), key=counts.__getitem__, default="NONE")


def token_measures(ids: np.ndarray, n_chars: int, partial: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of tokens that are partial characters, and the
    entropy of the token counts over that of as many different tokens."""
    if len(ids) < 2:
        return float(n_chars), 0.0, 1.0
    ordered = np.sort(ids)
    edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    share = np.diff(edges) / len(ids)
    return n_chars / len(ids), float(partial[ids].mean()), float(-(share * np.log(share)).sum() / np.log(len(ids)))


def measured(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The counts and token measures of each whole text."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(vocabulary)
        names = [f.split(" ")[0] for f in FIELDS.split(", ")]
        for part in parts:
            keys, rows = list(zip(part["doc_id"], part["lang"])), []
            texts = part["text"].fillna("").tolist()
            for block in batches(texts):
                ids, ends = tokens.encode(texts[block])
                for row, own in zip(range(block.start, block.stop), np.split(ids, ends[:-1])):
                    text = texts[row]
                    values = token_measures(own, len(text), tokens.partial_character)
                    rows.append((*keys[row], *text_counts(text), script_of(text), *values))
            yield pd.DataFrame(rows, columns=names)

    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", "lang").mapInPandas(measure, FIELDS)


def quality_verdicts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Counts, token measures and ``base_failed, kept`` per row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. Of the others, those with a measure outside the band of
    their language are not kept either. A null text has no words and fails. The
    bands cover all documents that pass the base rules; ``lang`` may be null or
    absent, and the script then stands for it.
    """
    rows = measured(docs, vocabulary)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    rows = reusable(rows.withColumn("base_failed", failed).withColumn("band", F.coalesce("lang", "script")).drop("lang"))
    quartiles = rows.where(~failed).groupBy("band").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in FERTILITY]
    )
    inside = F.lit(True)
    for measure, least in FERTILITY.items():
        q = F.col(f"{measure}_q")
        reach = F.greatest((q[2] - q[0]) * BAND_WIDTH, F.lit(least))
        inside = inside & (F.abs(F.col(measure) - q[1]) <= reach)
    judged = rows.join(bounded_broadcast(quartiles), "band", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop(
        *[f"{m}_q" for m in FERTILITY]
    )


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return quality_verdicts(docs, default_vocabulary("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "band", *FERTILITY,
    )
