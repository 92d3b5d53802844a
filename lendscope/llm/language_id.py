"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying its letters' vectors, each rotated by its place;
a text is the sum of its runs, a language the sum of its texts. A text is in the
language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
#: Letters beyond the alphabets below U+0600 share these many vectors.
CODES, SHARED = 0x600, 0xA00
#: Different runs whose vectors are held at a time.
BLOCK = 4096


@functools.lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """The letter vectors, rotated for the first, second and third place."""
    letters = np.random.default_rng(2024).integers(0, 2, (CODES + SHARED, DIMENSIONS), dtype=np.int8) * 2 - 1
    return [np.roll(letters, k, axis=1).astype(np.int8) for k in (2, 1, 0)]


def profile(text: str | None) -> np.ndarray | None:
    """The text's vector; None without letters. Words are set off by one blank."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split() if text else []
    if not words:
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes < CODES, codes, CODES + codes % SHARED)
    size = CODES + SHARED
    runs, counts = np.unique((codes[:-2] * size + codes[1:-1]) * size + codes[2:], return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(runs), BLOCK):
        part = runs[at : at + BLOCK]
        bound = first[part // size**2] * second[part // size % size] * third[part % size]
        total += counts[at : at + BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total


@dataclass
class Languages:
    names: list[str]
    vectors: np.ndarray

    def best(self, text: str | None) -> tuple[str, float]:
        """The language and its cosine, 0 at least; ``und`` and 0 without letters."""
        own = profile(text)
        if own is None or not self.names:
            return UNKNOWN, 0.0
        cosines = self.vectors @ own / max(float(np.linalg.norm(own)), 1e-9)
        k = int(cosines.argmax())
        return self.names[k], float(min(max(cosines[k], 0.0), 1.0))


def fit_languages(docs: DataFrame) -> Languages:
    """The vectors of all values of ``lang`` in ``docs (text, lang)``, from all texts.

    Texts count alike whatever their length. Each task sends one sum per language.
    """

    def bundle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for part in parts:
            for text, lang in zip(part["text"], part["lang"]):
                own = profile(text)
                if own is not None:
                    sums[lang] = sums.get(lang, 0) + own / max(float(np.linalg.norm(own)), 1e-9)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": np.asarray(total, np.float64)})

    known = docs.where("lang is not null and text is not null").select("text", "lang")
    sums = known.mapInPandas(bundle, "lang string, place int, value double")
    table = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    if table.empty:
        return Languages([], np.zeros((0, DIMENSIONS)))
    table = table.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy()
    return Languages(list(table.index), vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9))


def predicted_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, lang_pred, score`` from each whole text alone."""

    def predict(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = pd.DataFrame([languages.best(t) for t in part["text"]], columns=["lang_pred", "score"])
            yield out.assign(doc_id=part["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def language_id_query(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document below ``root``; a quarter of the documents
    is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = fit_languages(docs.where(~held_out))
    return predicted_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
