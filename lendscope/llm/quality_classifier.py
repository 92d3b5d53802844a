"""A quality classifier from trusted positives and unlabelled text.

Only positives are trusted; everything else is a mixture of good and bad text.
With the share of good text known (the class prior), the risk on bad text follows
from that on the mixture and on the positives. It is kept from falling below
zero, where a flexible model would otherwise overfit (Kiryo et al., "Positive-
Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.sampling import hashed_sample
from lendscope.llm.words import window_hashes, word_hashes
from lendscope.session import reusable

#: Trusted documents that the model is fitted on, at most, and as many of all documents.
SAMPLE = 20_000
THRESHOLD = 0.3
#: Used when the labels name no bad text.
DEFAULT_PRIOR = 0.9


def features(text: str | None) -> np.ndarray:
    """Shares of printable ASCII characters, and of words that repeat, of letters
    in upper case and of lines that repeat; roots spread out small shares."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    counts = np.bincount(data, minlength=256)[:128].astype(np.float64)
    letters = counts[65:91].sum() + counts[97:123].sum()
    words = word_hashes(text)
    windows, lines = window_hashes(words, 3), text.split("\n")
    shape = [
        counts[65:91].sum() / max(letters, 1),
        1 - len(np.unique(windows)) / max(len(windows), 1) if len(windows) else 0,
        1 - len(set(lines)) / len(lines),
        len(np.unique(words)) / max(len(words), 1),
        min(len(words), 100) / 100,
        min(len(text) / max(len(words), 1), 20) / 20,
    ]
    # Letters say more about the language than about quality: only the other characters count one by one.
    others = np.concatenate((counts[32:65], counts[91:97], counts[123:127], [counts[10], letters]))
    return np.sqrt(np.concatenate((shape, others / max(len(data), 1)))).astype(np.float32)


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(((x - self.mean) / self.scale).clip(-8, 8) @ a + b, 0) @ c + d[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x).astype(np.float64).clip(-500, 500)))


def fit_non_negative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60, seed: int = 5
) -> Network:
    """Minimises ``prior x R+(good) + max(0, R(unlabelled as bad) - prior x R(good as bad))``
    with the logistic loss; a negative estimate is stepped back from."""
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    width = unlabelled.shape[1]
    model = Network(mean, scale, [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
    good, mixture = (((x - mean) / scale).clip(-8, 8) for x in (positive, unlabelled))
    step, batches = 0, max(1, len(mixture) // 512)
    for _ in range(epochs):
        good_parts = np.array_split(random.permutation(len(good)), batches)
        for own, rest in zip(good_parts, np.array_split(random.permutation(len(mixture)), batches)):
            if not len(own):
                continue
            x = np.concatenate((good[own], mixture[rest]))
            a, b, c, d = model.weights
            inner = np.maximum(x @ a + b, 0)
            logit = inner @ c + d[0]
            p = 1 / (1 + np.exp(-logit.clip(-50, 50)))
            is_good = np.arange(len(x)) < len(own)
            as_bad = np.where(is_good, -prior / len(own), 1 / len(rest))
            bad_risk = (as_bad * np.logaddexp(0, logit)).sum()
            slope = as_bad * p
            slope = np.where(is_good, prior * (p - 1) / len(own), 0) + slope if bad_risk >= 0 else -slope
            back = slope[:, None] * c * (inner > 0)
            step += 1
            for w, g, m in zip(model.weights, (x.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)), moments):
                m[0] += 0.1 * (g + 1e-4 * w - m[0])
                m[1] += 0.001 * (g**2 - m[1])
                w -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """The classifier fitted on ``docs (doc_id, text)`` and ``labels (doc_id,
    quality)``. None without positives.

    About ``sample`` of the positives are read, however rare they are, and about
    as many of all documents. The prior is the share of good text among all labels.
    """

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "x": [features(t).tobytes() for t in part["text"]]})

    def described(chosen: DataFrame) -> np.ndarray:
        rows = chosen.mapInPandas(describe, "doc_id long, x binary").orderBy("doc_id", "x").toPandas()
        return np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1).astype(np.float64)

    texts = docs.select("doc_id", "text")
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = reusable(docs.select("doc_id").join(marks, "doc_id"))
    counts = dict(marked.groupBy("quality").count().collect())
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good:
        return None
    trusted = hashed_sample(marked.where("quality = 1").select("doc_id"), "doc_id", sample).distinct()
    # The sample is bounded, so the texts stay where they are.
    positive = described(texts.join(F.broadcast(trusted), "doc_id", "left_semi"))
    return fit_non_negative(positive, described(hashed_sample(texts, "doc_id", sample)), good / (good + bad) if bad else DEFAULT_PRIOR)


def quality_scores(docs: DataFrame, model: Network | None) -> DataFrame:
    """``doc_id, score`` of each whole text, 0 to 1; a null text scores as an
    empty one. Without a model every score is 0.5."""

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = 0.5
            if model is not None and len(part):
                found = model.scores(np.stack([features(t) for t in part["text"]]))
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": found}).astype({"score": "float64"})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out() -> F.Column:
    """Whether a document's labels are kept from fitting: one in five."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``; held-out labels are never read."""
    model = fit_quality(docs.where(~held_out()), labels.where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def quality_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document below ``root``."""
    return classified(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
