"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; its result is written
as Parquet and read back, so that a stage never repeats the work of another.

Null, blank and very short texts end at the quality rules. An empty table stays
empty through all stages. Rows that repeat a ``doc_id`` are kept or dropped together,
and further columns of the documents are carried along up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.mixing import mixed_rows
from lendscope.llm.near_duplicates import near_duplicates
from lendscope.llm.packing import packed_documents
from lendscope.llm.quality_classifier import THRESHOLD, fit_quality, quality_scores
from lendscope.llm.quality_rules import quality_verdicts
from lendscope.llm.tokens import default_vocabulary
from lendscope.session import work_folder


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    names = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(names, docs["doc_id"] == names["kept_id"], "left_semi")


def pass_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _only(docs, quality_verdicts(docs, default_vocabulary("byte_bpe_multi_50k.tiktoken")).where("kept"))


def pass_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on what is left of the labelled ones, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, quality_scores(docs, model).where(f"score >= {THRESHOLD}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to four times."""
    return mixed_rows(docs, keep_all=True).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("quality rules", pass_rules),
    ("quality classifier", pass_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
