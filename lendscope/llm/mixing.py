"""Mixing sources by temperature.

A source with share ``p`` of all tokens gets the weight ``p ** t``, normalised:
1 keeps the natural mixture, 0 makes all sources equal. The exponent is bisected
to the flattest mixture that repeats no source more often than allowed (or to a
target entropy). Each source is then read in a hashed order, over and over, until
its share of the token budget is used up.

All steps are DataFrame operations; texts are only filtered, never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.broadcast import bounded_broadcast
from lendscope.session import reusable

#: Tokens of a source in one block of its order; a block is ordered by one task.
BLOCK_TOKENS = 5_000_000
#: The exponent is found to one part in 33 ** 5.
SECTIONS, ROUNDS = 32, 5
#: The order of a source is by a hash from 0 to below this.
HASHES = 1 << 53


def word_tokens() -> Column:
    """A text's tokens, counted as words; a null or blank text counts as one."""
    return F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)), F.lit(1)).cast("long")


def _exponent(sources: DataFrame, fits: Callable[[], Column]) -> float:
    """The smallest exponent in 0 to 1 whose weights meet ``fits``, an aggregate
    over the rows of ``sources`` with their ``weight``; 1 if none does.

    Each pass tries a row of evenly spaced exponents and narrows the range.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        width = (high - low) / (SECTIONS + 1)
        tried = F.explode(F.array(*[F.lit(low + k * width) for k in range(SECTIONS + 2)])).alias("exponent")
        tables = sources.select("*", tried).withColumn("raw", F.pow("share", "exponent"))
        tables = tables.join(tables.groupBy("exponent").agg(F.sum("raw").alias("total")), "exponent")
        met = tables.withColumn("weight", F.col("raw") / F.col("total")).groupBy("exponent").agg(fits().alias("met"))
        found = met.where("met").agg(F.min("exponent")).first()[0]
        if found is None:
            return 1.0
        low, high = max(low, found - width), found
    return high


def source_weights(
    tokens: DataFrame, budget_share: float = 1.0, max_epochs: float = 4.0, target_entropy: float | None = None
) -> DataFrame:
    """``source, tokens, share, weight, budget`` from ``tokens (source, tokens)``.

    With ``target_entropy`` (in bits), the exponent is the smallest whose weights
    have at most that entropy; without it, the smallest that reads no source more
    than ``max_epochs`` times. The budgets add up to ``budget_share`` of all tokens.
    """
    sources = tokens.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens").alias("all_tokens"))
    sources = reusable(sources.join(F.broadcast(total)).withColumn("share", F.col("tokens") / F.col("all_tokens")))
    if target_entropy is None:
        # Exponent 1 reads every source budget_share times; the tolerance keeps it in when that is the limit.
        fits = lambda: F.max(F.col("weight") * budget_share / F.col("share")) <= max_epochs * (1 + 1e-9)
    else:
        fits = lambda: F.sum(-F.col("weight") * F.log2("weight")) <= target_entropy * (1 + 1e-9)
    raw = F.pow("share", F.lit(_exponent(sources, fits)))
    weighted = sources.withColumn("raw", raw)
    weighted = weighted.join(F.broadcast(weighted.agg(F.sum("raw").alias("total")))).withColumn("weight", F.col("raw") / F.col("total"))
    return weighted.select("source", "tokens", "share", "weight", (F.col("weight") * F.col("all_tokens") * budget_share).alias("budget"))


def _reading_plan(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, epochs, cutoff, reads``: how often the whole source is read, and
    the place in its order (``hash``) before which one more, partial epoch ends.

    The order is summed by blocks, and only the block in which the budget ends is
    looked at row by row.
    """
    blocks = F.ceil(F.col("all_tokens") / BLOCK_TOKENS)
    plan = weights.select(
        "source",
        F.col("tokens").alias("all_tokens"),
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
        (F.col("budget") / F.col("tokens")).alias("reads"),
    ).withColumn("rest", (F.col("reads") - F.col("epochs")) * F.col("all_tokens"))
    keyed = rows.join(bounded_broadcast(plan), "source").withColumn("block", F.floor(_place("hash") * blocks))
    totals = keyed.groupBy("source", "block", "rest").agg(F.sum("tokens").alias("block_tokens"))
    through = F.sum("block_tokens").over(Window.partitionBy("source").orderBy("block"))
    last = totals.withColumn("before", through - F.col("block_tokens")).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("block_tokens"))
    )
    ending = keyed.join(last.select("source", "block", "before"), ["source", "block"])
    inside = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("hash"))
    cutoff = (
        ending.withColumn("through", F.col("before") + inside)
        .where(F.col("through") <= F.col("rest"))
        .groupBy("source")
        .agg((F.max("hash") + 1).alias("cutoff"))
    )
    # Without a whole document of the last block, the partial epoch ends with the block before it.
    edge = last.join(plan.select("source", "all_tokens"), "source").select(
        "source", (F.col("block") / blocks * HASHES).cast("long").alias("edge")
    )
    found = plan.join(edge, "source", "left").join(cutoff, "source", "left")
    return found.select("source", "epochs", "reads", F.coalesce("cutoff", "edge", F.lit(0)).alias("cutoff"))


def _place(hashed: str) -> Column:
    """A hash as a place from 0 to below 1."""
    return F.col(hashed) / F.lit(float(HASHES))


def mixed_rows(
    docs: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    target_entropy: float | None = None,
    seed: int = 1,
    keep_all: bool = False,
) -> DataFrame:
    """The rows of ``docs`` as often as the mixture reads them, each as a struct
    ``document``, with ``mix_epoch`` (from 0), ``mix_block`` and ``mix_order``.

    Every ``mix_block`` holds the sources in their weights; ``mix_order`` permutes
    the rows within it. Training reads the rows by both. A null source is a source
    of its own. A source's last epoch ends before the document that would exceed
    its budget. With ``keep_all`` every source is read once at least, also beyond its
    budget, so that only repeats are cut. Rows that repeat a ``doc_id`` stay together.
    """
    named = F.coalesce(F.concat(F.lit("s:"), F.col("source")), F.lit("none"))
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11)
    rows = reusable(docs.select(named.alias("source"), word_tokens().alias("tokens"), hashed.alias("hash")))
    weights = reusable(source_weights(rows, budget_share, max_epochs, target_entropy))
    if keep_all:
        weights = weights.withColumn("budget", F.greatest("budget", F.col("tokens").cast("double")))
    plan = reusable(_reading_plan(rows, weights))
    n_blocks = F.lit(max(1.0, (weights.agg(F.sum("budget")).first()[0] or 0) / BLOCK_TOKENS))
    plan = bounded_broadcast(plan)
    read = docs.select(F.struct("*").alias("document"), named.alias("source"), hashed.alias("hash")).join(plan, "source")
    times = (F.col("epochs") + (F.col("hash") < F.col("cutoff")).cast("long")).cast("int")
    read = read.where(times > 0).withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    through = F.least((F.col("mix_epoch") + _place("hash")) / F.col("reads"), F.lit(1 - 1e-9))
    return read.select(
        "document", "mix_epoch", F.floor(through * n_blocks).alias("mix_block"), F.xxhash64("hash", "mix_epoch").alias("mix_order")
    )


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """The columns of ``mixed_rows`` with the documents' own beside them; columns of
    ``docs`` named like those of the order are replaced."""
    order = ["mix_epoch", "mix_block", "mix_order"]
    return mixed_rows(docs.drop(*order), **limits).select("document.*", *order)


def source_mixture_query(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents below ``root``: the flattest mixture of
    sources that repeats none more than four times."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mixed_documents(docs).select("doc_id", "source", "mix_epoch", "mix_block", "mix_order")
