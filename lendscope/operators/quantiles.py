"""Exact and approximate quantile cuts per group, and buckets between cuts.

Exact cuts follow the linear rule over the ascending list ``x`` of a group's
values (each value repeated by its integer weight), with ``n`` entries: for
``k = 0..steps``, ``h = (n - 1) * k / steps`` and
``cut = x[floor(h)] + (h - floor(h)) * (x[floor(h) + 1] - x[floor(h)])``.
``h`` is computed in integers, so whole positions stay whole.

The exact version never gathers a group in one task: values are dealt into buckets
between rough cuts from a sketch. Sketch and counts are combined before the shuffle
to a few rows per group; the counts tell which few buckets hold the wanted ranks, and
only their values are shuffled and sorted. A value's bucket follows from the value alone, so the result does
not depend on how Spark lays out or reuses its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.config import BROADCAST_MAX_ROWS
from lendscope.session import reusable


#: Buckets per group; a bucket that holds a wanted rank is sorted by one task.
BUCKETS = 128


def exact_quantile_cuts(
    values: DataFrame,
    groups: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    steps: int = 10,
) -> DataFrame:
    """Exact cuts ``k = 0..steps`` per group: ``groups..., k int, cut double``.

    ``weight_col`` repeats each value that many times in the list (a positive
    integer); without it every row counts once. NULL values are ignored.
    Groups without values give no rows. ``values`` is read three times, so it should
    come from a table or checkpoint.
    """
    groups = list(groups)
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    rows = values.select(*groups, F.col(value_col).cast("double").alias("_x"), weight.alias("_w"))
    rows = rows.where(F.col("_x").isNotNull() & (F.col("_w") > 0))
    probs = [k / BUCKETS for k in range(1, BUCKETS)]
    # Written once: a second evaluation of the sketch could give other cuts.
    rough = reusable(rows.groupBy(*groups).agg(F.percentile_approx("_x", probs, 10 * BUCKETS).alias("_rough")))
    few = rough.count() * (2 * steps + 2) <= BROADCAST_MAX_ROWS

    def attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        right = F.broadcast(right) if few else right
        return left.join(right, keys, how) if keys else left.crossJoin(right)

    bucket = F.size(F.filter("_rough", lambda cut: cut <= F.col("_x"))).alias("_bucket")
    dealt = attach(rows, rough, groups).select(*groups, "_x", "_w", bucket)
    wanted = _wanted_ranks(dealt.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_total")), groups, steps)
    keys = [*groups, "_bucket"]
    # Equal values are added up before the shuffle; only buckets with a wanted rank take part.
    held = attach(dealt, wanted.select(keys), keys, "left_semi").groupBy(*keys, "_x").agg(F.sum("_w").alias("_w"))
    end = F.col("_offset") + F.sum("_w").over(Window.partitionBy(*keys).orderBy("_x"))
    entries = attach(held, wanted, keys).withColumn("_end", end)
    own = F.filter("_ranks", lambda r: (F.col("_end") - F.col("_w") <= r["position"]) & (r["position"] < F.col("_end")))
    found = entries.select(*groups, "_x", F.explode(own).alias("_rank")).groupBy(*groups, F.col("_rank.k").alias("k")).agg(
        F.max(F.when(~F.col("_rank.upper"), F.col("_x"))).alias("_lower"),
        F.max(F.when(F.col("_rank.upper"), F.col("_x"))).alias("_upper"),
        F.max("_rank.rest").alias("_rest"),
    )
    between = F.col("_lower") + F.col("_rest").cast("double") / steps * (F.col("_upper") - F.col("_lower"))
    cut = F.when(F.col("_rest") > 0, between).otherwise(F.col("_lower"))
    return found.select(*groups, F.col("k").cast("int").alias("k"), cut.alias("cut"))


def _wanted_ranks(totals: DataFrame, groups: list[str], steps: int) -> DataFrame:
    """The buckets that hold an entry which a cut needs: ``groups..., _bucket, _offset,
    _ranks``, with the number of entries in earlier buckets and the entries wanted.

    Cut ``k`` lies ``rest / steps`` of the way from its lower entry to the next one.
    """
    everything = Window.partitionBy(*groups)
    last = F.sum("_total").over(everything) - 1
    offset = F.sum("_total").over(everything.orderBy("_bucket")) - F.col("_total")
    counted = totals.select(*groups, "_bucket", "_total", offset.alias("_offset"), last.alias("_last"))

    def entry(k, upper: bool):
        rest = F.col("_last") * k % steps
        # Exact in doubles up to 2^53 entries, as the quotient is whole.
        at = ((F.col("_last") * k - rest) / steps).cast("long") + int(upper)
        return F.struct(k.alias("k"), at.alias("position"), F.lit(upper).alias("upper"), rest.alias("rest"))

    ks = F.sequence(F.lit(0).cast("long"), F.lit(steps).cast("long"))
    both = F.concat(F.transform(ks, lambda k: entry(k, False)), F.filter(F.transform(ks, lambda k: entry(k, True)), lambda r: r["rest"] > 0))
    here = F.filter(both, lambda r: (F.col("_offset") <= r["position"]) & (r["position"] < F.col("_offset") + F.col("_total")))
    return counted.select(*groups, "_bucket", "_offset", here.alias("_ranks")).where(F.size("_ranks") > 0)


def approx_quantile_cuts(
    values: DataFrame, groups: Sequence[str], value_col: str, steps: int = 10, eps: float = 0.01
) -> DataFrame:
    """Approximate cuts per group from a mergeable sketch: ``groups..., k, cut``.

    Inner cuts are values of the group whose rank is within ``eps * n`` of
    ``k / steps * n``; the accuracy is set ten times finer than ``eps``. The end
    cuts are the exact minimum and maximum. Memory per group is bounded by the
    sketch size, whatever the group's row count.
    """
    groups = list(groups)
    accuracy = max(int(10 / eps), 100)
    inner = [k / steps for k in range(1, steps)]
    x = F.col(value_col).cast("double")
    stats = (
        values.where(x.isNotNull())
        .groupBy(*groups)
        .agg(
            F.min(x).alias("_min"),
            F.max(x).alias("_max"),
            F.percentile_approx(x, inner, accuracy).alias("_inner"),
        )
    )
    cuts = F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max")))
    return stats.select(*groups, F.posexplode(cuts).alias("k", "cut")).select(
        *groups, F.col("k").cast("int").alias("k"), F.col("cut")
    )


def approx_linear_cuts(
    values: DataFrame, groups: Sequence[str], value_col: str, steps: int = 10, grid: int = 2000
) -> DataFrame:
    """Cuts by the exact linear rule, with the list entries read from a sketch.

    One mergeable sketch per group answers ``grid`` fixed quantiles; the
    entries ``x[floor(h)]`` and ``x[floor(h) + 1]`` of the exact rule are read
    at the grid point nearest their rank, then interpolated as the exact cuts
    are. Groups of up to ``grid / 2`` values get the exact cuts; beyond that a
    looked-up entry is off by at most ``n / grid`` ranks plus the sketch error.
    """
    groups = list(groups)
    x = F.col(value_col).cast("double")
    probs = [j / grid for j in range(1, grid + 1)]
    stats = (
        values.where(x.isNotNull())
        .groupBy(*groups)
        .agg(
            F.count(x).alias("_n"),
            F.min(x).alias("_min"),
            F.max(x).alias("_max"),
            F.percentile_approx(x, probs, 10 * grid).alias("_grid"),
        )
    )
    ks = stats.select(*groups, "_n", "_min", "_max", "_grid", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    num = (F.col("_n") - 1) * F.col("k")
    lo = F.floor(num / steps)
    frac = (num % steps).cast("double") / steps

    def entry(pos):
        j = F.round((pos + 0.5) * grid / F.col("_n")).cast("int")
        return F.element_at(F.col("_grid"), F.least(F.greatest(j, F.lit(1)), F.lit(grid)))

    x_lo, x_hi = entry(lo), entry(lo + 1)
    cut = (
        F.when(F.col("k") == 0, F.col("_min"))
        .when(F.col("k") == steps, F.col("_max"))
        .when(frac == 0, x_lo)
        .otherwise(x_lo + frac * (x_hi - x_lo))
    )
    return ks.select(*groups, F.col("k").cast("int").alias("k"), cut.alias("cut"))


def bucket_by_cuts(
    values: DataFrame,
    cuts: DataFrame,
    groups: Sequence[str],
    value_col: str,
    out_col: str = "decile",
    steps: int = 10,
    broadcast_cuts: bool = True,
) -> DataFrame:
    """``1 + number of inner cuts (k = 1..steps-1) at or below the value``.

    A value equal to a cut takes the higher bucket, equal values share one,
    and the group maximum always lands in the top bucket. ``cuts`` is folded
    to one row of ``steps - 1`` columns per group. With groups that are days,
    that table is bounded by the calendar, not by the data, and is broadcast
    so the values are never shuffled by group; pass ``broadcast_cuts=False``
    for groups that grow with the data.
    """
    groups = list(groups)
    inner_ks = range(1, steps)
    inner = cuts.groupBy(*groups).agg(
        *[F.max(F.when(F.col("k") == k, F.col("cut"))).alias(f"_cut{k}") for k in inner_ks]
    )
    # One comparison per inner cut: plain column expressions, kept inside whole-stage codegen.
    x = F.col(value_col)
    bucket = F.lit(1)
    for k in inner_ks:
        bucket = bucket + F.when(x >= F.col(f"_cut{k}"), 1).otherwise(0)
    if broadcast_cuts:
        inner = F.broadcast(inner)
    return values.join(inner, groups, "left").withColumn(out_col, bucket.cast("int")).drop(*[f"_cut{k}" for k in inner_ks])
