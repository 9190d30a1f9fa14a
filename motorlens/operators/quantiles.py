"""Exact and approximate quantiles that scale to very large groups.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one task, so a
model holding a third of all rows would have to fit in one executor. ``exact_quantiles``
instead finds each target rank by counting:

1. One pass computes each group's size and a mergeable rank sketch
   (``percentile_approx``), fully combined map-side.
2. For every target rank the sketch gives a narrow value bracket guaranteed to contain it.
   A second pass counts, per group and target, the values below the bracket and each
   distinct value inside it. The shuffle key includes the value, so a hot group spreads
   over all tasks.
3. A running count over the bracket (a window per group and target, holding only the
   bracket's distinct values) locates the two neighbouring order statistics, which are
   interpolated linearly.

The picks (one small row per group and target) are written to the checkpoint folder and
verified; a group whose bracket missed a rank is recounted over its whole range, so
results are always exact. Building the result therefore runs the two passes eagerly.

The quantile at p is the value at 0-based position p x (n - 1) of the ascending values,
interpolated linearly between neighbours; repeats count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.joins import attach_group_stats, join_on_keys
from motorlens.session import materialize

DEFAULT_ACCURACY = 10_000
# Groups up to this many values are counted over their whole range. Above it the sketch's
# bracket (3 / accuracy either side of p, rank error at most n / accuracy) provably holds
# both neighbouring ranks: 2n / accuracy >= p once n >= accuracy / 2.


def _values(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*keys, v.alias("_v")).where(v.isNotNull() & ~F.isnan(v))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    return join_on_keys(left, right, keys, how)


def _ranks(p: float) -> tuple[Column, Column, Column]:
    """0-based ranks of the two neighbours of position p x (n - 1), and the fraction."""
    pos = F.lit(p) * (F.col("_n") - 1)
    r0 = F.floor(pos)
    return r0, F.least(r0 + 1, F.col("_n") - 1), pos - r0


def _pick(counts: DataFrame, keys: list[str], ps: list[float]) -> DataFrame:
    """From per-(group, bracket, value) counts, the values at both neighbouring ranks of
    every target, per (group, bracket). Side -1 counts all values below the bracket and
    knows their largest, side 1 all above and their smallest, so a rank just outside the
    bracket is exact too.

    A running count over each bracket's distinct values gives the rank span of each
    value; the aggregate reuses the window's partitioning, so it adds no shuffle.
    """
    w = Window.partitionBy(*keys, "_t").orderBy("_side", "_val").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    first_rank = F.col("_cum") - F.col("_c")
    last_rank = F.col("_cum") - F.lit(1)

    def at(rank: Column) -> Column:
        inside = (F.col("_side") == 0) & (first_rank <= rank) & (rank <= last_rank)
        below = (F.col("_side") == -1) & (rank == last_rank)
        above = (F.col("_side") == 1) & (rank == first_rank)
        return F.max(F.when(inside, F.col("_val")).when(below, F.col("_max")).when(above, F.col("_min")))

    aggs = []
    for t, p in enumerate(ps):
        r0, r1, _ = _ranks(p)
        aggs += [at(r0).alias(f"_v0_{t}"), at(r1).alias(f"_v1_{t}")]
    return cum.groupBy(*keys, "_t", "_n").agg(*aggs)


def _counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "_n", "_t", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_val")).agg(
        F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_max"), F.min("_v").alias("_min")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    bracket_margin: float | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    Returns ``keys``, ``n`` (non-null values) and one double column per entry of ``probs``
    (``{"q1": 0.25, ...}``). Null and NaN values are ignored; groups without values are
    omitted. ``bracket_margin`` (default 3 / accuracy) is the rank fraction added on each
    side of a target to form its bracket.
    """
    keys = list(keys)
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    margin = 3.0 / accuracy if bracket_margin is None else bracket_margin
    lo_ps = [p - margin for p in ps]
    hi_ps = [p + margin for p in ps]
    grid = sorted({min(max(p, 0.0), 1.0) for p in lo_ps + hi_ps})
    v = _values(df, value, keys)

    # Pass 1: group sizes and the rank sketch, combined map-side.
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", grid, accuracy).alias("_grid"),
    )
    inf = F.lit(float("inf"))
    bounds = []
    for t, (lo_p, hi_p) in enumerate(zip(lo_ps, hi_ps)):
        lo = -inf if lo_p <= 0 else F.col("_grid")[grid.index(lo_p)]
        hi = inf if hi_p >= 1 else F.col("_grid")[grid.index(hi_p)]
        bounds += [lo.alias(f"_lo{t}"), hi.alias(f"_hi{t}")]
    # One row per group, written first: Spark then joins it by its known size, and the
    # values are not shuffled by a key that may hold most of them.
    stats = materialize(stats.select(*keys, "_n", *bounds), "quantile_stats")

    # Pass 2: per target, count the values below and above its bracket and each value inside.
    tagged = _join_on(v, stats, keys, "inner")
    side = lambda t: F.when(F.col("_v") < F.col(f"_lo{t}"), -1).when(F.col("_v") > F.col(f"_hi{t}"), 1).otherwise(0)
    brackets = F.array(*[F.struct(F.lit(t).alias("_t"), side(t).alias("_side")) for t in range(len(ps))])
    hits = tagged.select(*keys, "_n", "_v", F.explode(brackets).alias("_e")).select(*keys, "_n", "_v", "_e._t", "_e._side")
    picked = _pick(_counts(hits, keys), keys, ps)

    # The picks (one row per group and bracket) are written once; a bracket that missed
    # its rank (never expected) sends its whole group to a recount over the full range.
    picked = materialize(picked, "quantile_picks")
    found = F.lit(True)
    for t in range(len(ps)):
        covers = F.col(f"_v0_{t}").isNotNull() & F.col(f"_v1_{t}").isNotNull()
        found = found & ((F.col("_t") != t) | covers)
    missed = picked.where(~found).select(*keys).distinct()
    if missed.isEmpty():
        result = picked
    else:
        recount = _join_on(v, missed, keys, "left_semi")
        recount = _join_on(recount, stats.select(*keys, "_n"), keys, "inner").select(
            *keys, "_n", "_v", F.lit(-1).alias("_t"), F.lit(0).alias("_side")
        )
        repicked = _pick(_counts(recount, keys), keys, ps)
        result = _join_on(picked, missed, keys, "left_anti").unionByName(repicked)

    cols = []
    for t, name in enumerate(names):
        _, _, frac = _ranks(ps[t])
        q = F.col(f"_v0_{t}") + frac * (F.col(f"_v1_{t}") - F.col(f"_v0_{t}"))
        cols.append(F.max(F.when((F.col("_t") == -1) | (F.col("_t") == t), q)).alias(name))
    return result.groupBy(*keys).agg(F.max("_n").alias("n"), *cols)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles from a mergeable rank sketch, per group.

    Each result is one of the group's values whose rank is within n / accuracy of p x n.
    Memory per group is bounded by the sketch, whatever the group size.
    """
    keys = list(keys)
    names = list(probs)
    v = _values(df, value, keys)
    q = F.percentile_approx("_v", [float(probs[n]) for n in names], accuracy)
    return v.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def trim_quantiles(
    df: DataFrame, column: str, lo: float = 0.01, hi: float = 0.99
) -> DataFrame:
    """Drop rows whose ``column`` lies outside its exact ``lo`` to ``hi`` quantiles
    (inclusive). The bounds are one row, joined on a constant and broadcast."""
    bounds = exact_quantiles(df, column, {"_lo": lo, "_hi": hi}).drop("n")
    bounds = materialize(bounds, "trim_bounds")
    x = F.col(column).cast("double")
    kept = attach_group_stats(df, bounds, []).where((x >= F.col("_lo")) & (x <= F.col("_hi")))
    return kept.drop("_lo", "_hi")
