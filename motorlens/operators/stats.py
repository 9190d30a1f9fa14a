"""Correlation, regression, binning and box-plot statistics.

Each statistic is one global or grouped aggregate of algebraic pieces (co-moments, counts,
extremes), so it combines map-side and needs no collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.expressions import classify_direction, classify_strength, safe_divide
from motorlens.operators.joins import attach_group_stats
from motorlens.operators.quantiles import exact_quantiles
from motorlens.operators.ranking import number_small


def _pearson(covar: Column, sd_x: Column, sd_y: Column) -> Column:
    # try_divide: a constant column has zero deviation and gives null, never an error.
    return safe_divide(covar, sd_x * sd_y)


def correlation_matrix(df: DataFrame, columns: Sequence[str], min_rows: int = 3) -> DataFrame:
    """Pearson r of every ordered pair of ``columns``, diagonal included, in long form.

    Returns ``var_1, var_2, r`` (len(columns)^2 rows), or no rows when the input has fewer
    than ``min_rows`` rows. r is null when either column is constant.
    """
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(x[c]).alias(f"_sd{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_samp(x[a], x[b]).alias(f"_cv{i}_{j}")
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
        if i < j
    ]
    moments = df.agg(*aggs).where(F.col("_n") >= min_rows)

    def r(i: int, j: int) -> Column:
        if i == j:
            return F.when(F.col(f"_sd{i}") > 0, F.lit(1.0)).cast("double")
        a, b = min(i, j), max(i, j)
        return _pearson(F.col(f"_cv{a}_{b}"), F.col(f"_sd{a}"), F.col(f"_sd{b}"))

    cells = [
        F.struct(F.lit(a).alias("var_1"), F.lit(b).alias("var_2"), r(i, j).alias("r"))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    return moments.select(F.inline(F.array(*cells)))


def _pair_rank(column: str, order: Sequence[str]) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(order):
        expr = F.when(F.col(column) == name, F.lit(i)).otherwise(expr)
    return expr


def significant_correlations(matrix: DataFrame, order: Sequence[str], threshold: float = 0.3) -> DataFrame:
    """Upper-triangle pairs with |r| >= threshold, labelled and ranked by magnitude.

    Returns ``var_1, var_2, r, strength, direction, position``; position follows |r|
    descending, ties in pair order. The input has at most len(order)^2 rows.
    """
    i, j = _pair_rank("var_1", order), _pair_rank("var_2", order)
    pairs = matrix.where((i < j) & F.col("r").isNotNull() & (F.abs(F.col("r")) >= threshold))
    pairs = pairs.select(
        "var_1",
        "var_2",
        "r",
        classify_strength("r").alias("strength"),
        classify_direction("r").alias("direction"),
        i.alias("_i"),
        j.alias("_j"),
    )
    return number_small(pairs, [F.abs(F.col("r")).desc(), F.col("_i"), F.col("_j")]).drop("_i", "_j")


def correlation_summary(pairs: DataFrame) -> DataFrame:
    """One row over the significant pairs: count, mean |r| and max |r|; none if no pair."""
    s = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("r"))).alias("mean_abs_r"),
        F.max(F.abs(F.col("r"))).alias("max_abs_r"),
    )
    return s.where(F.col("pairs") > 0)


# Business readings of a significant pair: (variable, variable, tag when r > 0, tag when
# r <= 0); None means the pair gets no tag in that direction. The first matching rule wins.
INSIGHT_RULES: tuple[tuple[str, str, str | None, str | None], ...] = (
    ("price_usd", "mileage_km", "unexpected_positive", "mileage_lowers_price"),
    ("price_usd", "engine_size_l", "bigger_engine_costs_more", None),
    ("price_usd", "sales_volume", "premium_drives_sales", "price_lowers_sales"),
    ("engine_size_l", "sales_volume", "bigger_engine_sells_more", "smaller_engine_preferred"),
)


def correlation_insights(pairs: DataFrame, rules=INSIGHT_RULES) -> DataFrame:
    """Tag each significant pair by the fixed rules (names in either order).

    Returns ``var_1, var_2, r, insight`` for tagged pairs only.
    """
    tag = F.lit(None).cast("string")
    for a, b, pos, neg in reversed(rules):
        match = ((F.col("var_1") == a) & (F.col("var_2") == b)) | ((F.col("var_1") == b) & (F.col("var_2") == a))
        value = F.when(F.col("r") > 0, F.lit(pos)).otherwise(F.lit(neg)).cast("string")
        tag = F.when(match, value).otherwise(tag)
    return pairs.select("var_1", "var_2", "r", tag.alias("insight")).where(F.col("insight").isNotNull())


def pair_correlation(df: DataFrame, x: str, y: str, threshold: float = 0.3) -> DataFrame:
    """One row: n, Pearson r of x and y, and whether |r| reaches the threshold."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        _pearson(F.covar_samp(xs, ys), F.stddev_samp(xs), F.stddev_samp(ys)).alias("r"),
    )
    return m.select("n", "r", (F.abs(F.col("r")) >= threshold).alias("significant"))


def least_squares(df: DataFrame, target: str, variables: Sequence[str], tolerance: float = 1e-10) -> DataFrame:
    """The linear function of several variables that comes closest to ``target``.

    One row per term, 'intercept' first: ``term, coefficient, n, r_squared``. One pass gathers
    the means and centred co-moments, a few numbers however many rows there are; elimination
    over the correlations of the variables then gives the coefficients. A variable whose
    variance the earlier ones leave less than ``tolerance`` of depends on them: the fit is not
    unique, and coefficients and ``r_squared`` are null. So they are without enough rows.
    ``r_squared`` is also null for a constant target. Rows must hold no nulls or NaN.
    """
    names = [*variables, target]
    columns, k = [F.col(c).cast("double") for c in names], len(variables)
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    # Scaled to unit variance: rows of the normal equations, their right side in column k.
    scale = [F.sqrt(F.col(f"c_{i}_{i}")) for i in range(k + 1)]
    ratio = lambda i, j: F.when((scale[i] > 0) & (scale[j] > 0), F.col(f"c_{i}_{j}") / (scale[i] * scale[j])).otherwise(F.lit(0.0))
    m = m.select("*", *[(F.lit(1.0) if i == j else ratio(i, j)).alias(f"a_{i}_{j}") for i, j in pairs], (F.lit(k) < F.col("n")).alias("unique"))
    for p in range(k):
        pivot = F.col(f"a_{p}_{p}")
        m = m.withColumn("unique", F.col("unique") & (F.col(f"c_{p}_{p}") > 0) & (pivot > tolerance))
        reduced = {f"a_{i}_{j}": F.col(f"a_{i}_{j}") - F.try_divide(F.col(f"a_{p}_{i}") * F.col(f"a_{p}_{j}"), pivot) for i, j in pairs if i > p}
        m = m.withColumns(reduced)
    for p in reversed(range(k)):
        known = sum((F.col(f"a_{p}_{j}") * F.col(f"x_{j}") for j in range(p + 1, k)), F.lit(0.0))
        m = m.withColumn(f"x_{p}", F.try_divide(F.col(f"a_{p}_{k}") - known, F.col(f"a_{p}_{p}")))
    slopes = [F.when(F.col("unique"), F.try_divide(F.col(f"x_{i}") * scale[k], scale[i])) for i in range(k)]
    m = m.select("*", *[slope.alias(f"b_{i}") for i, slope in enumerate(slopes)])
    intercept = F.col(f"mean_{k}") - sum((F.col(f"b_{i}") * F.col(f"mean_{i}") for i in range(k)), F.lit(0.0))
    explained = F.when(F.col("unique") & (scale[k] > 0), 1 - F.col(f"a_{k}_{k}"))
    terms = F.array(F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")), *[F.struct(F.lit(v).alias("term"), F.col(f"b_{i}").alias("coefficient")) for i, v in enumerate(variables)])
    return m.select(F.inline(terms), "n", explained.alias("r_squared"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x with its values at the lowest and highest x.

    Returns ``n, slope, intercept, x_min, x_max, y_at_min, y_at_max``; the line is null
    when x has fewer than two distinct values.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(xs, ys).alias("_cxy"),
        F.var_pop(xs).alias("_vx"),
        F.avg(xs).alias("_mx"),
        F.avg(ys).alias("_my"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    m = m.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return m.select(
        "n",
        "slope",
        "intercept",
        "x_min",
        "x_max",
        (F.col("intercept") + F.col("slope") * F.col("x_min").cast("double")).alias("y_at_min"),
        (F.col("intercept") + F.col("slope") * F.col("x_max").cast("double")).alias("y_at_max"),
    )


def bin_edges(df: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """One row of ``bins + 1`` edges (``e0`` .. ``eN``) of equal-width, right-closed bins.

    Edges run from the minimum to the maximum, the first lowered by 0.1% of the range. A
    constant column spans value -/+ 0.1% of |value| (+/- 0.001 at zero) instead, so its
    values fall in the middle bin. No row when the column has no values.
    """
    x = F.col(column).cast("double")
    b = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).where(F.col("_lo").isNotNull())
    const = F.col("_lo") == F.col("_hi")

    def pad(v: Column) -> Column:
        return F.when(v == 0, F.lit(0.001)).otherwise(F.abs(v) * 0.001)

    lo = F.when(const, F.col("_lo") - pad(F.col("_lo"))).otherwise(F.col("_lo"))
    hi = F.when(const, F.col("_hi") + pad(F.col("_hi"))).otherwise(F.col("_hi"))
    b = b.select(lo.alias("_a"), hi.alias("_b"), const.alias("_const"))
    step = (F.col("_b") - F.col("_a")) / bins
    edges = [F.col("_a") + F.lit(float(k)) * step for k in range(bins)] + [F.col("_b")]
    first = F.when(F.col("_const"), edges[0]).otherwise(edges[0] - (F.col("_b") - F.col("_a")) * 0.001)
    edges[0] = first
    return b.select(*[e.alias(f"e{k}") for k, e in enumerate(edges)])


def bin_bounds(edges: DataFrame, bins: int = 5) -> DataFrame:
    """``(bin, lower, upper)`` rows from the one-row edges table of ``bin_edges``."""
    rows = [
        F.struct(F.lit(k).alias("bin"), F.col(f"e{k - 1}").alias("lower"), F.col(f"e{k}").alias("upper"))
        for k in range(1, bins + 1)
    ]
    return edges.select(F.inline(F.array(*rows)))


def assign_bins(df: DataFrame, column: str, bins: int = 5, edges: DataFrame | None = None) -> DataFrame:
    """Add ``bin`` (1..bins): the right-closed band of each value; null values get none.

    The edges are one row joined on a constant (broadcast).
    """
    edges = bin_edges(df, column, bins) if edges is None else edges
    j = attach_group_stats(df, edges, [])
    x = F.col(column).cast("double")
    band = F.lit(1)
    for k in range(1, bins):
        band = band + F.when(x > F.col(f"e{k}"), 1).otherwise(0)
    return j.withColumn("bin", F.when(x.isNotNull(), band).cast("int")).drop(*[f"e{k}" for k in range(bins + 1)])


def equal_width_bins(df: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """Add ``bin`` (1..bins), ``lower`` and ``upper``: the right-closed band of each value."""
    edges = bin_edges(df, column, bins)
    bounds = bin_bounds(edges, bins)
    return assign_bins(df, column, bins, edges).join(bounds, "bin", "left")


def box_fences(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Per group: q1, median, q3 (exact, interpolated) and the 1.5 x IQR fences."""
    q = exact_quantiles(df, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *keys,
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )


def box_summary(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers (the most extreme values inside the
    fences) and the count of values outside the fences."""
    keys = list(keys)
    fences = box_fences(df, keys, column)
    x = F.col(column).cast("double")
    rows = attach_group_stats(df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull()), fences, keys)
    inside = (F.col("_x") >= F.col("lower_fence")) & (F.col("_x") <= F.col("upper_fence"))
    return rows.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).cast("bigint").alias("outliers"),
    )


def box_outliers(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """The rows whose value lies outside their group's fences, with the two fences."""
    keys = list(keys)
    fences = box_fences(df, keys, column).select(*keys, "lower_fence", "upper_fence")
    x = F.col(column).cast("double")
    rows = attach_group_stats(df.where(x.isNotNull()), fences, keys)
    return rows.where((x < F.col("lower_fence")) | (x > F.col("upper_fence"))).select(
        *df.columns, "lower_fence", "upper_fence"
    )
