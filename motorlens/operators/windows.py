"""Calculations a SQL user writes with a window: shares of a total and period growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions import expressions as X


def share_of_total(
    grouped: DataFrame, column: str, name: str = "share_pct", digits: int | None = None, total: Column | None = None
) -> DataFrame:
    """Add ``name`` = 100 x column / total, rounded half to even when ``digits`` is given.

    ``grouped`` is already aggregated. Without ``total`` the denominator is the column's
    sum over all rows of ``grouped`` (a window without a partition key, so use it only
    when ``grouped`` has a bounded number of rows, such as one per lookup label); pass a
    scalar subquery otherwise. A zero total gives null.
    """
    denominator = F.sum(column).over(Window.partitionBy()) if total is None else total
    share = X.safe_divide(F.col(column) * F.lit(100.0), denominator.cast("double"))
    if digits is not None:
        share = X.round_half_even(share, digits)
    return grouped.withColumn(name, share)


def period_rates(
    df: DataFrame,
    key: str,
    period: str,
    measures: Mapping[str, tuple[str, str]],
    totals: Sequence[str] = (),
    digits: int | None = 1,
) -> DataFrame:
    """Per non-null ``key``: the growth of its measures from the period before the latest to the
    latest, and the sums of the ``totals`` columns over all periods, from one pass over ``df``.

    ``measures`` maps an output name to ``(kind, column)`` with kind 'sum' (0 when the
    key has rows but no values) or 'mean'. The latest period is the largest in ``df``, rows
    without a key included, and the previous one is latest - 1, found by value, never by
    position, so a missing year is not skipped over. A key missing either period, a null value
    or a zero base gives a null rate. Rates are (latest - previous) / previous x 100.

    ``in_period`` and ``in_previous`` count the key's rows in the two periods. The sums per key
    and period meet in one task, so keys and periods must be few, such as fuels and years.
    """
    columns = list(dict.fromkeys([*totals, *(column for _, column in measures.values())]))
    cells = df.groupBy(key, period).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_sum_{c}") for c in columns],
        *[F.count(c).alias(f"_count_{c}") for c in columns],
    )
    aged = cells.withColumn("_age", F.max(period).over(Window.partitionBy()) - F.col(period))

    def at(age: int, name: str) -> Column:  # a key has one cell per period
        return F.max(F.when(F.col("_age") == age, F.col(name)))

    def value(age: int, kind: str, column: str) -> Column:
        total = at(age, f"_sum_{column}")
        if kind == "sum":
            return F.coalesce(total, F.lit(0)).cast("double")
        return X.safe_divide(total.cast("double"), at(age, f"_count_{column}").cast("double"))

    in_period, in_previous = (F.coalesce(at(age, "_rows"), F.lit(0)) for age in (0, 1))
    rates = []
    for name, measure in measures.items():
        now, before = value(0, *measure), value(1, *measure)
        rate = X.safe_divide(now - before, before) * F.lit(100.0)
        if digits is not None:
            rate = X.round_half_even(rate, digits)
        rates.append(F.when((in_period > 0) & (in_previous > 0), rate).alias(name))
    sums = [F.coalesce(F.sum(f"_sum_{c}"), F.lit(0)).alias(c) for c in totals]
    return aged.where(F.col(key).isNotNull()).groupBy(key).agg(
        *sums, *rates, in_period.alias("in_period"), in_previous.alias("in_previous")
    )


def period_growth(
    df: DataFrame, key: str, period: str, measures: Mapping[str, tuple[str, str]], digits: int | None = 1
) -> DataFrame:
    """The rates of ``period_rates`` for keys with rows in either of the two latest periods.
    The result is empty unless some key has rows in each of them."""
    rates = period_rates(df, key, period, measures, digits=digits)
    everywhere = Window.partitionBy()
    both = (F.sum("in_period").over(everywhere) > 0) & (F.sum("in_previous").over(everywhere) > 0)
    kept = rates.withColumn("_both", both).where(F.col("_both") & (F.col("in_period") + F.col("in_previous") > 0))
    return kept.select(key, *measures)


def group_shares(df: DataFrame, keys: Sequence[str], column: str, digits: int | None = None) -> DataFrame:
    """Units per key and their share of all keys' units."""
    grouped = df.groupBy(*keys).agg(X.volume_sum(column).alias("volume"))
    return share_of_total(grouped, "volume", digits=digits)
