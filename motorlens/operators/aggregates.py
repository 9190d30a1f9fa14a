"""Grouped and global aggregates.

Every aggregate here is algebraic or a bounded sketch, so Spark combines it map-side
(partial aggregation) before the shuffle: a key holding a third of all rows costs one
partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The value domain of a column (nulls included once)."""
    return df.select(column).distinct()


def value_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: ``min_value``, ``max_value`` over non-null values."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def group_sum(df: DataFrame, keys: Sequence[str], column: str, name: str = "total") -> DataFrame:
    """Sum by key; 0 for a group whose values are all null."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(column), F.lit(0)).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str = "mean") -> DataFrame:
    """Unweighted mean of non-null values by key, as a double."""
    return df.groupBy(*keys).agg(X.mean_of(column).alias(name))


def group_dispersion(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sample variance and standard deviation by key; null below two values."""
    x = F.col(column).cast("double")
    return df.groupBy(*keys).agg(F.var_samp(x).alias("variance"), F.stddev_samp(x).alias("stddev"))


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values by key."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


# Builders for group_metrics: kind -> function of the input column.
METRICS: dict[str, Callable[[str], Column]] = {
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "count": lambda c: F.count(c),
    "records": lambda c: F.count(F.lit(1)),
    "mean": X.mean_of,
    "min": F.min,
    "max": F.max,
    "variance": lambda c: F.var_samp(F.col(c).cast("double")),
    "stddev": lambda c: F.stddev_samp(F.col(c).cast("double")),
    "distinct": lambda c: F.count_distinct(c),
    "volume": X.volume_sum,
}


def group_metrics(df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Several aggregates in one pass: ``specs`` are ``(output, kind, column)``."""
    return df.groupBy(*keys).agg(*[METRICS[kind](col).alias(out) for out, kind, col in specs])


def table_totals(df: DataFrame) -> DataFrame:
    """One row, also for empty input: rows, units, revenue and mean unit price."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        X.volume_sum().alias("volume"),
        X.revenue_sum().alias("revenue"),
        X.mean_price().alias("avg_price"),
    )
