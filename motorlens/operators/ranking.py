"""Sorting, top-k, extremes and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(column: str, descending: bool) -> Column:
    return F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()


def sort_by_measure(df: DataFrame, column: str, descending: bool = True, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by a measure with missing values last; ties by ascending ``tiebreak`` columns."""
    return df.orderBy(_order(column, descending), *[F.col(t).asc() for t in tiebreak])


def sort_by_magnitude(df: DataFrame, column: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by absolute value, largest first."""
    return df.orderBy(F.abs(F.col(column)).desc_nulls_last(), *[F.col(t).asc() for t in tiebreak])


def extreme_row(df: DataFrame, column: str, highest: bool, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The first row of the measure order (nulls last, ties by ``tiebreak``).

    Planned as TakeOrderedAndProject: each task keeps its own best row, so nothing but one
    row per task moves.
    """
    return sort_by_measure(df, column, highest, tiebreak).limit(1)


def at_largest(measure: str, tiebreak: Sequence[str], value: Column) -> Column:
    """An aggregate: ``value`` of the row with the largest non-null measure, ties by ascending
    ``tiebreak``. Each task keeps its own best row, and one scan serves several of these."""
    row = F.struct((-F.col(measure)).alias("order"), *[F.col(t).alias(f"tie{i}") for i, t in enumerate(tiebreak)], value.alias("value"))
    return F.min(F.when(F.col(measure).isNotNull(), row))["value"]


def argmax_rows(df: DataFrame, measures: Sequence[tuple[str, str]], tiebreak: Sequence[str]) -> DataFrame:
    """For each ``(role, measure)``, the row with the largest non-null measure.

    Ties go to the first row in ``tiebreak`` order. Returns ``role`` and the input columns;
    a measure with no non-null value gives no row. All roles come from one pass over ``df``.
    """
    row = F.struct(*df.columns)
    best = df.agg(*[at_largest(measure, tiebreak, row).alias(f"best{i}") for i, (_, measure) in enumerate(measures)])
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"best{i}").alias("row")) for i, (role, _) in enumerate(measures)])
    return best.select(F.inline(roles)).where(F.col("row").isNotNull()).select("role", "row.*")


def top_k_share(df: DataFrame, order: Sequence[Column], share: str, k: int = 3) -> DataFrame:
    """One row: the sum of ``share`` over the first ``k`` rows of ``order``."""
    return df.orderBy(*order).limit(k).agg(F.sum(share).alias(f"top{k}_{share}"))


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` with a single window.

    Only for results whose size is fixed by a lookup (regions, colours, correlation
    pairs): the window has no partition key, so all rows meet in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` for results of any size.

    The rows are range-partitioned and sorted, and each is tagged with its partition and
    its place there; that tagged table is written once (under the checkpoint folder), so
    the per-partition counts and the rows come from the same data even if an executor is
    lost. Each row's number is its place plus the row count of the partitions before it (a
    table with one row per partition). ``order`` must be a total order (unique keys), or
    equal keys get arbitrary numbers.
    """
    from motorlens.session import materialize

    ranked = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "row_numbers",
    )
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        ranked.join(offsets, "_part")
        .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_row", "_size", "_first", "_before")
    )
