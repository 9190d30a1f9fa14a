"""Row filters, projections and the dashboard selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.expressions import is_finite, revenue_of
from motorlens.schema import DIMENSIONS, FILTER_DIMENSIONS, Selection


def filter_in_list(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Keep rows whose value is listed. None keeps every row; an empty list keeps none."""
    if values is None:
        return df
    values = list(dict.fromkeys(values))
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def filter_year_range(df: DataFrame, column: str, lo: int | None, hi: int | None) -> DataFrame:
    """Inclusive range; with no bounds, keep every non-null value. A null year never passes."""
    c = F.col(column)
    if lo is None and hi is None:
        return df.where(c.isNotNull())
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def filter_by_label(
    df: DataFrame, lookup: DataFrame, foreign_key: str, labels: Sequence[str] | None
) -> DataFrame:
    """Semi-join on the ids of the listed labels.

    None selects every label of the lookup (rows with a null or unknown id drop out); an
    empty list applies no filter; unknown labels match nothing.
    """
    if labels is not None and len(labels) == 0:
        return df
    ids = lookup if labels is None else lookup.where(F.col("label").isin(list(labels)))
    key = f"_{foreign_key}_selected"
    ids = ids.select(F.col("id").alias(key))
    return df.join(ids, df[foreign_key] == ids[key], "left_semi")


def filter_sales(sales: DataFrame, lookups: Mapping[str, DataFrame], sel: Selection) -> DataFrame:
    """Apply a dashboard selection: models, the three label filters and the year range.

    The model and year predicates reach the Parquet scan; each label filter is a semi-join
    with a lookup, broadcast because lookups are small.
    """
    df = filter_in_list(sales, "model", sel.models)
    df = filter_year_range(df, "year", sel.year_from, sel.year_to)
    for name in FILTER_DIMENSIONS:
        df = filter_by_label(df, lookups[name], DIMENSIONS[name].foreign_key, sel.labels(name))
    return df


def select_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the columns and drop a row if any of them is null, NaN or infinite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(c)
    return df.select(*columns).where(cond)


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly above the overall mean of ``column`` (a scalar subquery, no join)."""
    mean = df.agg(F.avg(F.col(column).cast("double"))).scalar()
    return df.where(F.col(column).cast("double") > mean)


def filter_latest_periods(df: DataFrame, period: str) -> DataFrame:
    """Rows of the latest period and the one before it (latest - 1)."""
    latest = df.agg(F.max(period)).scalar()
    return df.where(F.col(period).isin(latest, latest - 1))


def derive_revenue(df: DataFrame, price: str = "price_usd", volume: str = "sales_volume") -> DataFrame:
    """Add row-level revenue, price x units."""
    return df.withColumn("revenue", revenue_of(price, volume))


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns: ``{output_name: input_name}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def unpivot_matrix(df: DataFrame, id_column: str, columns: Sequence[str], value_name: str = "value") -> DataFrame:
    """A wide matrix as ``(id_column, var_2, value)`` rows."""
    return df.unpivot(id_column, list(columns), "var_2", value_name)
