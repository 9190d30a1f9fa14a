"""Model and year reports: trends, KPI table and the KPI cards' extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.ranking import at_largest, extreme_row
from motorlens.operators.windows import share_of_total
from motorlens.plans.common import SELECTED_SALES_SQL


def model_price_trend(sel: DataFrame) -> DataFrame:
    """Mean unit price per (model, year): the price trend chart."""
    return sel.groupBy("model", "year").agg(X.mean_price().alias("avg_price"))


def model_volume_trend(sel: DataFrame) -> DataFrame:
    """Units sold per (model, year): the volume chart."""
    return sel.groupBy("model", "year").agg(X.volume_sum().alias("volume"))


def model_year_summary(sel: DataFrame) -> DataFrame:
    """Records, units, mean price and revenue per (model, year), in one pass."""
    return sel.groupBy("model", "year").agg(
        F.count(F.lit(1)).alias("records"),
        X.volume_sum().alias("volume"),
        X.mean_price().alias("avg_price"),
        X.revenue_sum().alias("revenue"),
    )


def model_kpis(sel: DataFrame) -> DataFrame:
    """Every model's headline figures; the KPI cards pick their extremes from this table.

    share_pct divides by the units of all selected rows, a scalar subquery over this same
    aggregate (no join, no second scan once the exchange is reused).
    """
    per_model = sel.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        X.mean_price().alias("avg_price"),
        X.price_variance().alias("price_variance"),
        X.volume_sum().alias("volume"),
        X.revenue_sum().alias("revenue"),
    )
    total = per_model.agg(F.sum("volume")).scalar()
    return share_of_total(per_model, "volume", total=total).select(
        "model", "records", "avg_price", "price_variance", "volume", "share_pct", "revenue"
    )


def _per_model_price(sel: DataFrame) -> DataFrame:
    return sel.groupBy("model").agg(X.mean_price().alias("avg_price"))


def highest_avg_price_model(sel: DataFrame) -> DataFrame:
    return extreme_row(_per_model_price(sel), "avg_price", True, ["model"])


def lowest_avg_price_model(sel: DataFrame) -> DataFrame:
    return extreme_row(_per_model_price(sel), "avg_price", False, ["model"])


def _per_model_variance(sel: DataFrame) -> DataFrame:
    return sel.groupBy("model").agg(X.price_variance().alias("price_variance"))


def highest_variance_model(sel: DataFrame) -> DataFrame:
    return extreme_row(_per_model_variance(sel), "price_variance", True, ["model"])


def lowest_variance_model(sel: DataFrame) -> DataFrame:
    """Models with a single price have no variance and rank last."""
    return extreme_row(_per_model_variance(sel), "price_variance", False, ["model"])


def top_share_model(sel: DataFrame) -> DataFrame:
    """The model with the largest unrounded share of units, which is the one with most units."""
    per_model = sel.groupBy("model").agg(X.volume_sum().alias("volume"))
    top = per_model.agg(
        at_largest("volume", ["model"], F.struct("model", "volume")).alias("top"), F.sum("volume").alias("total")
    ).where(F.col("top").isNotNull())
    return share_of_total(top.select("top.*", "total"), "volume", total=F.col("total")).select("model", "share_pct")


def _revenue_by(sel: DataFrame, key: str) -> DataFrame:
    return sel.groupBy(key).agg(X.revenue_sum().alias("revenue"))


def highest_revenue_model(sel: DataFrame) -> DataFrame:
    return extreme_row(_revenue_by(sel, "model"), "revenue", True, ["model"])


def lowest_revenue_model(sel: DataFrame) -> DataFrame:
    return extreme_row(_revenue_by(sel, "model"), "revenue", False, ["model"])


def highest_revenue_year(sel: DataFrame) -> DataFrame:
    return extreme_row(_revenue_by(sel, "year"), "revenue", True, ["year"])


def lowest_revenue_year(sel: DataFrame) -> DataFrame:
    return extreme_row(_revenue_by(sel, "year"), "revenue", False, ["year"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MEAN = "(sum(price_usd)::DOUBLE / count(price_usd)::DOUBLE)"
_VOLUME = "coalesce(sum(sales_volume), 0)::BIGINT"
_REVENUE = "coalesce(sum(price_usd * sales_volume), 0)::DECIMAL(38,2)"

MODEL_PRICE_TREND_SQL = SELECTED_SALES_SQL + f"""
SELECT model, year, {_MEAN} AS avg_price FROM selected GROUP BY model, year
"""

MODEL_VOLUME_TREND_SQL = SELECTED_SALES_SQL + f"""
SELECT model, year, {_VOLUME} AS volume FROM selected GROUP BY model, year
"""

MODEL_YEAR_SUMMARY_SQL = SELECTED_SALES_SQL + f"""
SELECT model, year, count(*)::BIGINT AS records, {_VOLUME} AS volume, {_MEAN} AS avg_price,
       {_REVENUE} AS revenue
FROM selected GROUP BY model, year
"""

MODEL_KPIS_SQL = SELECTED_SALES_SQL + f"""
, per_model AS (
    SELECT model, count(*)::BIGINT AS records, {_MEAN} AS avg_price,
           var_samp(price_usd::DOUBLE) AS price_variance, {_VOLUME} AS volume, {_REVENUE} AS revenue
    FROM selected GROUP BY model
)
SELECT model, records, avg_price, price_variance, volume,
       volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (), 0)::DOUBLE AS share_pct, revenue
FROM per_model
"""


def _extreme_sql(measure_sql: str, name: str, key: str, descending: bool) -> str:
    order = "DESC" if descending else "ASC"
    return SELECTED_SALES_SQL + f"""
SELECT {key}, {name} FROM (SELECT {key}, {measure_sql} AS {name} FROM selected GROUP BY {key})
ORDER BY {name} {order} NULLS LAST, {key} LIMIT 1
"""


HIGHEST_AVG_PRICE_MODEL_SQL = _extreme_sql(_MEAN, "avg_price", "model", True)
LOWEST_AVG_PRICE_MODEL_SQL = _extreme_sql(_MEAN, "avg_price", "model", False)
HIGHEST_VARIANCE_MODEL_SQL = _extreme_sql("var_samp(price_usd::DOUBLE)", "price_variance", "model", True)
LOWEST_VARIANCE_MODEL_SQL = _extreme_sql("var_samp(price_usd::DOUBLE)", "price_variance", "model", False)
HIGHEST_REVENUE_MODEL_SQL = _extreme_sql(_REVENUE, "revenue", "model", True)
LOWEST_REVENUE_MODEL_SQL = _extreme_sql(_REVENUE, "revenue", "model", False)
HIGHEST_REVENUE_YEAR_SQL = _extreme_sql(_REVENUE, "revenue", "year", True)
LOWEST_REVENUE_YEAR_SQL = _extreme_sql(_REVENUE, "revenue", "year", False)

TOP_SHARE_MODEL_SQL = f"""
WITH k AS ({MODEL_KPIS_SQL})
SELECT model, share_pct FROM k ORDER BY share_pct DESC NULLS LAST, model LIMIT 1
"""
