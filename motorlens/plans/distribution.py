"""Unit-price distribution per model: box plots, outliers and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorlens.operators.quantiles import approx_quantiles, exact_quantiles
from motorlens.operators.stats import box_outliers, box_summary
from motorlens.plans.common import SELECTED_SALES_SQL

QUANTILE_LEVELS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def model_price_distribution(sel: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of unit price per model, all years pooled."""
    return box_summary(sel, ["model"], "price_usd").select(
        "model", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def model_price_outliers(sel: DataFrame) -> DataFrame:
    """Records priced outside their model's 1.5 x IQR fences, with the fences."""
    return box_outliers(sel, ["model"], "price_usd")


def price_quantiles(sel: DataFrame) -> DataFrame:
    """Exact interpolated unit-price quantiles per model."""
    q = exact_quantiles(sel, "price_usd", QUANTILE_LEVELS, ["model"])
    return q.select("model", *QUANTILE_LEVELS)


def approx_price_quantiles(sel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Unit-price quantiles per model from a bounded-memory sketch (rank error <= n / accuracy)."""
    return approx_quantiles(sel, "price_usd", QUANTILE_LEVELS, ["model"], accuracy).select("model", *QUANTILE_LEVELS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRICE_QUANTILES_SQL = SELECTED_SALES_SQL + """
SELECT model,
       quantile_cont(price_usd::DOUBLE, 0.01) AS p01, quantile_cont(price_usd::DOUBLE, 0.25) AS p25,
       quantile_cont(price_usd::DOUBLE, 0.5) AS p50, quantile_cont(price_usd::DOUBLE, 0.75) AS p75,
       quantile_cont(price_usd::DOUBLE, 0.99) AS p99
FROM selected WHERE price_usd IS NOT NULL GROUP BY model
"""

_FENCES_SQL = SELECTED_SALES_SQL + """
, quartiles AS (
    SELECT model, quantile_cont(price_usd::DOUBLE, 0.25) AS q1, quantile_cont(price_usd::DOUBLE, 0.5) AS median,
           quantile_cont(price_usd::DOUBLE, 0.75) AS q3
    FROM selected WHERE price_usd IS NOT NULL GROUP BY model
)
, fences AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles
)
"""

MODEL_PRICE_DISTRIBUTION_SQL = _FENCES_SQL + """
SELECT f.model, q1, median, q3,
       min(s.price_usd::DOUBLE) FILTER (WHERE s.price_usd::DOUBLE >= lower_fence AND s.price_usd::DOUBLE <= upper_fence)
         AS whisker_low,
       max(s.price_usd::DOUBLE) FILTER (WHERE s.price_usd::DOUBLE >= lower_fence AND s.price_usd::DOUBLE <= upper_fence)
         AS whisker_high,
       count(*) FILTER (WHERE s.price_usd::DOUBLE < lower_fence OR s.price_usd::DOUBLE > upper_fence)::BIGINT AS outliers
FROM fences f JOIN selected s ON s.model = f.model AND s.price_usd IS NOT NULL
GROUP BY f.model, q1, median, q3
"""

MODEL_PRICE_OUTLIERS_SQL = _FENCES_SQL + """
SELECT s.*, f.lower_fence, f.upper_fence
FROM selected s JOIN fences f ON s.model = f.model
WHERE s.price_usd::DOUBLE < f.lower_fence OR s.price_usd::DOUBLE > f.upper_fence
"""
