"""Regional breakdown: units, prices, spread, model counts and leaders per region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.ranking import argmax_rows, number_small
from motorlens.operators.windows import share_of_total
from motorlens.plans.common import SELECTED_SALES_SQL, labelled_sql, only_labelled
from motorlens.sources.tables import SalesTables


def region_volume(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Units and mean unit price per region label, numbered by units descending.

    The result has at most one row per lookup row, so numbering it in one window is cheap.
    """
    per_region = only_labelled(sel, tables, "region").groupBy("region").agg(
        X.volume_sum().alias("volume"), X.mean_price().alias("avg_price")
    )
    return number_small(per_region, [F.col("volume").desc(), F.col("region").asc()])


def region_table(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The region volume table as display text."""
    rv = region_volume(sel, tables)
    return rv.select(
        "region",
        X.format_grouped("volume").alias("volume"),
        X.format_dollars_double("avg_price").alias("avg_price"),
        "position",
    )


def region_summary(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Per region: units, mean units, mean price, price spread, model count and share.

    Means and spread are rounded to 2 decimals and the share to 1, half to even.
    """
    per_region = only_labelled(sel, tables, "region").groupBy("region").agg(
        X.volume_sum().alias("volume"),
        X.mean_of("sales_volume").alias("avg_volume"),
        X.mean_price().alias("avg_price"),
        X.price_stddev().alias("price_stddev"),
        F.count_distinct("model").alias("models"),
    )
    with_share = share_of_total(per_region, "volume", "_share")
    return with_share.select(
        "region",
        "volume",
        X.round_half_even("avg_volume", 2).alias("avg_volume"),
        X.round_half_even("avg_price", 2).alias("avg_price"),
        X.round_half_even("price_stddev", 2).alias("price_stddev"),
        F.col("models").cast("bigint").alias("models"),
        X.round_half_even("_share", 1).alias("share_pct"),
    )


def region_leaders(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The regions leading on units, on rounded mean price and on model count."""
    summary = region_summary(sel, tables)
    return argmax_rows(
        summary,
        [("most_volume", "volume"), ("highest_avg_price", "avg_price"), ("most_models", "models")],
        ["region"],
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MEAN = "(sum(price_usd)::DOUBLE / count(price_usd)::DOUBLE)"
_VOLUME = "coalesce(sum(sales_volume), 0)::BIGINT"


def _round_sql(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


REGION_VOLUME_SQL = SELECTED_SALES_SQL + labelled_sql("region") + f"""
SELECT region, volume, avg_price,
       (row_number() OVER (ORDER BY volume DESC, region))::INTEGER AS position
FROM (SELECT region, {_VOLUME} AS volume, {_MEAN} AS avg_price FROM labelled GROUP BY region)
"""

REGION_TABLE_SQL = f"""
SELECT region, format('{{:,}}', volume) AS volume,
       '$' || format('{{:,}}', round_even(avg_price, 0)::BIGINT) AS avg_price, position
FROM ({REGION_VOLUME_SQL})
"""

REGION_SUMMARY_SQL = SELECTED_SALES_SQL + labelled_sql("region") + f"""
, per_region AS (
    SELECT region, {_VOLUME} AS volume, avg(sales_volume::DOUBLE) AS avg_volume, {_MEAN} AS avg_price,
           stddev_samp(price_usd::DOUBLE) AS price_stddev, count(DISTINCT model)::BIGINT AS models
    FROM labelled GROUP BY region
)
SELECT region, volume, {_round_sql("avg_volume", 2)} AS avg_volume, {_round_sql("avg_price", 2)} AS avg_price,
       {_round_sql("price_stddev", 2)} AS price_stddev, models,
       {_round_sql("volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (), 0)::DOUBLE", 1)} AS share_pct
FROM per_region
"""

REGION_LEADERS_SQL = f"""
WITH s AS ({REGION_SUMMARY_SQL})
SELECT * FROM (SELECT 'most_volume' AS role, * FROM s WHERE volume IS NOT NULL ORDER BY volume DESC, region LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest_avg_price' AS role, * FROM s WHERE avg_price IS NOT NULL
               ORDER BY avg_price DESC, region LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most_models' AS role, * FROM s WHERE models IS NOT NULL ORDER BY models DESC, region LIMIT 1)
"""
