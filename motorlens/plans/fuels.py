"""Fuel-type breakdown: units, prices, shares, growth and the premium segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.ranking import argmax_rows
from motorlens.operators.windows import period_growth, period_rates, share_of_total
from motorlens.plans.common import SELECTED_SALES_SQL, labelled, labelled_sql, only_labelled
from motorlens.sources.tables import SalesTables


def fuel_metrics(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Per fuel: units, whole-dollar mean price and the number of years present."""
    return only_labelled(sel, tables, "fuel_type").groupBy("fuel_type").agg(
        X.volume_sum().alias("volume"),
        X.round_half_even(X.mean_price(), 0).alias("avg_price"),
        F.count_distinct("year").cast("bigint").alias("years_present"),
    )


def fuel_volume_trend(sel: DataFrame, tables: SalesTables) -> DataFrame:
    return only_labelled(sel, tables, "fuel_type").groupBy("year", "fuel_type").agg(X.volume_sum().alias("volume"))


def fuel_price_trend(sel: DataFrame, tables: SalesTables) -> DataFrame:
    return only_labelled(sel, tables, "fuel_type").groupBy("year", "fuel_type").agg(X.mean_price().alias("avg_price"))


def fuel_price_volume(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Mean price paired with units per (year, fuel), for the price-against-units view."""
    return only_labelled(sel, tables, "fuel_type").groupBy("year", "fuel_type").agg(
        X.mean_price().alias("avg_price"), X.volume_sum().alias("volume")
    )


def fuel_share(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Units and share of units per fuel (1 decimal); unlabelled rows are outside the total."""
    per_fuel = only_labelled(sel, tables, "fuel_type").groupBy("fuel_type").agg(X.volume_sum().alias("volume"))
    return share_of_total(per_fuel, "volume", digits=1)


def fuel_growth(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Growth of units and of mean price per fuel from the year before the latest to it.

    The latest year is taken over all selected rows, labelled or not. The result is empty
    unless labelled rows exist in both years; a fuel missing either year, a null value or a
    zero base gives a null rate.
    """
    return period_growth(
        labelled(sel, tables, "fuel_type"),
        "fuel_type",
        "year",
        {"volume_growth_pct": ("sum", "sales_volume"), "price_growth_pct": ("mean", "price_usd")},
    )


def fuel_leaders(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The largest fuel with its share, and the fastest-growing fuel with its rate."""
    growth = {"growth_pct": ("sum", "sales_volume")}
    fuels = period_rates(labelled(sel, tables, "fuel_type"), "fuel_type", "year", growth, totals=["sales_volume"])
    shares = share_of_total(fuels, "sales_volume", digits=1)
    leaders = argmax_rows(shares, [("largest", "sales_volume"), ("fastest_growing", "growth_pct")], ["fuel_type"])
    value = F.when(F.col("role") == "largest", F.col("share_pct")).otherwise(F.col("growth_pct"))
    return leaders.select("role", "fuel_type", value.alias("value"))


def fuel_premium_segment(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The overall mean unit price and how many fuels have a record priced above it.

    Rows without a fuel label together count as one more fuel when any is above.
    """
    avg_price = sel.agg(X.mean_price()).scalar()
    above = labelled(sel, tables, "fuel_type").where(F.col("price_usd").cast("double") > avg_price)
    counted = above.agg(
        (
            F.count_distinct("fuel_type")
            + F.coalesce(F.max(F.when(F.col("fuel_type").isNull(), F.lit(1))), F.lit(0))
        ).cast("bigint").alias("premium_fuels")
    )
    return counted.select(avg_price.alias("avg_price"), "premium_fuels")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MEAN = "(sum(price_usd)::DOUBLE / count(price_usd)::DOUBLE)"
_VOLUME = "coalesce(sum(sales_volume), 0)::BIGINT"


def _round_sql(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


_FUEL = SELECTED_SALES_SQL + labelled_sql("fuel_type")

FUEL_METRICS_SQL = _FUEL + f"""
SELECT fuel_type, {_VOLUME} AS volume, {_round_sql(_MEAN, 0)} AS avg_price,
       count(DISTINCT year)::BIGINT AS years_present
FROM labelled GROUP BY fuel_type
"""

FUEL_VOLUME_TREND_SQL = _FUEL + f"SELECT year, fuel_type, {_VOLUME} AS volume FROM labelled GROUP BY year, fuel_type"

FUEL_PRICE_TREND_SQL = _FUEL + f"SELECT year, fuel_type, {_MEAN} AS avg_price FROM labelled GROUP BY year, fuel_type"

FUEL_PRICE_VOLUME_SQL = _FUEL + f"""
SELECT year, fuel_type, {_MEAN} AS avg_price, {_VOLUME} AS volume FROM labelled GROUP BY year, fuel_type
"""

FUEL_SHARE_SQL = _FUEL + f"""
SELECT fuel_type, volume,
       {_round_sql("volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (), 0)::DOUBLE", 1)} AS share_pct
FROM (SELECT fuel_type, {_VOLUME} AS volume FROM labelled GROUP BY fuel_type)
"""

FUEL_GROWTH_SQL = _FUEL + f"""
, latest AS (SELECT max(year) AS y FROM selected)
, per_fuel AS (
    SELECT fuel_type,
           count(*) FILTER (WHERE year = (SELECT y FROM latest)) AS rows_latest,
           count(*) FILTER (WHERE year = (SELECT y FROM latest) - 1) AS rows_prev,
           coalesce(sum(sales_volume) FILTER (WHERE year = (SELECT y FROM latest)), 0)::DOUBLE AS vol_latest,
           coalesce(sum(sales_volume) FILTER (WHERE year = (SELECT y FROM latest) - 1), 0)::DOUBLE AS vol_prev,
           (sum(price_usd) FILTER (WHERE year = (SELECT y FROM latest)))::DOUBLE
             / (count(price_usd) FILTER (WHERE year = (SELECT y FROM latest)))::DOUBLE AS price_latest,
           (sum(price_usd) FILTER (WHERE year = (SELECT y FROM latest) - 1))::DOUBLE
             / (count(price_usd) FILTER (WHERE year = (SELECT y FROM latest) - 1))::DOUBLE AS price_prev
    FROM labelled
    WHERE year IN ((SELECT y FROM latest), (SELECT y FROM latest) - 1)
    GROUP BY fuel_type
)
SELECT fuel_type,
       CASE WHEN rows_latest > 0 AND rows_prev > 0
            THEN {_round_sql("(vol_latest - vol_prev) / nullif(vol_prev, 0) * 100.0", 1)} END AS volume_growth_pct,
       CASE WHEN rows_latest > 0 AND rows_prev > 0
            THEN {_round_sql("(price_latest - price_prev) / nullif(price_prev, 0) * 100.0", 1)} END AS price_growth_pct
FROM per_fuel
WHERE (SELECT sum(rows_latest) FROM per_fuel) > 0 AND (SELECT sum(rows_prev) FROM per_fuel) > 0
"""

FUEL_LEADERS_SQL = f"""
WITH share AS ({FUEL_SHARE_SQL}), growth AS ({FUEL_GROWTH_SQL})
SELECT * FROM (SELECT 'largest' AS role, fuel_type, share_pct AS value FROM share
               ORDER BY volume DESC, fuel_type LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'fastest_growing' AS role, fuel_type, volume_growth_pct AS value FROM growth
               WHERE volume_growth_pct IS NOT NULL ORDER BY volume_growth_pct DESC, fuel_type LIMIT 1)
"""

FUEL_PREMIUM_SEGMENT_SQL = SELECTED_SALES_SQL + f"""
, overall AS (SELECT {_MEAN} AS avg_price FROM selected)
, above AS (
    SELECT f.fuel_type FROM selected s LEFT JOIN fuel_type_lookup f ON s.fuel_type_id = f.id
    WHERE s.price_usd::DOUBLE > (SELECT avg_price FROM overall)
)
SELECT (SELECT avg_price FROM overall) AS avg_price,
       (count(DISTINCT fuel_type) + CASE WHEN count(*) FILTER (WHERE fuel_type IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT
         AS premium_fuels
FROM above
"""
