"""One summary of the sales records that serves every report on units, revenue and prices.

A cell is a combination of year, model and the five dimension ids. Its figures are sums, counts
and extremes, which add up over any selection of cells, so reports read this table instead of
the sales records; its size follows the number of combinations, not the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.schema import DIMENSIONS, REVENUE_TYPE

CELL_KEYS: tuple[str, ...] = ("year", "model", *(d.foreign_key for d in DIMENSIONS.values()))


def report_cells(sales: DataFrame) -> DataFrame:
    """Exact sums, counts and price extremes per cell. Null keys form cells of their own."""
    total = lambda value, dtype: F.coalesce(F.sum(value), F.lit(0)).cast(dtype)
    price = F.col("price_usd")
    return sales.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("sales_volume").alias("volume_count"),
        total("sales_volume", "bigint").alias("volume"),
        total(X.revenue_of(), REVENUE_TYPE).alias("revenue"),
        F.count(price).alias("price_count"),
        total(price, REVENUE_TYPE).alias("price_sum"),
        total((price * price).cast("decimal(38,4)"), "decimal(38,4)").alias("price_squares"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORT_CELLS_SQL = """
SELECT year, model, region_id, color_id, fuel_type_id, transmission_id, sales_class_id, count(*) AS records,
       count(sales_volume) AS volume_count, coalesce(sum(sales_volume), 0)::BIGINT AS volume,
       coalesce(sum(price_usd * sales_volume), 0)::DECIMAL(38,2) AS revenue,
       count(price_usd) AS price_count, coalesce(sum(price_usd), 0)::DECIMAL(38,2) AS price_sum,
       coalesce(sum(price_usd::DECIMAL(19,2) * price_usd::DECIMAL(19,2)), 0)::DECIMAL(38,4) AS price_squares,
       min(price_usd) AS min_price, max(price_usd) AS max_price
FROM car_sales
GROUP BY ALL
"""
