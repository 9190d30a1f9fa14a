"""Colour breakdown: metrics, leaders, concentration, price spread and display table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.ranking import argmax_rows, at_largest, number_small
from motorlens.operators.windows import share_of_total
from motorlens.plans.common import SELECTED_SALES_SQL, labelled_sql, only_labelled
from motorlens.sources.tables import SalesTables

METRIC_COLUMNS = (
    "color", "volume", "records", "avg_price", "min_price", "max_price", "share_pct", "revenue", "position",
)


def color_metrics(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Per colour label, in one aggregate: units, non-null unit counts, mean (2 decimals),
    lowest and highest price, share of units (1 decimal) and revenue, numbered by units
    descending then label."""
    per_color = only_labelled(sel, tables, "color").groupBy("color").agg(
        X.volume_sum().alias("volume"),
        F.count("sales_volume").alias("records"),
        X.round_half_even(X.mean_price(), 2).alias("avg_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        X.revenue_sum().alias("revenue"),
    )
    with_share = share_of_total(per_color, "volume", digits=1)
    return number_small(with_share, [F.col("volume").desc(), F.col("color").asc()]).select(*METRIC_COLUMNS)


def color_leaders(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Best seller, top revenue, highest mean price and worst seller, with their metrics."""
    m = color_metrics(sel, tables).withColumn("_last", -F.col("position"))
    out = argmax_rows(
        m,
        [
            ("best_seller", "_last"),
            ("top_revenue", "revenue"),
            ("highest_avg_price", "avg_price"),
            ("worst_seller", "position"),
        ],
        ["position"],
    )
    return out.select("role", *METRIC_COLUMNS)


def color_concentration(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Number of colours, combined share of the top three and the leader with its share."""
    m = color_metrics(sel, tables)
    return m.agg(
        F.count(F.lit(1)).alias("colors"),
        X.round_half_even(F.sum(F.when(F.col("position") <= 3, F.col("share_pct"))), 1).alias("top3_share_pct"),
        F.max(F.when(F.col("position") == 1, F.col("color"))).alias("leader"),
        F.max(F.when(F.col("position") == 1, F.col("share_pct"))).alias("leader_share_pct"),
    ).where(F.col("colors") > 0)


def color_price_spread(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The colour with the highest rounded mean price and the gap to the lowest."""
    return color_metrics(sel, tables).agg(
        at_largest("avg_price", ["position"], F.col("color")).alias("premium_color"),
        (F.max("avg_price") - F.min("avg_price")).alias("spread"),
    ).where(F.col("premium_color").isNotNull())


def color_positioning(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """Whether one colour leads on both units and mean price."""
    leaders = color_metrics(sel, tables).agg(
        F.max(F.when(F.col("position") == 1, F.col("color"))).alias("volume_leader"),
        at_largest("avg_price", ["position"], F.col("color")).alias("price_leader"),
    ).where(F.col("volume_leader").isNotNull())
    same = F.coalesce(F.col("volume_leader") == F.col("price_leader"), F.lit(False))
    return leaders.withColumn("same_leader", same)


def color_table(sel: DataFrame, tables: SalesTables) -> DataFrame:
    """The colour metrics as display text: grouped units, whole-dollar prices and revenue."""
    m = color_metrics(sel, tables)
    return m.select(
        "color",
        X.format_grouped("volume").alias("volume"),
        "records",
        X.format_dollars_double("avg_price").alias("avg_price"),
        X.format_dollars_decimal("min_price").alias("min_price"),
        X.format_dollars_decimal("max_price").alias("max_price"),
        "share_pct",
        X.format_dollars_decimal("revenue").alias("revenue"),
        "position",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _round_sql(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0)"


COLOR_METRICS_SQL = SELECTED_SALES_SQL + labelled_sql("color") + f"""
, per_color AS (
    SELECT color, coalesce(sum(sales_volume), 0)::BIGINT AS volume, count(sales_volume)::BIGINT AS records,
           {_round_sql("sum(price_usd)::DOUBLE / count(price_usd)::DOUBLE", 2)} AS avg_price,
           min(price_usd) AS min_price, max(price_usd) AS max_price,
           coalesce(sum(price_usd * sales_volume), 0)::DECIMAL(38,2) AS revenue
    FROM labelled GROUP BY color
)
SELECT color, volume, records, avg_price, min_price, max_price,
       {_round_sql("volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (), 0)::DOUBLE", 1)} AS share_pct, revenue,
       (row_number() OVER (ORDER BY volume DESC, color))::INTEGER AS position
FROM per_color
"""

COLOR_LEADERS_SQL = f"""
WITH m AS ({COLOR_METRICS_SQL})
SELECT * FROM (SELECT 'best_seller' AS role, * FROM m ORDER BY position LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'top_revenue' AS role, * FROM m ORDER BY revenue DESC, position LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest_avg_price' AS role, * FROM m WHERE avg_price IS NOT NULL
               ORDER BY avg_price DESC, position LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_seller' AS role, * FROM m ORDER BY position DESC LIMIT 1)
"""

COLOR_CONCENTRATION_SQL = f"""
WITH m AS ({COLOR_METRICS_SQL})
SELECT count(*)::BIGINT AS colors, {_round_sql("sum(share_pct) FILTER (WHERE position <= 3)", 1)} AS top3_share_pct,
       max(color) FILTER (WHERE position = 1) AS leader, max(share_pct) FILTER (WHERE position = 1) AS leader_share_pct
FROM m HAVING count(*) > 0
"""

COLOR_PRICE_SPREAD_SQL = f"""
WITH m AS ({COLOR_METRICS_SQL})
SELECT (SELECT color FROM m WHERE avg_price IS NOT NULL ORDER BY avg_price DESC, position LIMIT 1) AS premium_color,
       max(avg_price) - min(avg_price) AS spread
FROM m HAVING count(avg_price) > 0
"""

COLOR_POSITIONING_SQL = f"""
WITH m AS ({COLOR_METRICS_SQL}),
p AS (SELECT color FROM m WHERE avg_price IS NOT NULL ORDER BY avg_price DESC, position LIMIT 1)
SELECT max(color) FILTER (WHERE position = 1) AS volume_leader, (SELECT color FROM p) AS price_leader,
       coalesce(max(color) FILTER (WHERE position = 1) = (SELECT color FROM p), false) AS same_leader
FROM m HAVING count(*) > 0
"""

COLOR_TABLE_SQL = f"""
SELECT color, format('{{:,}}', volume) AS volume, records,
       '$' || format('{{:,}}', round_even(avg_price, 0)::BIGINT) AS avg_price,
       '$' || format('{{:,}}', round_even(min_price, 0)::BIGINT) AS min_price,
       '$' || format('{{:,}}', round_even(max_price, 0)::BIGINT) AS max_price,
       share_pct,
       '$' || format('{{:,}}', round_even(revenue, 0)::HUGEINT) AS revenue,
       position
FROM ({COLOR_METRICS_SQL})
"""
