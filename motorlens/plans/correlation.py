"""The correlation study: cleaning, sequential trimming, the matrix and its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.filters import select_finite_rows
from motorlens.operators.quantiles import trim_quantiles
from motorlens.operators.stats import INSIGHT_RULES
from motorlens.operators.stats import (
    box_summary,
    correlation_insights as tag_insights,
    correlation_matrix,
    correlation_summary as summarize_pairs,
    assign_bins,
    bin_bounds,
    bin_edges,
    least_squares,
    linear_trend,
    pair_correlation,
    significant_correlations as significant_pairs,
)
from motorlens.plans.common import SELECTED_SALES_SQL

# The study's variables in their fixed order, which also orders pairs.
STUDY_COLUMNS: tuple[str, ...] = ("price_usd", "sales_volume", "engine_size_l", "mileage_km", "year")

# Display names of the study's variables: their source headers with underscores as spaces.
DISPLAY_NAMES: dict[str, str] = {
    "price_usd": "Price_USD",
    "sales_volume": "Sales_Volume",
    "engine_size_l": "Engine_Size_L",
    "mileage_km": "Mileage_KM",
    "year": "Year",
}


def correlation_input(sel: DataFrame) -> DataFrame:
    """Finite rows of the five study columns, mileage tails removed, then price tails
    removed over the survivors (the order matters).

    Only each trim's bounds are written, one row; the survivors are the source's rows
    filtered by them.
    """
    df = sel.withColumn("price_usd", F.col("price_usd").cast("double"))
    clean = select_finite_rows(df, list(STUDY_COLUMNS))
    return trim_quantiles(trim_quantiles(clean, "mileage_km"), "price_usd")


def sales_correlations(points: DataFrame) -> DataFrame:
    """The 25 Pearson cells over the study rows; empty with at most 2 rows."""
    return correlation_matrix(points, STUDY_COLUMNS, min_rows=3)


def significant_correlations(points: DataFrame) -> DataFrame:
    return significant_pairs(sales_correlations(points), STUDY_COLUMNS)


def correlation_summary(points: DataFrame) -> DataFrame:
    return summarize_pairs(significant_correlations(points))


def correlation_insights(points: DataFrame) -> DataFrame:
    return tag_insights(significant_correlations(points))


def correlation_table(points: DataFrame) -> DataFrame:
    """The significant pairs as display text."""
    pairs = significant_correlations(points)
    names = F.create_map(*[F.lit(x) for kv in DISPLAY_NAMES.items() for x in kv])
    return pairs.select(
        X.humanize_name(names[F.col("var_1")]).alias("label_1"),
        X.humanize_name(names[F.col("var_2")]).alias("label_2"),
        X.format_fixed("r", 3).alias("r_text"),
        "strength",
        "direction",
        "position",
    )


def price_mileage_points(points: DataFrame) -> DataFrame:
    return points.select("mileage_km", "price_usd")


def price_mileage_correlation(points: DataFrame) -> DataFrame:
    return pair_correlation(points, "price_usd", "mileage_km")


def price_mileage_trend(points: DataFrame) -> DataFrame:
    return linear_trend(points, "mileage_km", "price_usd")


def price_drivers(points: DataFrame) -> DataFrame:
    """How far each of the study's other variables moves the price while the rest stay."""
    return least_squares(points, STUDY_COLUMNS[0], STUDY_COLUMNS[1:])


def price_by_mileage_band(points: DataFrame) -> DataFrame:
    """Price box figures in each of five equal-width mileage bands."""
    pts = points.select("mileage_km", "price_usd")
    edges = bin_edges(pts, "mileage_km", 5)
    banded = assign_bins(pts, "mileage_km", 5, edges).select("bin", "price_usd")
    boxes = box_summary(banded, ["bin"], "price_usd")
    return boxes.join(bin_bounds(edges, 5), "bin", "inner").select(
        "bin", "lower", "upper", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

STUDY_POINTS_CTE_SQL = SELECTED_SALES_SQL + """
, clean AS (
    SELECT price_usd::DOUBLE AS price_usd, sales_volume, engine_size_l, mileage_km, year FROM selected
    WHERE price_usd IS NOT NULL AND sales_volume IS NOT NULL AND isfinite(engine_size_l)
      AND mileage_km IS NOT NULL AND year IS NOT NULL
)
, mileage_bounds AS (
    SELECT quantile_cont(mileage_km::DOUBLE, 0.01) AS lo, quantile_cont(mileage_km::DOUBLE, 0.99) AS hi FROM clean
)
, by_mileage AS (
    SELECT c.* FROM clean c, mileage_bounds b WHERE c.mileage_km::DOUBLE BETWEEN b.lo AND b.hi
)
, price_bounds AS (
    SELECT quantile_cont(price_usd, 0.01) AS lo, quantile_cont(price_usd, 0.99) AS hi FROM by_mileage
)
, points AS (
    SELECT m.* FROM by_mileage m, price_bounds b WHERE m.price_usd BETWEEN b.lo AND b.hi
)
"""

CORRELATION_INPUT_SQL = STUDY_POINTS_CTE_SQL + "SELECT * FROM points"


def _cell_sql(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN stddev_samp({a}::DOUBLE) > 0 THEN 1.0::DOUBLE END"
    else:
        r = (
            f"covar_samp({a}::DOUBLE, {b}::DOUBLE) / "
            f"nullif(stddev_samp({a}::DOUBLE) * stddev_samp({b}::DOUBLE), 0)"
        )
    return f"SELECT '{a}' AS var_1, '{b}' AS var_2, {r} AS r FROM points HAVING count(*) > 2"


SALES_CORRELATIONS_SQL = STUDY_POINTS_CTE_SQL + "\nUNION ALL\n".join(
    _cell_sql(a, b) for a in STUDY_COLUMNS for b in STUDY_COLUMNS
)

_ORDER_SQL = "CASE {c} " + " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(STUDY_COLUMNS)) + " END"

SIGNIFICANT_CORRELATIONS_SQL = f"""
WITH m AS ({SALES_CORRELATIONS_SQL})
SELECT var_1, var_2, r,
       CASE WHEN abs(r) >= 0.7 THEN 'strong' ELSE 'moderate' END AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction,
       (row_number() OVER (ORDER BY abs(r) DESC, {_ORDER_SQL.format(c="var_1")}, {_ORDER_SQL.format(c="var_2")}))::INTEGER
         AS position
FROM m
WHERE {_ORDER_SQL.format(c="var_1")} < {_ORDER_SQL.format(c="var_2")} AND r IS NOT NULL AND abs(r) >= 0.3
"""

CORRELATION_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS pairs, avg(abs(r)) AS mean_abs_r, max(abs(r)) AS max_abs_r
FROM ({SIGNIFICANT_CORRELATIONS_SQL}) HAVING count(*) > 0
"""


def _insights_sql() -> str:
    cases = []
    for a, b, pos, neg in INSIGHT_RULES:
        match = f"((var_1 = '{a}' AND var_2 = '{b}') OR (var_1 = '{b}' AND var_2 = '{a}'))"
        p = f"'{pos}'" if pos else "NULL"
        n = f"'{neg}'" if neg else "NULL"
        cases.append(f"WHEN {match} THEN CASE WHEN r > 0 THEN {p} ELSE {n} END")
    tag = "CASE " + " ".join(cases) + " END"
    return f"""
SELECT var_1, var_2, r, insight FROM (
    SELECT var_1, var_2, r, {tag} AS insight FROM ({SIGNIFICANT_CORRELATIONS_SQL})
) WHERE insight IS NOT NULL
"""


CORRELATION_INSIGHTS_SQL = _insights_sql()

_LABEL_SQL = "CASE {c} " + " ".join(
    f"WHEN '{n}' THEN '{h.replace('_', ' ')}'" for n, h in DISPLAY_NAMES.items()
) + " END"

CORRELATION_TABLE_SQL = f"""
SELECT {_LABEL_SQL.format(c="var_1")} AS label_1, {_LABEL_SQL.format(c="var_2")} AS label_2,
       printf('%.3f', r) AS r_text, strength, direction, position
FROM ({SIGNIFICANT_CORRELATIONS_SQL})
"""

PRICE_MILEAGE_POINTS_SQL = STUDY_POINTS_CTE_SQL + "SELECT mileage_km, price_usd FROM points"

PRICE_MILEAGE_CORRELATION_SQL = STUDY_POINTS_CTE_SQL + """
SELECT n, r, abs(r) >= 0.3 AS significant FROM (
    SELECT count(*)::BIGINT AS n,
           covar_samp(price_usd, mileage_km::DOUBLE)
             / nullif(stddev_samp(price_usd) * stddev_samp(mileage_km::DOUBLE), 0) AS r
    FROM points
)
"""

PRICE_MILEAGE_TREND_SQL = STUDY_POINTS_CTE_SQL + """
, fit AS (
    SELECT count(*)::BIGINT AS n,
           CASE WHEN var_pop(mileage_km::DOUBLE) > 0
                THEN covar_pop(mileage_km::DOUBLE, price_usd) / var_pop(mileage_km::DOUBLE) END AS slope,
           avg(mileage_km::DOUBLE) AS mx, avg(price_usd) AS my, min(mileage_km) AS x_min, max(mileage_km) AS x_max
    FROM points
)
SELECT n, slope, my - slope * mx AS intercept, x_min, x_max,
       (my - slope * mx) + slope * x_min::DOUBLE AS y_at_min, (my - slope * mx) + slope * x_max::DOUBLE AS y_at_max
FROM fit
"""

PRICE_BY_MILEAGE_BAND_SQL = STUDY_POINTS_CTE_SQL + """
, span AS (
    SELECT min(mileage_km)::DOUBLE AS lo, max(mileage_km)::DOUBLE AS hi FROM points HAVING count(*) > 0
)
, padded AS (
    SELECT CASE WHEN lo = hi THEN lo - (CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END) ELSE lo END AS a,
           CASE WHEN lo = hi THEN hi + (CASE WHEN hi = 0 THEN 0.001 ELSE abs(hi) * 0.001 END) ELSE hi END AS b,
           lo = hi AS const
    FROM span
)
, edges AS (
    SELECT CASE WHEN const THEN a ELSE a - (b - a) * 0.001 END AS e0,
           a + 1.0 * ((b - a) / 5) AS e1, a + 2.0 * ((b - a) / 5) AS e2,
           a + 3.0 * ((b - a) / 5) AS e3, a + 4.0 * ((b - a) / 5) AS e4, b AS e5
    FROM padded
)
, banded AS (
    SELECT p.price_usd, x.bin,
           CASE x.bin WHEN 1 THEN e0 WHEN 2 THEN e1 WHEN 3 THEN e2 WHEN 4 THEN e3 ELSE e4 END AS lower,
           CASE x.bin WHEN 1 THEN e1 WHEN 2 THEN e2 WHEN 3 THEN e3 WHEN 4 THEN e4 ELSE e5 END AS upper
    FROM points p, edges,
         LATERAL (SELECT (1 + (p.mileage_km::DOUBLE > e1)::INT + (p.mileage_km::DOUBLE > e2)::INT
                          + (p.mileage_km::DOUBLE > e3)::INT + (p.mileage_km::DOUBLE > e4)::INT)::INTEGER AS bin) x
)
, boxes AS (
    SELECT bin, lower, upper, quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS median,
           quantile_cont(price_usd, 0.75) AS q3
    FROM banded GROUP BY bin, lower, upper
)
SELECT b.bin, b.lower, b.upper, b.q1, b.median, b.q3,
       min(price_usd) FILTER (WHERE price_usd BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(price_usd) FILTER (WHERE price_usd BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE price_usd < q1 - 1.5 * (q3 - q1) OR price_usd > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM boxes b JOIN banded d ON d.bin = b.bin
GROUP BY b.bin, b.lower, b.upper, b.q1, b.median, b.q3
"""
