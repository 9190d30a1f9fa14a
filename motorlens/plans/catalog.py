"""Data-side jobs around the dashboard: lookups catalog, raw view, quality profile,
year span, model picker options, the filtered rows and headline totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.operators.aggregates import table_totals
from motorlens.operators.joins import denormalize
from motorlens.operators.ranking import number_rows
from motorlens.operators.sets import union_domain
from motorlens.schema import DIMENSIONS, SALES_FIELDS
from motorlens.plans.common import SELECTED_SALES_SQL
from motorlens.sources.tables import SalesTables, read_table


def dimension_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five label-first lookups as one ``(dimension, id, label)`` catalog.

    A lookup in which an id or a label repeats makes the query fail when it runs (the
    check is part of the plan, not a separate pass).
    """
    parts = None
    for name, dim in DIMENSIONS.items():
        t = read_table(spark, data_dir, dim.table)
        part = t.select(
            F.lit(name).alias("dimension"), F.col("id").cast("int").alias("id"), F.col(name).cast("string").alias("label")
        )
        parts = part if parts is None else parts.unionByName(part)
    by_id = Window.partitionBy("dimension", "id")
    by_label = Window.partitionBy("dimension", "label")
    checked = parts.withColumn(
        "_dups",
        F.greatest(F.count(F.lit(1)).over(by_id), F.count(F.lit(1)).over(by_label)),
    )
    repeated = F.raise_error(F.concat(F.lit("lookup "), F.col("dimension"), F.lit(" repeats an id or a label")))
    # In a filter, so that a count or a narrower select fails too.
    checked = checked.where(F.when(F.col("_dups") > 1, repeated.cast("boolean")).otherwise(F.lit(True)))
    return checked.select("dimension", "id", "label")


def denormalized_sales(tables: SalesTables) -> DataFrame:
    """Every sales record, unfiltered, with its five dimension labels beside the ids."""
    return denormalize(tables.sales, tables.lookups)


def sales_quality_profile(tables: SalesTables) -> DataFrame:
    """Per sales column: rows, nulls, NaNs, infinities and orphan ids, in one pass.

    Orphans are non-null ids that no lookup row has; each lookup is a broadcast left join.
    """
    labelled = denormalize(tables.sales, tables.lookups)
    fk_to_dim = {dim.foreign_key: name for name, dim in DIMENSIONS.items()}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, dtype in SALES_FIELDS:
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"))
        if dtype.typeName() == "double":
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"{name}__nans"))
            aggs.append(F.count(F.when(F.abs(c) == F.lit(float("inf")), 1)).alias(f"{name}__infinities"))
        if name in fk_to_dim:
            aggs.append(F.count(F.when(c.isNotNull() & F.col(fk_to_dim[name]).isNull(), 1)).alias(f"{name}__orphans"))
    totals = labelled.agg(*aggs)

    def measure(name: str, kind: str):
        col = f"{name}__{kind}"
        return F.col(col).cast("bigint") if col in totals.columns else F.lit(0).cast("bigint")

    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            measure(name, "nulls").alias("nulls"),
            measure(name, "nans").alias("nans"),
            measure(name, "infinities").alias("infinities"),
            measure(name, "orphans").alias("orphans"),
        )
        for name, _ in SALES_FIELDS
    ]
    return totals.select(F.inline(F.array(*cells)))


def year_span(tables: SalesTables) -> DataFrame:
    """The first and last non-null sales year over all records."""
    return tables.sales.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def stock_pieces(views: DataFrame) -> DataFrame:
    """Every model named by a saved view: ``stocks`` split at each comma, pieces exact."""
    return views.where(F.col("stocks").isNotNull()).select(
        F.explode(F.split(F.col("stocks"), ",", -1)).alias("model")
    )


def model_options(tables: SalesTables, views: DataFrame) -> DataFrame:
    """The model picker's options: distinct sales models united with the models saved
    views ask for, numbered in code-point order, flagged when they occur in the sales."""
    domain = union_domain(tables.sales, "model", stock_pieces(views))
    options = domain.select(F.col("value").alias("model"), F.col("in_source").alias("in_sales"))
    return number_rows(options, [F.col("model").asc()]).select("model", "in_sales", "position")


def selection_totals(sel: DataFrame) -> DataFrame:
    """Rows, units, revenue and mean price of a selection; one row even when empty."""
    return table_totals(sel)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIMENSION_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, id::INTEGER AS id, {name}::VARCHAR AS label FROM {dim.table}"
    for name, dim in DIMENSIONS.items()
)

DENORMALIZED_SALES_SQL = (
    "SELECT s.*, "
    + ", ".join(f"{name}_t.{name} AS {name}" for name in DIMENSIONS)
    + " FROM car_sales s "
    + " ".join(
        f"LEFT JOIN {dim.table} {name}_t ON s.{dim.foreign_key} = {name}_t.id" for name, dim in DIMENSIONS.items()
    )
)


def _profile_sql() -> str:
    fk_to_table = {dim.foreign_key: dim.table for dim in DIMENSIONS.values()}
    parts = []
    for name, dtype in SALES_FIELDS:
        is_double = dtype.typeName() == "double"
        nans = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0"
        infs = f"count(*) FILTER (WHERE isinf({name}))" if is_double else "0"
        orphans = (
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT id FROM {fk_to_table[name]}))"
            if name in fk_to_table
            else "0"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, ({nans})::BIGINT AS nans, "
            f"({infs})::BIGINT AS infinities, ({orphans})::BIGINT AS orphans FROM car_sales"
        )
    return "\nUNION ALL\n".join(parts)


SALES_QUALITY_PROFILE_SQL = _profile_sql()

YEAR_SPAN_SQL = "SELECT min(year) AS min_year, max(year) AS max_year FROM car_sales"

MODEL_OPTIONS_SQL = """
WITH options AS (
    SELECT model, true AS in_sales FROM car_sales
    UNION ALL
    SELECT unnest(string_split(stocks, ',')) AS model, false AS in_sales FROM saved_views WHERE stocks IS NOT NULL
)
SELECT model, bool_or(in_sales) AS in_sales, (row_number() OVER (ORDER BY model COLLATE C))::INTEGER AS position
FROM options GROUP BY model
"""

SELECTION_TOTALS_SQL = SELECTED_SALES_SQL + """
SELECT count(*)::BIGINT AS rows, coalesce(sum(sales_volume), 0)::BIGINT AS volume,
       coalesce(sum(price_usd * sales_volume), 0)::DECIMAL(38,2) AS revenue,
       sum(price_usd)::DOUBLE / nullif(count(price_usd), 0)::DOUBLE AS avg_price
FROM selected
"""
