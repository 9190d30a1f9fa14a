"""A clean copy of the sales records: one spelling per model, each record once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.schema import SALES_COLUMNS

RECORD_COLUMNS: tuple[str, ...] = SALES_COLUMNS[:-1]  # all but loaded_at


def spelling_key(model: Column) -> Column:
    """What all spellings of a model share: letters in one case, and one space for every run
    of white space between words."""
    return F.lower(F.trim(F.regexp_replace(model, r"[\s\u0085\p{Z}]+", " ")))


def common_spellings(models: DataFrame) -> DataFrame:
    """(model, spelling) for every model string: the most frequent spelling of its model, ties
    to the first in code-point order. Counts combine before they move, so a model that holds a
    large share of all rows costs one row per task."""
    counts = models.groupBy("model").agg(F.count(F.lit(1)).alias("n")).withColumn("_key", spelling_key(F.col("model")))
    chosen = counts.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "model")).alias("_first"))
    return counts.join(chosen, counts["_key"].eqNullSafe(chosen["_key"])).select("model", F.col("_first.model").alias("spelling"))


def with_common_spelling(records: DataFrame) -> DataFrame:
    """The records with each model in its most frequent spelling; null models stay null."""
    spellings = common_spellings(records.select("model")).withColumnRenamed("model", "_model")
    named = records.join(spellings, records["model"] == spellings["_model"], "left")
    return named.withColumn("model", F.col("spelling")).select(*records.columns)


def clean_sales(sales: DataFrame) -> DataFrame:
    """One row per record, with the time of its latest export and the number of its exports.

    Rows that agree in every column but ``loaded_at``, after the models got one spelling each,
    are exports of one record; nulls equal nulls and NaN equals NaN. Nothing else is repaired.
    """
    return with_common_spelling(sales).groupBy(*RECORD_COLUMNS).agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("exports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_SALES_SQL = r"""
WITH counts AS (
    SELECT model, lower(trim(regexp_replace(model, '\s+', ' ', 'g'))) AS key, count(*) AS n FROM car_sales GROUP BY model
)
, spellings AS (
    SELECT model, first_value(model) OVER (PARTITION BY key ORDER BY n DESC, model) AS spelling FROM counts
)
SELECT p.spelling AS model, year, region_id, color_id, fuel_type_id, transmission_id, sales_class_id, engine_size_l,
       mileage_km, price_usd, sales_volume, max(loaded_at) AS loaded_at, count(*) AS exports
FROM car_sales s JOIN spellings p ON s.model IS NOT DISTINCT FROM p.model
GROUP BY ALL
"""
