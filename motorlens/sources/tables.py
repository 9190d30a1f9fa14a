"""Parquet tables of a sales dataset.

A dataset is a folder holding one Parquet table per name (``car_sales.parquet``,
``region_lookup.parquet`` and so on). Reads are lazy: Catalyst prunes columns and pushes
filters into each scan, so loading a table costs nothing until a query runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.schema import DIMENSIONS, SALES_FIELDS, SALES_SCHEMA

# Declared layouts of the dataset's tables. Reading with a declared schema skips the
# footer-reading job that schema inference would start for every table on every query.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "car_sales": SALES_SCHEMA,
    "saved_views": T.StructType(
        [
            T.StructField("view_id", T.LongType()),
            T.StructField("stocks", T.StringType()),
            T.StructField("regions", T.ArrayType(T.StringType())),
            T.StructField("transmissions", T.ArrayType(T.StringType())),
            T.StructField("sales_classes", T.ArrayType(T.StringType())),
            T.StructField("year_from", T.IntegerType()),
            T.StructField("year_to", T.IntegerType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "sales_extract_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    **{
        dim.table: T.StructType([T.StructField(name, T.StringType()), T.StructField("id", T.IntegerType())])
        for name, dim in DIMENSIONS.items()
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def conform_sales(df: DataFrame) -> DataFrame:
    """Select the sales columns by name and cast them to their declared types.

    Fails with a clear message when a column is missing; extra columns are dropped.
    """
    missing = [n for n, _ in SALES_FIELDS if n not in df.columns]
    if missing:
        raise ValueError(f"sales records lack columns: {missing}")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in SALES_FIELDS])


def normalize_lookup(df: DataFrame, label_column: str) -> DataFrame:
    """A label-first lookup as ``(id int, label string)``, bound by column name."""
    return df.select(F.col("id").cast("int").alias("id"), F.col(label_column).cast("string").alias("label"))


@dataclass
class SalesTables:
    """The sales records and the five lookups of one dataset."""

    sales: DataFrame
    lookups: dict[str, DataFrame]  # dimension name -> (id, label)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SalesTables":
        sales = conform_sales(read_table(spark, data_dir, "car_sales"))
        lookups = {
            name: normalize_lookup(read_table(spark, data_dir, dim.table), name)
            for name, dim in DIMENSIONS.items()
        }
        return cls(sales, lookups)

    def lookup(self, dimension: str) -> DataFrame:
        return self.lookups[dimension]
