"""Small hand-built tables with known answers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from motorlens.schema import SALES_SCHEMA
from motorlens.sources.tables import SalesTables

# Lookups of a small dashboard, each (id, label).
LOOKUPS = {
    "region": [(1, "Asia"), (2, "North America"), (3, "Middle East"), (4, "South America"), (5, "Europe"), (6, "Africa")],
    "color": [(1, "Red"), (2, "Blue"), (3, "Black"), (4, "Silver"), (5, "White"), (6, "Grey")],
    "fuel_type": [(1, "Petrol"), (2, "Hybrid"), (3, "Diesel"), (4, "Electric")],
    "transmission": [(1, "Manual"), (2, "Automatic")],
    "sales_class": [(1, "High"), (2, "Low")],
}

# Seven sales rows; id 99 is an orphan region and fuel.
# (model, year, region, color, fuel, transmission, class, engine, mileage, price, volume)
SEVEN_ROWS = [
    ("A", 2022, 1, 1, 1, 1, 1, 2.0, 10000, "100", 10),
    ("A", 2022, 2, 2, 2, 2, 2, 3.0, 20000, "200", 20),
    ("A", 2023, 1, 1, 1, 1, 1, 2.5, 30000, "300", 15),
    ("B", 2022, 2, 3, 3, 2, 2, 1.5, 40000, "150", 5),
    ("B", 2023, 2, 2, 2, 1, 1, 4.0, 50000, "250", 10),
    ("B", 2023, 1, 3, 4, 2, 2, 3.5, 60000, "200", 30),
    ("C", 2023, 99, 1, 99, 1, 1, 5.0, 70000, "600", 10),
]


def sales_frame(spark: SparkSession, rows) -> DataFrame:
    data = [
        (m, y, r, c, f, t, s, e, mi, None if p is None else Decimal(p), v, None)
        for (m, y, r, c, f, t, s, e, mi, p, v) in rows
    ]
    return spark.createDataFrame(data, SALES_SCHEMA)


def lookup_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, "id int, label string") for name, rows in LOOKUPS.items()}


def tables(spark: SparkSession, rows=SEVEN_ROWS) -> SalesTables:
    return SalesTables(sales_frame(spark, rows), lookup_frames(spark))
