"""Helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.operators.filters import filter_sales
from motorlens.operators.joins import lookup_label
from motorlens.schema import DEFAULT_SELECTION, DIMENSIONS, Selection
from motorlens.sources.tables import SalesTables


def selected(tables: SalesTables, sel: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The sales rows of a selection (the default: every label, the whole year span)."""
    return filter_sales(tables.sales, tables.lookups, sel)


def labelled(df: DataFrame, tables: SalesTables, dimension: str) -> DataFrame:
    """Rows with the label of one dimension; rows without a label form no group later."""
    return lookup_label(df, tables.lookup(dimension), DIMENSIONS[dimension].foreign_key, dimension)


def only_labelled(df: DataFrame, tables: SalesTables, dimension: str) -> DataFrame:
    return labelled(df, tables, dimension).where(F.col(dimension).isNotNull())


# Reference SQL (DuckDB dialect) for the default selection, used as a CTE named
# ``selected`` by the reports' reference queries.
SELECTED_SALES_SQL = """
WITH selected AS (
    SELECT * FROM car_sales
    WHERE year IS NOT NULL
      AND region_id IN (SELECT id FROM region_lookup)
      AND transmission_id IN (SELECT id FROM transmission_lookup)
      AND sales_class_id IN (SELECT id FROM sales_class_lookup)
)
"""


def labelled_sql(dimension: str) -> str:
    """A CTE ``labelled`` of the selected rows with one dimension's label (inner join)."""
    dim = DIMENSIONS[dimension]
    return f"""
, labelled AS (
    SELECT s.*, d.{dimension} FROM selected s JOIN {dim.table} d ON s.{dim.foreign_key} = d.id
)
"""
