"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_domain(df: DataFrame, column: str, extra: DataFrame, extra_column: str | None = None) -> DataFrame:
    """Distinct values of ``column`` united with those of ``extra``, with ``in_source``
    telling whether the value occurs in ``df``. One shuffle on the value."""
    a = df.select(F.col(column).alias("value"), F.lit(True).alias("in_source"))
    b = extra.select(F.col(extra_column or column).alias("value"), F.lit(False).alias("in_source"))
    return a.unionByName(b).groupBy("value").agg(F.max("in_source").alias("in_source"))
