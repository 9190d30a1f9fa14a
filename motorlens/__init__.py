"""Vehicle-sales analytics on Spark.

The package turns a star schema of sales records and five label-first lookups into the
figures behind a sales dashboard: trends, model KPIs, regional, fuel and colour breakdowns,
a correlation study, distribution summaries, per-view batch runs and CSV extract ingestion.
Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL expressions,
so the same code runs on a laptop and on a cluster.
"""

from motorlens.schema import Selection

__all__ = ["Selection"]
