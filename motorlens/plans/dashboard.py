"""One full dashboard refresh for a selection."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.plans import catalog, colors, correlation, distribution, fuels, models, regions
from motorlens.plans.common import selected
from motorlens.schema import DEFAULT_SELECTION, Selection
from motorlens.sources.tables import SalesTables


def dashboard_sections(
    tables: SalesTables, sel: Selection = DEFAULT_SELECTION, parallelism: int = 4
) -> dict[str, DataFrame]:
    """Every section of the dashboard for one selection, as DataFrames.

    Sections share nothing but the selection's plan: each scans only the columns it needs,
    which at scale is cheaper than caching the whole selection. Some sections run stages
    while they are built (trims, quantile picks); they are built from ``parallelism``
    threads, so their Spark jobs run side by side in the session.
    """
    rows = selected(tables, sel)
    # With no model picked, the fuel section covers all models; the others stay empty.
    fuel_rows = rows if sel.models != () else selected(tables, replace(sel, models=None))
    study = ThreadPoolExecutor(max_workers=1)
    points_future = study.submit(correlation.correlation_input, rows)
    builders = {
        "selection_totals": lambda: catalog.selection_totals(rows),
        "model_price_trend": lambda: models.model_price_trend(rows),
        "model_volume_trend": lambda: models.model_volume_trend(rows),
        "model_price_distribution": lambda: distribution.model_price_distribution(rows),
        "model_kpis": lambda: models.model_kpis(rows),
        "highest_revenue_year": lambda: models.highest_revenue_year(rows),
        "lowest_revenue_year": lambda: models.lowest_revenue_year(rows),
        "region_summary": lambda: regions.region_summary(rows, tables),
        "region_table": lambda: regions.region_table(rows, tables),
        "fuel_metrics": lambda: fuels.fuel_metrics(fuel_rows, tables),
        "fuel_price_volume": lambda: fuels.fuel_price_volume(fuel_rows, tables),
        "fuel_share": lambda: fuels.fuel_share(fuel_rows, tables),
        "fuel_growth": lambda: fuels.fuel_growth(fuel_rows, tables),
        "fuel_premium_segment": lambda: fuels.fuel_premium_segment(fuel_rows, tables),
        "color_table": lambda: colors.color_table(rows, tables),
        "color_concentration": lambda: colors.color_concentration(rows, tables),
        "color_positioning": lambda: colors.color_positioning(rows, tables),
        "sales_correlations": lambda: correlation.sales_correlations(points_future.result()),
        "correlation_table": lambda: correlation.correlation_table(points_future.result()),
        "correlation_insights": lambda: correlation.correlation_insights(points_future.result()),
        "price_mileage_trend": lambda: correlation.price_mileage_trend(points_future.result()),
        "price_by_mileage_band": lambda: correlation.price_by_mileage_band(points_future.result()),
        "raw_view": lambda: catalog.denormalized_sales(tables),
    }
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(build) for name, build in builders.items()}
            return {name: f.result() for name, f in futures.items()}
    finally:
        study.shutdown(wait=True)


def dashboard_refresh(tables: SalesTables, sel: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Compute every section and return ``(section, record)``: each of its rows as JSON."""
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        for name, df in dashboard_sections(tables, sel).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
