"""Runnable jobs: each takes a session and a dataset folder and returns a DataFrame.

The folder holds one Parquet table per name (``car_sales.parquet``, the five
``*_lookup.parquet`` tables, ``saved_views.parquet`` and ``sales_extract_lines.parquet``).
Reports run over the default selection: every label of every lookup and the whole year
span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.plans import catalog, cells, cleaning, colors, correlation, dashboard, distribution, fuels, models, regions, views
from motorlens.plans.common import selected
from motorlens.schema import Selection
from motorlens.session import materialize, new_run_folder
from motorlens.sources.extract import parse_extract, read_records, write_records
from motorlens.sources.tables import SalesTables, read_table, table_path
from motorlens.streaming.extract_ingest import read_ingested, start_extract_ingest
from motorlens.streaming.model_volume import read_model_volume, start_model_volume


def _default(spark: SparkSession, data_dir: str) -> tuple[SalesTables, DataFrame]:
    tables = SalesTables.load(spark, data_dir)
    return tables, selected(tables)


# ------------------------------------------------------------------ models and years


def model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_price_trend(_default(spark, data_dir)[1])


def model_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_volume_trend(_default(spark, data_dir)[1])


def model_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_year_summary(_default(spark, data_dir)[1])


def model_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_kpis(_default(spark, data_dir)[1])


def highest_avg_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.highest_avg_price_model(_default(spark, data_dir)[1])


def lowest_avg_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lowest_avg_price_model(_default(spark, data_dir)[1])


def highest_variance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.highest_variance_model(_default(spark, data_dir)[1])


def lowest_variance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lowest_variance_model(_default(spark, data_dir)[1])


def top_share_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.top_share_model(_default(spark, data_dir)[1])


def highest_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.highest_revenue_model(_default(spark, data_dir)[1])


def lowest_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lowest_revenue_model(_default(spark, data_dir)[1])


def highest_revenue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.highest_revenue_year(_default(spark, data_dir)[1])


def lowest_revenue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lowest_revenue_year(_default(spark, data_dir)[1])


# ------------------------------------------------------------------ regions


def region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_volume(*reversed(_default(spark, data_dir)))


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_table(*reversed(_default(spark, data_dir)))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_summary(*reversed(_default(spark, data_dir)))


def region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_leaders(*reversed(_default(spark, data_dir)))


# ------------------------------------------------------------------ fuel types


def fuel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_metrics(*reversed(_default(spark, data_dir)))


def fuel_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_volume_trend(*reversed(_default(spark, data_dir)))


def fuel_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_price_trend(*reversed(_default(spark, data_dir)))


def fuel_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_price_volume(*reversed(_default(spark, data_dir)))


def fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_share(*reversed(_default(spark, data_dir)))


def fuel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_growth(*reversed(_default(spark, data_dir)))


def fuel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_leaders(*reversed(_default(spark, data_dir)))


def fuel_premium_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuels.fuel_premium_segment(*reversed(_default(spark, data_dir)))


# ------------------------------------------------------------------ colours


def color_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_metrics(*reversed(_default(spark, data_dir)))


def color_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_leaders(*reversed(_default(spark, data_dir)))


def color_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_concentration(*reversed(_default(spark, data_dir)))


def color_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_price_spread(*reversed(_default(spark, data_dir)))


def color_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_positioning(*reversed(_default(spark, data_dir)))


def color_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return colors.color_table(*reversed(_default(spark, data_dir)))


# ------------------------------------------------------------------ correlation study


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_input(_default(spark, data_dir)[1])


def correlation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.sales_correlations(_points(spark, data_dir))


def significant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.significant_correlations(_points(spark, data_dir))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_summary(_points(spark, data_dir))


def correlation_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_insights(_points(spark, data_dir))


def correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_table(_points(spark, data_dir))


def price_mileage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.price_mileage_points(_points(spark, data_dir))


def price_mileage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.price_mileage_correlation(_points(spark, data_dir))


def price_mileage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.price_mileage_trend(_points(spark, data_dir))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.price_drivers(_points(spark, data_dir))


def price_by_mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.price_by_mileage_band(_points(spark, data_dir))


# ------------------------------------------------------------------ price distribution


def model_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.model_price_distribution(_default(spark, data_dir)[1])


def model_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.model_price_outliers(_default(spark, data_dir)[1])


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.price_quantiles(_default(spark, data_dir)[1])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_price_quantiles(_default(spark, data_dir)[1])


# ------------------------------------------------------------------ saved views


def _views(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SalesTables]:
    return read_table(spark, data_dir, "saved_views"), SalesTables.load(spark, data_dir)


def view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_totals(*_views(spark, data_dir))


def view_changes_since_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every saved view when it was saved and today."""
    return views.view_changes_since_saved(*_views(spark, data_dir))


def view_model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_model_price_trend(*_views(spark, data_dir))


def view_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_region_volume(*_views(spark, data_dir))


def view_fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_fuel_share(*_views(spark, data_dir))


def view_color_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_color_metrics(*_views(spark, data_dir))


# ------------------------------------------------------------------ catalog and raw data


def dimension_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dimension_catalog(spark, data_dir)


def denormalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.denormalized_sales(SalesTables.load(spark, data_dir))


def sales_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sales_quality_profile(SalesTables.load(spark, data_dir))


def year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.year_span(SalesTables.load(spark, data_dir))


def model_options(spark: SparkSession, data_dir: str) -> DataFrame:
    saved, tables = _views(spark, data_dir)
    return catalog.model_options(tables, saved)


def selection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.selection_totals(_default(spark, data_dir)[1])


# The selection the filtered_sales job applies: three models, every region, two gearboxes,
# no sales-class filter, 2015 to 2022.
SAMPLE_SELECTION = Selection(
    models=("K3 Saloon", "K1 Hatch", "K4 Coupé"),
    regions=None,
    transmissions=("Stick Shift", "Dual Clutch"),
    sales_classes=(),
    year_from=2015,
    year_to=2022,
)


def filtered_sales(spark: SparkSession, data_dir: str, sel: Selection = SAMPLE_SELECTION) -> DataFrame:
    tables = SalesTables.load(spark, data_dir)
    return selected(tables, sel)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(SalesTables.load(spark, data_dir))


# ------------------------------------------------------------------ written sales tables


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean copy of the sales records and return the written table."""
    return materialize(cleaning.clean_sales(SalesTables.load(spark, data_dir).sales), "clean-sales")


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table behind the reports and return the written table."""
    return materialize(cells.report_cells(SalesTables.load(spark, data_dir).sales), "report-cells")


# ------------------------------------------------------------------ extract ingestion


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_extract_lines")


def ingest_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract lines, write records (partitioned by year) and rejects to a new
    run folder under the checkpoint root, and return the written records."""
    result = parse_extract(_lines(spark, data_dir))
    run = new_run_folder(spark, "extract_ingest")
    write_records(result.records, f"{run}/records")
    result.rejects.write.mode("errorifexists").parquet(f"{run}/rejects")
    return read_records(spark, f"{run}/records")


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_extract(_lines(spark, data_dir)).rejects


def incremental_sales_ingest(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run the continuous ingestion over the extract lines until they are all loaded and
    return the loaded records.

    ``run_folder`` holds the output and the progress. A call with the folder of an earlier one,
    ended or stopped, goes on from there: no line is lost or loaded twice. Without it, every
    call starts in a new folder.
    """
    run = run_folder or new_run_folder(spark, "incremental_ingest")
    query = start_extract_ingest(spark, table_path(data_dir, "sales_extract_lines"), f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{run}/out")[0]


def streaming_model_volume(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run the running-totals stream over the sales records until caught up and return
    the newest totals. ``run_folder`` works as for ``incremental_sales_ingest``."""
    run = run_folder or new_run_folder(spark, "model_volume")
    tables = SalesTables.load(spark, data_dir)
    query = start_model_volume(spark, table_path(data_dir, "car_sales"), tables, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return read_model_volume(spark, f"{run}/out")


# Reference SQL (DuckDB) of the filtered_sales job's selection.
FILTERED_SALES_SQL = """
SELECT * FROM car_sales
WHERE model IN ('K3 Saloon', 'K1 Hatch', 'K4 Coupé')
  AND year BETWEEN 2015 AND 2022
  AND region_id IN (SELECT id FROM region_lookup)
  AND transmission_id IN (SELECT id FROM transmission_lookup WHERE transmission IN ('Stick Shift', 'Dual Clutch'))
"""
