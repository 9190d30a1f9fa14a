"""Every job with reference SQL agrees with DuckDB running that SQL over the same tables,
on a clean dataset and on the dirty one (nulls, NaN, infinities, orphans, repeats)."""

import pytest

from motorlens import jobs
from motorlens.plans import catalog, cells, cleaning, colors, correlation, distribution, fuels, models, regions, views
from motorlens.streaming import model_volume
from tests.reference import duckdb_connection, mismatches

CASES = {
    "clean_sales_table": (jobs.clean_sales_table, cleaning.CLEAN_SALES_SQL),
    "report_cells": (jobs.report_cells, cells.REPORT_CELLS_SQL),
    "filtered_sales": (jobs.filtered_sales, jobs.FILTERED_SALES_SQL),
    "selection_totals": (jobs.selection_totals, catalog.SELECTION_TOTALS_SQL),
    "year_span": (jobs.year_span, catalog.YEAR_SPAN_SQL),
    "model_options": (jobs.model_options, catalog.MODEL_OPTIONS_SQL),
    "dimension_catalog": (jobs.dimension_catalog, catalog.DIMENSION_CATALOG_SQL),
    "denormalized_sales": (jobs.denormalized_sales, catalog.DENORMALIZED_SALES_SQL),
    "sales_quality_profile": (jobs.sales_quality_profile, catalog.SALES_QUALITY_PROFILE_SQL),
    "model_price_trend": (jobs.model_price_trend, models.MODEL_PRICE_TREND_SQL),
    "model_volume_trend": (jobs.model_volume_trend, models.MODEL_VOLUME_TREND_SQL),
    "model_year_summary": (jobs.model_year_summary, models.MODEL_YEAR_SUMMARY_SQL),
    "model_kpis": (jobs.model_kpis, models.MODEL_KPIS_SQL),
    "highest_avg_price_model": (jobs.highest_avg_price_model, models.HIGHEST_AVG_PRICE_MODEL_SQL),
    "lowest_avg_price_model": (jobs.lowest_avg_price_model, models.LOWEST_AVG_PRICE_MODEL_SQL),
    "highest_variance_model": (jobs.highest_variance_model, models.HIGHEST_VARIANCE_MODEL_SQL),
    "lowest_variance_model": (jobs.lowest_variance_model, models.LOWEST_VARIANCE_MODEL_SQL),
    "top_share_model": (jobs.top_share_model, models.TOP_SHARE_MODEL_SQL),
    "highest_revenue_model": (jobs.highest_revenue_model, models.HIGHEST_REVENUE_MODEL_SQL),
    "lowest_revenue_model": (jobs.lowest_revenue_model, models.LOWEST_REVENUE_MODEL_SQL),
    "highest_revenue_year": (jobs.highest_revenue_year, models.HIGHEST_REVENUE_YEAR_SQL),
    "lowest_revenue_year": (jobs.lowest_revenue_year, models.LOWEST_REVENUE_YEAR_SQL),
    "model_price_distribution": (jobs.model_price_distribution, distribution.MODEL_PRICE_DISTRIBUTION_SQL),
    "model_price_outliers": (jobs.model_price_outliers, distribution.MODEL_PRICE_OUTLIERS_SQL),
    "price_quantiles": (jobs.price_quantiles, distribution.PRICE_QUANTILES_SQL),
    "region_volume": (jobs.region_volume, regions.REGION_VOLUME_SQL),
    "region_table": (jobs.region_table, regions.REGION_TABLE_SQL),
    "region_summary": (jobs.region_summary, regions.REGION_SUMMARY_SQL),
    "region_leaders": (jobs.region_leaders, regions.REGION_LEADERS_SQL),
    "fuel_metrics": (jobs.fuel_metrics, fuels.FUEL_METRICS_SQL),
    "fuel_volume_trend": (jobs.fuel_volume_trend, fuels.FUEL_VOLUME_TREND_SQL),
    "fuel_price_trend": (jobs.fuel_price_trend, fuels.FUEL_PRICE_TREND_SQL),
    "fuel_price_volume": (jobs.fuel_price_volume, fuels.FUEL_PRICE_VOLUME_SQL),
    "fuel_share": (jobs.fuel_share, fuels.FUEL_SHARE_SQL),
    "fuel_growth": (jobs.fuel_growth, fuels.FUEL_GROWTH_SQL),
    "fuel_leaders": (jobs.fuel_leaders, fuels.FUEL_LEADERS_SQL),
    "fuel_premium_segment": (jobs.fuel_premium_segment, fuels.FUEL_PREMIUM_SEGMENT_SQL),
    "color_metrics": (jobs.color_metrics, colors.COLOR_METRICS_SQL),
    "color_leaders": (jobs.color_leaders, colors.COLOR_LEADERS_SQL),
    "color_concentration": (jobs.color_concentration, colors.COLOR_CONCENTRATION_SQL),
    "color_price_spread": (jobs.color_price_spread, colors.COLOR_PRICE_SPREAD_SQL),
    "color_positioning": (jobs.color_positioning, colors.COLOR_POSITIONING_SQL),
    "color_table": (jobs.color_table, colors.COLOR_TABLE_SQL),
    "correlation_input": (jobs.correlation_input, correlation.CORRELATION_INPUT_SQL),
    "sales_correlations": (jobs.sales_correlations, correlation.SALES_CORRELATIONS_SQL),
    "significant_correlations": (jobs.significant_correlations, correlation.SIGNIFICANT_CORRELATIONS_SQL),
    "correlation_summary": (jobs.correlation_summary, correlation.CORRELATION_SUMMARY_SQL),
    "correlation_insights": (jobs.correlation_insights, correlation.CORRELATION_INSIGHTS_SQL),
    "correlation_table": (jobs.correlation_table, correlation.CORRELATION_TABLE_SQL),
    "price_mileage_points": (jobs.price_mileage_points, correlation.PRICE_MILEAGE_POINTS_SQL),
    "price_mileage_correlation": (jobs.price_mileage_correlation, correlation.PRICE_MILEAGE_CORRELATION_SQL),
    "price_mileage_trend": (jobs.price_mileage_trend, correlation.PRICE_MILEAGE_TREND_SQL),
    "price_by_mileage_band": (jobs.price_by_mileage_band, correlation.PRICE_BY_MILEAGE_BAND_SQL),
    "view_totals": (jobs.view_totals, views.VIEW_TOTALS_SQL),
    "view_changes_since_saved": (jobs.view_changes_since_saved, views.VIEW_CHANGES_SINCE_SAVED_SQL),
    "view_model_price_trend": (jobs.view_model_price_trend, views.VIEW_MODEL_PRICE_TREND_SQL),
    "view_region_volume": (jobs.view_region_volume, views.VIEW_REGION_VOLUME_SQL),
    "view_fuel_share": (jobs.view_fuel_share, views.VIEW_FUEL_SHARE_SQL),
    "view_color_metrics": (jobs.view_color_metrics, views.VIEW_COLOR_METRICS_SQL),
    "streaming_model_volume": (jobs.streaming_model_volume, model_volume.STREAMING_MODEL_VOLUME_SQL),
}

_connections: dict[str, object] = {}


def _con(path):
    if path not in _connections:
        _connections[path] = duckdb_connection(path)
    return _connections[path]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_clean(spark, sf001, name):
    job, sql = CASES[name]
    assert mismatches(job(spark, sf001), _con(sf001), sql) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_dirty(spark, odd, name):
    job, sql = CASES[name]
    assert mismatches(job(spark, odd), _con(odd), sql) == []
