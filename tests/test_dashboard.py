"""A dashboard refresh returns every section with the rows and values of the report itself."""

from collections import defaultdict

from pyspark.sql import functions as F

from motorlens.plans import catalog, colors, fuels, models, regions
from motorlens.plans.common import selected
from motorlens.plans.dashboard import dashboard_refresh, dashboard_sections
from motorlens.schema import Selection
from tests.fixtures import tables

NO_LABEL_FILTER = Selection(regions=(), transmissions=(), sales_classes=())


def _json(report):
    """The rows of a report as sorted JSON texts."""
    return sorted(r[0] for r in report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect())


def test_sections_match_their_reports(spark):
    t = tables(spark)
    records = defaultdict(list)
    for r in dashboard_refresh(t, NO_LABEL_FILTER).collect():
        records[r.section].append(r.record)
    got = {section: len(found) for section, found in records.items()}
    rows = selected(t, NO_LABEL_FILTER)
    reports = {
        "selection_totals": catalog.selection_totals(rows),
        "model_price_trend": models.model_price_trend(rows),
        "region_summary": regions.region_summary(rows, t),
        "fuel_metrics": fuels.fuel_metrics(rows, t),
        "color_table": colors.color_table(rows, t),
    }
    for section, report in reports.items():
        assert sorted(records[section]) == _json(report)
    assert len(got) == 23
    assert got["selection_totals"] == 1
    assert got["model_price_trend"] == models.model_price_trend(rows).count() == 5
    assert got["region_summary"] == regions.region_summary(rows, t).count() == 2
    assert got["fuel_growth"] == fuels.fuel_growth(rows, t).count() == 4
    assert got["color_table"] == colors.color_table(rows, t).count() == 3
    assert got["raw_view"] == catalog.denormalized_sales(t).count() == 7
    assert got["sales_correlations"] == 25


def test_fuel_section_covers_all_models_when_none_is_picked(spark):
    t = tables(spark)
    sections = dashboard_sections(t, Selection(models=(), regions=(), transmissions=(), sales_classes=()))
    everything = selected(t, NO_LABEL_FILTER)
    assert sections["fuel_metrics"].collect() == fuels.fuel_metrics(everything, t).collect() != []
    assert sections["model_price_trend"].count() == 0
