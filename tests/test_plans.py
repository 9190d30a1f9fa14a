"""Physical plans: no Python in the hot path, predicates and projections reach the scan,
lookups are broadcast."""

import contextlib
import io

import pytest

from motorlens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_JOBS = [
    "model_price_trend", "model_kpis", "region_summary", "fuel_growth", "color_metrics", "price_quantiles",
    "model_price_distribution", "model_price_outliers", "view_totals", "view_model_price_trend",
    "sales_quality_profile", "model_options", "extract_rejects", "dimension_catalog", "denormalized_sales",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_selection_pushes_down_and_prunes(spark, sf0001):
    text = plan_text(jobs.model_price_trend(spark, sf0001))
    scan = text[text.index("(1) Scan parquet"):]
    scan = scan[: scan.index("\n\n")]
    assert "IsNotNull(year)" in scan
    assert "ReadSchema: struct<model:string,year:int,region_id:int,transmission_id:int,sales_class_id:int,price_usd" in scan
    assert text.count("BroadcastHashJoin LeftSemi") == 3
    assert "SortMergeJoin" not in text


def test_filtered_selection_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.filtered_sales(spark, sf0001))
    assert "In(model, [K1 Hatch,K3 Saloon,K4 Coupé])" in text or "In(model" in text
    assert "GreaterThanOrEqual(year,2015)" in text and "LessThanOrEqual(year,2022)" in text


def test_model_aggregates_combine_map_side(spark, sf0001):
    text = plan_text(jobs.model_kpis(spark, sf0001))
    assert "partial_sum" in text and "partial_count" in text


ONE_SCAN_JOBS = [
    "top_share_model", "region_leaders", "fuel_share", "fuel_growth", "fuel_leaders", "color_leaders",
    "color_concentration", "color_price_spread", "color_positioning",
]


@pytest.mark.parametrize("name", ONE_SCAN_JOBS)
def test_leaders_and_growth_read_the_sales_once(spark, sf0001, name):
    scans = [line for line in plan_text(getattr(jobs, name)(spark, sf0001)).splitlines() if line.startswith("Location") and "car_sales" in line]
    assert len(scans) == 1


def test_totals_when_saved_and_today_read_the_sales_once_each(spark, sf0001):
    scans = [line for line in plan_text(jobs.view_changes_since_saved(spark, sf0001)).splitlines() if line.startswith("Location") and "car_sales" in line]
    assert len(scans) == 2


def test_dimension_catalog_fails_on_a_repeated_id_or_label(spark, tmp_path):
    from motorlens.plans.catalog import dimension_catalog
    from motorlens.schema import DIMENSIONS

    for repeated in ([(1, "A"), (1, "B")], [(1, "A"), (2, "A")]):
        folder = tmp_path / str(len(list(tmp_path.iterdir())))
        for name, dim in DIMENSIONS.items():
            rows = repeated if name == "color" else [(1, "A")]
            spark.createDataFrame([(label, i) for i, label in rows], f"{name} string, id int").write.parquet(f"{folder}/{dim.table}.parquet")
        with pytest.raises(Exception, match="repeats an id or a label"):
            dimension_catalog(spark, str(folder)).count()
