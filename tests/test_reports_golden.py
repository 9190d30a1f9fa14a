"""Reports over the seven-row table, with answers worked out by hand."""

import pytest

from motorlens.plans import catalog, colors, correlation, fuels, models, regions
from motorlens.plans.common import selected
from motorlens.schema import Selection
from tests.fixtures import tables

NO_LABEL_FILTER = Selection(regions=(), transmissions=(), sales_classes=())


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def rows(t):
    return selected(t, NO_LABEL_FILTER)


def test_selection_empty_lists_keep_every_row(t, rows):
    assert rows.count() == 7
    assert selected(t, Selection(transmissions=(), sales_classes=())).count() == 6


def test_selection_models(t):
    assert selected(t, Selection(models=(), regions=(), transmissions=(), sales_classes=())).count() == 0
    assert selected(t, Selection(models=("A", "Z"), regions=(), transmissions=(), sales_classes=())).count() == 3
    assert selected(t, Selection(regions=("Asia", "Nowhere"), transmissions=(), sales_classes=())).count() == 3
    assert selected(t, Selection(regions=("Nowhere",), transmissions=(), sales_classes=())).count() == 0
    assert selected(t, Selection(regions=(), transmissions=(), sales_classes=(), year_from=2023, year_to=2023)).count() == 4
    assert selected(t, Selection(regions=(), transmissions=(), sales_classes=(), year_from=2024, year_to=2023)).count() == 0


def test_price_extremes(rows):
    assert models.highest_avg_price_model(rows).collect()[0][:] == ("C", 600.0)
    assert models.lowest_avg_price_model(rows).collect()[0][:] == ("A", 200.0)


def test_variance_extremes_rank_single_price_last(rows):
    assert models.highest_variance_model(rows).collect()[0][:] == ("A", 10000.0)
    assert models.lowest_variance_model(rows).collect()[0][:] == ("B", 2500.0)


def test_top_share_tie_goes_to_first_model(rows):
    assert models.top_share_model(rows).collect()[0][:] == ("A", 45.0)


def test_revenue_extremes(rows):
    assert [tuple(r) for r in models.highest_revenue_model(rows).collect()] == [("A", 9500)]
    assert [tuple(r) for r in models.lowest_revenue_model(rows).collect()] == [("C", 6000)]
    assert [tuple(r) for r in models.highest_revenue_year(rows).collect()] == [(2023, 19000)]
    assert [tuple(r) for r in models.lowest_revenue_year(rows).collect()] == [(2022, 5750)]


def test_region_summary_leaves_orphans_out_of_the_share(t, rows):
    got = {r.region: (r.volume, r.share_pct) for r in regions.region_summary(rows, t).collect()}
    assert got == {"Asia": (55, 61.1), "North America": (35, 38.9)}
    leaders = {r.role: r.region for r in regions.region_leaders(rows, t).collect()}
    assert leaders == {"most_volume": "Asia", "highest_avg_price": "Asia", "most_models": "Asia"}


def test_fuel_growth(t, rows):
    got = {r.fuel_type: (r.volume_growth_pct, r.price_growth_pct) for r in fuels.fuel_growth(rows, t).collect()}
    assert got == {
        "Petrol": (50.0, 200.0),
        "Hybrid": (-50.0, 25.0),
        "Diesel": (None, None),
        "Electric": (None, None),
    }


def test_fuel_premium_counts_unlabelled_rows_once(t, rows):
    r = fuels.fuel_premium_segment(rows, t).collect()[0]
    assert r.avg_price == pytest.approx(1800 / 7)
    assert r.premium_fuels == 2


def test_color_metrics_and_derived(t, rows):
    m = {r.color: r for r in colors.color_metrics(rows, t).collect()}
    assert [(c, m[c].volume, m[c].revenue, m[c].position) for c in ("Black", "Red", "Blue")] == [
        ("Black", 35, 6750, 1),
        ("Red", 35, 11500, 2),
        ("Blue", 30, 6500, 3),
    ]
    spread = colors.color_price_spread(rows, t).collect()[0]
    assert spread.premium_color == "Red" and spread.spread == pytest.approx(158.33)
    pos = colors.color_positioning(rows, t).collect()[0]
    assert (pos.volume_leader, pos.price_leader, pos.same_leader) == ("Black", "Red", False)
    roles = {r.role: r.color for r in colors.color_leaders(rows, t).collect()}
    assert roles == {"best_seller": "Black", "top_revenue": "Red", "highest_avg_price": "Red", "worst_seller": "Blue"}
    conc = colors.color_concentration(rows, t).collect()[0]
    assert (conc.colors, conc.leader) == (3, "Black")


def test_trims_run_in_sequence(spark, rows):
    kept = correlation.correlation_input(rows)
    assert sorted(r.mileage_km for r in kept.collect()) == [20000, 50000, 60000]


def test_empty_selection_gives_no_extremes_but_one_totals_row(t):
    none = selected(t, Selection(models=()))
    assert models.highest_revenue_model(none).count() == 0
    r = catalog.selection_totals(none).collect()[0]
    assert (r.rows, r.volume, r.revenue, r.avg_price) == (0, 0, 0, None)


def test_year_gap_gives_no_growth(spark):
    rows = [
        ("A", 2021, 1, 1, 1, 1, 1, 2.0, 10, "100", 10),
        ("A", 2023, 1, 1, 1, 1, 1, 2.0, 10, "100", 10),
    ]
    t = tables(spark, rows)
    assert fuels.fuel_growth(selected(t), t).count() == 0


def test_zero_base_gives_null_growth(spark):
    rows = [
        ("A", 2022, 1, 1, 1, 1, 1, 2.0, 10, "100", 0),
        ("A", 2023, 1, 1, 1, 1, 1, 2.0, 10, "100", 5),
    ]
    t = tables(spark, rows)
    r = fuels.fuel_growth(selected(t), t).collect()[0]
    assert r.volume_growth_pct is None and r.price_growth_pct == 0.0


def test_all_null_volumes_sum_to_zero(spark):
    rows = [("A", 2022, 1, 1, 1, 1, 1, 2.0, 10, "100", None)]
    t = tables(spark, rows)
    r = models.model_year_summary(selected(t)).collect()[0]
    assert (r.records, r.volume) == (1, 0)
