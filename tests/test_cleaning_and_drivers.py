"""Clean sales records, and the price explained by several variables at once."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens import jobs
from motorlens.operators.stats import least_squares
from motorlens.plans.cleaning import clean_sales
from motorlens.sources.tables import SalesTables
from tests.fixtures import sales_frame


def record(model, engine=2.0, price="100"):
    return (model, 2020, 1, 1, 1, 1, 1, engine, None, price, 5)


def test_spellings_are_voted_and_exports_counted(spark):
    nan = float("nan")
    rows = [record("X1 Sport")] * 2 + [record("x1  sport "), record(" X1 SPORT"), record("X1 Spört"), record("b", nan), record("B", nan), record("b", None), record(None)]
    got = {(r.model, repr(r.engine_size_l)): r.exports for r in clean_sales(sales_frame(spark, rows)).collect()}
    assert got == {("X1 Sport", "2.0"): 4, ("X1 Spört", "2.0"): 1, ("b", "nan"): 2, ("b", "None"): 1, (None, "2.0"): 1}
    assert {r.model for r in clean_sales(sales_frame(spark, [record("b"), record("B")])).collect()} == {"B"}
    assert clean_sales(sales_frame(spark, [])).count() == 0


def test_cleaning_again_changes_no_model(spark, odd):
    sales = SalesTables.load(spark, odd).sales
    once = clean_sales(sales)
    assert once.agg(F.sum("exports")).first()[0] == sales.count()
    again = clean_sales(once.select(*sales.columns))
    assert again.count() == once.count() and again.where("exports <> 1").count() == 0


def fit(spark, x, y):
    names = [f"v{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(x, y)], ", ".join(f"{n} double" for n in [*names, "t"]))
    rows = least_squares(df, "t", names).collect()
    assert [r.term for r in rows] == ["intercept", *names] and {r.n for r in rows} == {len(x)}
    return [r.coefficient for r in rows], rows[0].r_squared


def test_least_squares_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) * [1e5, 1, 1e-3, 5] + [1e6, 0, 2, 2018]
    x[:, 3] += x[:, 1]  # related, but not the same
    y = 3e4 + x @ [0.01, -200, 1e5, 7] + rng.normal(size=200) * 50
    want, errors = np.linalg.lstsq(np.column_stack([np.ones(200), x - x.mean(axis=0)]), y, rcond=None)[:2]
    got, r_squared = fit(spark, x, y)
    assert got[1:] == pytest.approx(want[1:], rel=1e-7)
    assert got[0] == pytest.approx(want[0] - want[1:] @ x.mean(axis=0), rel=1e-7)
    assert r_squared == pytest.approx(1 - errors[0] / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_least_squares_without_a_single_best_fit(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(30, 3)), rng.normal(size=30)
    constant, dependent = x.copy(), x.copy()
    constant[:, 1] = 7
    dependent[:, 2] = 2 * x[:, 0] - 3 * x[:, 1] + 1
    for a, b in ((constant, y), (dependent, y), (x[:3], y[:3]), (x[:0], y[:0])):
        assert fit(spark, a, b) == ([None] * 4, None)
    flat, r_squared = fit(spark, x, np.full(30, 5.0))
    assert flat == pytest.approx([5, 0, 0, 0], abs=1e-9) and r_squared is None


def test_price_drivers_against_numpy(spark, sf001):
    names = ["sales_volume", "engine_size_l", "mileage_km", "year"]
    points = jobs.correlation_input(spark, sf001).select("price_usd", *names).toPandas().astype(float)
    x = points[names].to_numpy()
    centre, scale = x.mean(axis=0), x.std(axis=0)
    want = np.linalg.lstsq(np.column_stack([np.ones(len(x)), (x - centre) / scale]), points["price_usd"].to_numpy(), rcond=None)[0]
    got = {r.term: r.coefficient for r in jobs.price_drivers(spark, sf001).collect()}
    assert [got[n] for n in names] == pytest.approx(want[1:] / scale, rel=1e-6)
    assert got["intercept"] == pytest.approx(want[0] - (want[1:] / scale) @ centre, rel=1e-6)
