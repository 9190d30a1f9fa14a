"""Generic operators on small inputs built in the test."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.filters import select_finite_rows
from motorlens.operators.quantiles import approx_quantiles, exact_quantiles
from motorlens.operators.ranking import argmax_rows, number_rows
from motorlens.operators.stats import (
    box_summary,
    correlation_matrix,
    equal_width_bins,
    linear_trend,
    significant_correlations,
)
from motorlens.operators.windows import period_growth
from motorlens.plans.views import view_changes_since_saved
from motorlens.sources.tables import TABLE_SCHEMAS, SalesTables
from tests.fixtures import tables


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = exact_quantiles(df, "x", {"a": 0.01, "b": 0.25, "c": 0.99}).collect()[0]
    assert (r.n, r.a, r.b, r.c) == (4, pytest.approx(1.03), pytest.approx(1.75), pytest.approx(9.79))


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    keys = rng.choice(["hot", "warm", "cold", "single"], 30000, p=[0.6, 0.3, 0.0999, 0.0001])
    keys[0] = "single"
    values = np.round(rng.lognormal(8, 1, 30000), 2)
    values[::50] = values[1]  # many repeats of one value
    rows = [(str(k), float(v)) for k, v in zip(keys, values)] + [("hot", None), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "k string, x double").repartition(7)
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    got = {r.k: r for r in exact_quantiles(df, "x", probs, ["k"], accuracy=1000).collect()}
    assert "nan" not in got
    for k in set(keys):
        vals = values[keys == k]
        expected = np.quantile(vals, list(probs.values()))
        assert got[k].n == len(vals)
        assert [getattr(got[k], n) for n in probs] == pytest.approx(list(expected), rel=1e-12)
    whole = exact_quantiles(df, "x", probs).collect()[0]
    assert [getattr(whole, n) for n in probs] == pytest.approx(list(np.quantile(values, list(probs.values()))))


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    r = approx_quantiles(df, "x", probs, accuracy=10000).collect()[0]
    n = len(values)
    for name, p in probs.items():
        v = getattr(r, name)
        assert (values < v).sum() <= p * n + 0.01 * n
        assert (values <= v).sum() >= p * n - 0.01 * n


def test_box_summary(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "x double").withColumn("g", F.lit(1))
    r = box_summary(df, ["g"], "x").collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2, 3, 4, 1, 4, 1)


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.1,), (4.0,), (10.0,)], "x double")
    got = [r.bin for r in equal_width_bins(df, "x").orderBy("x").collect()]
    assert got == [1, 1, 2, 2, 5]
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert {r.bin for r in equal_width_bins(const, "x").collect()} == {3}


def test_linear_trend(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 3.0), (2, 5.0)], "x long, y double")
    r = linear_trend(df, "x", "y").collect()[0]
    assert (r.slope, r.intercept, r.y_at_min, r.y_at_max) == (pytest.approx(2), pytest.approx(1), 1, 5)
    one = linear_trend(df.where("x = 1"), "x", "y").collect()[0]
    assert one.slope is None and one.x_min == 1


def test_correlation_matrix_constant_column_and_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 5, 2.0), (2.0, 5, 4.1), (3.0, 5, 5.9)], "a double, b int, c double")
    cells = {(r.var_1, r.var_2): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(cells) == 9 and cells[("a", "b")] is None and cells[("b", "b")] is None
    assert cells[("a", "c")] == pytest.approx(cells[("c", "a")])
    assert correlation_matrix(df.limit(2), ["a", "b", "c"]).count() == 0


def test_significance_thresholds(spark):
    m = spark.createDataFrame(
        [("a", "b", 0.299), ("a", "c", 0.3), ("b", "c", -0.7), ("c", "b", -0.7)], "var_1 string, var_2 string, r double"
    )
    got = [(r.var_1, r.var_2, r.strength, r.direction, r.position) for r in significant_correlations(m, ["a", "b", "c"]).collect()]
    assert sorted(got, key=lambda x: x[4]) == [("b", "c", "strong", "negative", 1), ("a", "c", "moderate", "positive", 2)]


def test_rounding_and_formatting(spark):
    df = spark.createDataFrame([(2.5, 1.015, 1234.5, 1235.5, -0.61, 0.8954)], "a double, b double, c double, d double, e double, f double")
    r = df.select(
        X.round_half_even("a", 0).alias("a"),
        X.round_half_even("b", 2).alias("b"),
        X.format_dollars_double("c").alias("c"),
        X.format_dollars_double("d").alias("d"),
        X.format_fixed("e", 3).alias("e"),
        X.format_fixed("f", 3).alias("f"),
        X.format_grouped(F.lit(1234567)).alias("g"),
    ).collect()[0]
    assert tuple(r) == (2.0, 1.01, "$1,234", "$1,236", "-0.610", "0.895", "1,234,567")


def test_non_finite_rows_are_dropped(spark):
    df = spark.createDataFrame(
        [(1.0, 1), (None, 2), (float("nan"), 3), (float("inf"), 4), (float("-inf"), 5), (2.0, None)], "x double, y long"
    )
    assert select_finite_rows(df, ["x", "y"]).count() == 1


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = [f"m{random.Random(i).randint(0, 10**9):010d}-{i}" for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "model string").repartition(9)
    got = number_rows(df, [F.col("model").asc()]).collect()
    positions = {r.model: r.position for r in got}
    assert [positions[v] for v in sorted(values)] == list(range(1, len(values) + 1))


def test_mean_of_decimals_is_exact(spark):
    df = spark.createDataFrame([("0.10",), ("0.20",), ("0.20",)], "p string").select(F.col("p").cast("decimal(18,2)").alias("p"))
    assert df.agg(X.mean_of("p")).collect()[0][0] == pytest.approx(0.5 / 3, rel=1e-15)
    assert not math.isnan(df.agg(X.mean_of("p")).collect()[0][0])


def test_measure_styles_and_correlation_classes(spark):
    df = spark.createDataFrame([(1234567.0, 1234.5, -0.61, 12.345, -3.25, 0.7)], "a double, b double, c double, d double, e double, r double")
    r = df.select(
        X.format_measure("a", "grouped").alias("a"),
        X.format_measure("b", "dollars").alias("b"),
        X.format_measure("c", "coefficient").alias("c"),
        X.format_measure("d", "percent").alias("d"),
        X.format_measure("d", "signed_percent").alias("d2"),
        X.format_measure("e", "signed_percent").alias("e"),
        X.classify_correlation("r").alias("r1"),
        X.classify_correlation(F.lit(-0.3)).alias("r2"),
    ).collect()[0]
    assert tuple(r) == ("1,234,567", "$1,234", "-0.610", "12.3%", "+12.3%", "-3.2%", "strong positive", "moderate negative")
    with pytest.raises(ValueError):
        X.format_measure("a", "roman")


def test_trim_is_inclusive_and_exact(spark):
    from motorlens.operators.quantiles import trim_quantiles

    values = [float(v) for v in range(1, 102)]  # 1..101: 1% and 99% quantiles are 2 and 100
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kept = sorted(r.x for r in trim_quantiles(df, "x").collect())
    assert kept == [float(v) for v in range(2, 101)]


def test_null_keys_form_their_own_group(spark):
    rows = [(None, float(v)) for v in (1, 2, 3, 4, 100)] + [("a", float(v)) for v in (5, 6, 7)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: (r.n, r.p50) for r in exact_quantiles(df, "x", {"p50": 0.5}, ["k"]).collect()}
    assert got == {None: (5, 3.0), "a": (3, 6.0)}
    boxes = {r.k: r.outliers for r in box_summary(df, ["k"], "x").collect()}
    assert boxes == {None: 1, "a": 0}


def test_exact_quantiles_for_groups_of_any_size(spark):
    sizes = {"a": 1, "b": 2, "c": 3, "d": 100, "e": 30_000}
    values = {k: np.random.default_rng(n).normal(size=n).round(3) for k, n in sizes.items()}
    rows = spark.createDataFrame([(k, float(x)) for k, xs in values.items() for x in xs], "k string, x double")
    probs = {"low": 0.01, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 0.99}
    got = {r.k: r for r in exact_quantiles(rows, "x", probs, ["k"]).collect()}
    for k, xs in values.items():
        assert got[k].n == len(xs)
        for name, p in probs.items():
            assert got[k][name] == pytest.approx(np.quantile(xs, p), abs=1e-12)


def test_fixed_decimals_round_on_the_exact_value(spark):
    cases = (0.3145, 0.4565, 0.5555, -0.61, 0.0625, 0.9999, 1.0, 12.3455)
    cases = {x: format(x, ".3f") for x in cases}
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    assert {r.x: r.t for r in df.select("x", X.format_fixed("x", 3).alias("t")).collect()} == cases


def test_view_totals_at_the_time_of_saving(spark):
    saved = datetime(2024, 3, 15, 12, 30, 20, 500)
    ages = [timedelta(0), timedelta(microseconds=1), timedelta(seconds=5), timedelta(minutes=3), timedelta(days=2), timedelta(days=40), timedelta(days=800)]
    tables_ = tables(spark)
    sales = tables_.sales.where("model = 'A' and year = 2023").drop("loaded_at")
    times = spark.createDataFrame([(saved + sign * age,) for age in ages for sign in ((1, -1) if age else (1,))], "loaded_at timestamp")
    views = spark.createDataFrame([(1, "A", [], [], [], 2022, 2024, saved), (2, "Z", ["Asia"], [], [], 2022, 2024, saved)], TABLE_SCHEMAS["saved_views"])
    got = {r.view_id: (r.rows_then, r.rows_now, r.volume_then, r.changed) for r in view_changes_since_saved(views, SalesTables(sales.crossJoin(times), tables_.lookups)).collect()}
    assert got == {1: (7, 13, 105, True), 2: (0, 0, 0, False)}


def test_growth_by_period_values_and_missing_periods(spark):
    rows = [("a", 2020, 10), ("a", 2021, 15), ("b", 2021, 7), ("c", 2019, 3), ("d", 2020, None), ("d", 2021, 5), (None, 2021, 9)]
    df = spark.createDataFrame(rows, "k string, year int, v int")
    measures = {"total": ("sum", "v"), "mean": ("mean", "v")}
    got = {r.k: (r.total, r["mean"]) for r in period_growth(df, "k", "year", measures).collect()}
    assert got == {"a": (50.0, 50.0), "b": (None, None), "d": (None, None)}
    assert period_growth(df.where("year <> 2020"), "k", "year", measures).count() == 0
    later = df.union(spark.createDataFrame([(None, 2022, 1)], df.schema))  # a row without a key moves the latest year
    assert period_growth(later, "k", "year", measures).count() == 0


def test_largest_rows_break_ties_and_skip_nulls(spark):
    df = spark.createDataFrame([("b", 5, None), ("a", 5, None), ("c", None, None)], "k string, v int, w double")
    got = argmax_rows(df, [("most", "v"), ("none", "w")], ["k"]).collect()
    assert [tuple(r) for r in got] == [("most", "a", 5, None)]
    assert argmax_rows(df.limit(0), [("most", "v")], ["k"]).count() == 0
