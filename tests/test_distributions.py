import math
import random

import numpy as np
import pytest

from distresskit.operators.density import histogram, kde
from distresskit.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    rows = [("a", float(rnd.randint(0, 30))) for _ in range(501)]  # many ties
    rows += [("b", rnd.lognormvariate(0, 2)) for _ in range(200)]
    rows += [("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(4)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "value", probs).collect()}
    for g in "abc":
        xs = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12)


def test_approx_quantiles_rank_error(spark):
    xs = [float(i) for i in range(10000)]
    df = spark.createDataFrame([("g", x) for x in xs], "g string, value double")
    for r in approx_quantiles(df, ["g"], "value", [0.25, 0.5]).collect():
        assert abs(r["value"] - r["q"] * len(xs)) <= 0.001 * len(xs) + 1


def test_automatic_bins(spark):
    values = [float(i) for i in range(1, 10)] + [1000.0]
    df = spark.createDataFrame([("x", v) for v in values], "attr string, value double")
    bins = sorted(histogram(df, ["attr"]).collect(), key=lambda r: r["bin"])
    assert len(bins) == 7
    assert sum(r["n_in_bin"] for r in bins) == 10
    assert sum(r["density"] * (r["upper"] - r["lower"]) for r in bins) == pytest.approx(1.0)
    assert bins[-1]["n_in_bin"] == 1 and bins[0]["n_in_bin"] == 9


def test_constant_group_gets_one_bin(spark):
    df = spark.createDataFrame([("x", 2.0)] * 3, "attr string, value double")
    (only,) = histogram(df, ["attr"]).collect()
    assert (only["lower"], only["upper"], only["n_in_bin"]) == (1.5, 2.5, 3)


def test_kde_against_numpy(spark):
    rnd = random.Random(5)
    xs = [rnd.gauss(0, 1) for _ in range(300)] + [50.0]  # a far outlier
    df = spark.createDataFrame([("x", v) for v in xs], "attr string, value double")
    pts = sorted(kde(df, ["attr"]).collect(), key=lambda r: r["point"])
    assert len(pts) == 200
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    grid = np.linspace(arr.min() - 3 * h, arr.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - arr[None, :]) / h) ** 2).sum(axis=1) / (len(arr) * h * math.sqrt(2 * math.pi))
    for p, g, w in zip(pts, grid, want):
        assert p["x"] == pytest.approx(g, rel=1e-9, abs=1e-9)
        assert p["density"] == pytest.approx(w, rel=1e-9, abs=1e-300)


def test_kde_needs_two_values(spark):
    df = spark.createDataFrame([("x", 1.0)], "attr string, value double")
    assert kde(df, ["attr"]).count() == 0
