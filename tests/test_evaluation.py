import random

import pytest
from pyspark.sql import functions as F

from distresskit.operators import evaluation as ev
from distresskit.operators.cumulative import cumulative_sums


def _pairs(spark, tp, fn, fp, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame([("m", y, p) for y, p in rows], "model string, label int, prediction int")


def test_metrics_example(spark):
    r = ev.classification_metrics(_pairs(spark, 2, 1, 2, 5), ["model"]).first()
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["precision"] == pytest.approx(0.5)
    assert r["recall"] == pytest.approx(0.666667, abs=1e-6)
    assert r["f1_positive"] == pytest.approx(0.571429, abs=1e-6)
    assert r["f1_weighted"] == pytest.approx(0.709890, abs=1e-6)
    assert r["rmse"] == pytest.approx(0.547723, abs=1e-6)
    assert r["rmse"] ** 2 == pytest.approx(1 - r["accuracy"])


def test_metrics_without_positive_predictions(spark):
    r = ev.classification_metrics(_pairs(spark, 0, 3, 0, 7), ["model"]).first()
    assert r["precision"] is None
    assert r["recall"] == 0.0
    assert r["f1_positive"] == 0.0


def test_auc_with_a_tie(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame([("s", y, s) for y, s in rows], "scorer string, label int, score double")
    r = ev.roc_auc(df, ["scorer"]).first()
    assert (r["n_pos"], r["n_neg"]) == (2, 3)
    assert r["auc"] == pytest.approx(0.75)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([("s", 1, 0.3), ("s", 1, 0.4)], "scorer string, label int, score double")
    assert ev.roc_auc(df, ["scorer"]).first()["auc"] is None


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    good = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def test_exact_and_binned_auc_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for _ in range(600):
            y = int(rnd.random() < 0.2)
            s = round(rnd.random() * 0.6 + 0.4 * y * rnd.random(), 2 if g == "a" else 6)
            rows.append((g, y, s))
    df = spark.createDataFrame(rows, "scorer string, label int, score double").repartition(5)
    exact = {r["scorer"]: r["auc"] for r in ev.roc_auc(df, ["scorer"]).collect()}
    binned = {r["scorer"]: r["auc"] for r in ev.roc_auc_binned(df, ["scorer"]).collect()}
    for g in ("a", "b"):
        want = _brute_auc([(y, s) for k, y, s in rows if k == g])
        assert exact[g] == pytest.approx(want, abs=1e-12)
        assert abs(binned[g] - want) <= 0.01


def test_roc_curve_monotone(spark):
    rnd = random.Random(3)
    rows = [("s", int(rnd.random() < 0.3), round(rnd.random(), 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "scorer string, label int, score double")
    pts = sorted(ev.roc_curve(df, ["scorer"]).collect(), key=lambda r: -r["threshold"])
    assert len(pts) == len({s for _, _, s in rows})
    for a, b in zip(pts, pts[1:]):
        assert b["tpr"] >= a["tpr"] and b["fpr"] >= a["fpr"]
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_cumulative_sums_with_a_hot_group(spark):
    """One group holding most rows is spread over partitions and still summed exactly."""
    rows = [("hot", i, 1.0) for i in range(3000)] + [(f"g{j}", i, float(i)) for j in range(5)
                                                     for i in range(40)]
    df = spark.createDataFrame(rows, "g string, o int, v double").repartition(6)
    out = cumulative_sums(df, ["g"], ["o"], ["v"], partitions=7).collect()
    got = {(r["g"], r["o"]): r["cum_v"] for r in out}
    assert len(got) == len(rows)
    assert got[("hot", 2999)] == 3000.0 and got[("hot", 0)] == 1.0
    assert got[("g3", 39)] == sum(range(40))
    desc = cumulative_sums(df, ["g"], ["o"], ["v"], descending=True, partitions=7).collect()
    assert {(r["g"], r["o"]): r["cum_v"] for r in desc}[("hot", 0)] == 3000.0


def test_threshold_metrics(spark):
    rows = [("s", 1, 0.95), ("s", 0, 0.85), ("s", 1, 0.35), ("s", 0, 0.05)]
    df = spark.createDataFrame(rows, "scorer string, label int, score double")
    out = {r["cutoff"]: r for r in ev.threshold_metrics(df, ["scorer"], [0.1, 0.9]).collect()}
    assert out[0.1]["n_predicted"] == 3 and out[0.1]["recall"] == 1.0
    assert out[0.9]["precision"] == 1.0 and out[0.9]["recall"] == 0.5
