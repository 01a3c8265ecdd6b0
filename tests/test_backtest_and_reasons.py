"""Reasons for scores, the back-test over time and the perceptron's grid, on the small tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from distresskit.plans import modeling


def test_contributions_add_up_to_the_log_odds(spark, sf0001, scratch_dir):
    modeling.fit_scoring_model(spark, sf0001, scratch_dir)
    model, prep = modeling.load_scorer(spark, scratch_dir)
    requests = spark.read.parquet(f"{sf0001}/scoring_requests.parquet")
    blank = requests.limit(1).withColumns({"request_id": F.lit(-1).cast("long"), **{c: F.lit("?") for c in prep.columns}})
    requests = requests.union(blank)
    # At the means every contribution is 0, so this request's log-odds are the constant.
    constant = math.log((p := {r.request_id: r.probability for r in modeling.score_with(model, prep, requests).collect()})[-1] / (1 - p[-1]))
    everything = modeling.explain_with(model, prep, requests, most=64)
    lowering = modeling.explain_with(_negated(model), prep, requests, most=64)
    total = {i: constant for i in p}
    for sign, rows in ((1, everything.collect()), (-1, lowering.collect())):
        for r in rows:
            total[r.request_id] += sign * r.contribution
    for i, probability in p.items():
        assert total[i] == pytest.approx(math.log(probability / (1 - probability)), abs=1e-6)
    found = {}
    for r in modeling.score_reasons(spark, sf0001, model_dir=scratch_dir).orderBy("request_id", "rank").collect():
        assert r.contribution > 0 and r.probability == p[r.request_id]
        found.setdefault(r.request_id, []).append((r["rank"], r.contribution))
    for own in found.values():
        assert [rank for rank, _ in own] == list(range(1, len(own) + 1)) and len(own) <= 3
        assert [c for _, c in own] == sorted((c for _, c in own), reverse=True)


class _negated:
    """A model with all coefficients negated: what it says raises risk lowers it."""

    def __init__(self, model):
        from pyspark.ml.linalg import Vectors

        self.coefficients, self.transform = Vectors.dense(-model.coefficients.toArray()), model.transform


def test_backtest_trains_only_on_known_outcomes(spark, sf001, scratch_dir):
    found = {r.fiscal_year: r for r in modeling.out_of_time_backtest(spark, sf001).collect()}
    reports = spark.read.parquet(f"{sf001}/ratio_reports.parquet").where("class in (0, 1)").dropDuplicates(["horizon", "id"])
    rows = [(r.fiscal_year, r.horizon, r["class"]) for r in reports.select("fiscal_year", "horizon", "class").collect()]
    assert set(found) == {y for y, _, _ in rows}
    for year, r in found.items():
        known = [label for y, h, label in rows if y + h <= year]
        own = [label for y, _, label in rows if y == year]
        assert (r.n_train, r.n_test) == (len(known), len(own))
        assert (r.auc is None) == (known.count(1) <= 5 or known.count(0) == 0 or len(set(own)) < 2)
        if known.count(1) >= 20 and own.count(1) >= 20:
            assert r.auc >= 0.8
    # Later reports, and outcomes not known by a year, change nothing for it.
    year = min(y for y, r in found.items() if r.auc is not None)
    raw = spark.read.parquet(f"{sf001}/ratio_reports.parquet")
    raw.where((F.col("fiscal_year") == year) | (F.col("fiscal_year") + F.col("horizon") <= year)).write.parquet(f"{scratch_dir}/ratio_reports.parquet")
    again = {r.fiscal_year: r for r in modeling.out_of_time_backtest(spark, scratch_dir).collect()}
    assert again[year].auc == pytest.approx(found[year].auc, abs=1e-9)


def test_perceptron_grid(spark, sf0001, scratch_dir):
    rows = modeling.perceptron_grid(spark, sf0001, out_dir=scratch_dir).collect()
    assert [r.params for r in rows] == [f"solver={s},step={step}" for step in (0.01, 0.05, 0.1) for s in ("l-bfgs", "gd")]
    best = max(r.mean_metric for r in rows)
    assert [r.is_best for r in rows].index(True) == [r.mean_metric for r in rows].index(best) and sum(r.is_best for r in rows) == 1
    assert best >= 0.6 and os.path.isdir(f"{scratch_dir}/model") and os.path.isdir(f"{scratch_dir}/preparation")
