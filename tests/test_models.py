"""Model jobs: the properties their results must have, on the real tables."""

import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from distresskit.operators import evaluation as ev
from distresskit.operators import models as M
from distresskit.plans import modeling


def test_logistic_cv_predictions(spark, sf001, scratch_dir):
    preds = modeling.logistic_regression_cv(spark, sf001, out_dir=scratch_dir)
    test_keys = modeling.train_test_split(spark, sf001).where("not is_train").select("horizon", "id")
    assert preds.count() == test_keys.count() == preds.select("horizon", "id").distinct().count()
    assert preds.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    auc = ev.roc_auc(preds, [], score="probability").first()["auc"]
    assert auc >= 0.8
    assert os.path.isdir(f"{scratch_dir}/model") and os.path.isdir(f"{scratch_dir}/preparation")


def test_cv_results_mark_the_best(spark, sf0001):
    rows = modeling.cv_results(spark, sf0001).collect()
    assert len(rows) == 30
    for model in ("logistic_regression", "random_forest", "decision_tree", "gradient_boosting"):
        mine = [r for r in rows if r["model"] == model]
        best = [r for r in mine if r["is_best"]]
        assert len(best) == 1
        assert best[0]["mean_metric"] == max(r["mean_metric"] for r in mine)
        assert all(0.0 <= r["mean_metric"] <= 1.0 for r in mine)
    assert {r["params"] for r in rows if r["model"] == "random_forest"} >= {"depth=5,trees=10", "depth=15,trees=30"}


def test_logistic_regression_fit_is_optimal(spark, sf0001):
    coef = {r["term"]: r["coefficient"] for r in modeling.logistic_regression_fit(spark, sf0001).collect()}
    rows = modeling.pca_project(spark, sf0001).where("is_train").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    b0 = coef["intercept"]
    b = np.array([coef[f"pc{k}"] for k in range(1, 11)])
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(b0 + x @ b)))
    grad = x.T @ (p - y) / len(y) + 0.01 * b * s ** 2
    assert abs(np.mean(p - y)) < 1e-5
    assert np.max(np.abs(grad)) < 1e-5


def test_smote_within_cv_marks_one_best(spark, sf0001):
    rows = modeling.smote_within_cv(spark, sf0001).collect()
    assert sorted(r["params"] for r in rows) == ["penalty=0.001", "penalty=0.01", "penalty=0.1"]
    assert sum(r["is_best"] for r in rows) == 1


def test_train_and_compare_models(spark, sf001, scratch_dir):
    board = {r["model"]: r for r in modeling.train_and_compare_models(spark, sf001, out_dir=scratch_dir).collect()}
    assert set(board) == {"logistic_regression", "random_forest", "decision_tree", "gradient_boosting", "perceptron"}
    assert board["logistic_regression"]["auc"] >= 0.8
    assert all(r["auc"] > 0.6 for r in board.values())
    for part in ("preparation", "models/perceptron", "predictions", "leaderboard"):
        assert os.path.isdir(f"{scratch_dir}/{part}")


def test_boosting_settings_that_differ_in_rounds_share_a_fit(spark, monkeypatch):
    rnd = random.Random(7)
    rows = [([x := rnd.gauss(0, 1), y := rnd.gauss(0, 1)], int(x * y + rnd.gauss(0, 0.3) > 0), j % 4) for j in range(600)]
    data = M.as_model_input(spark.createDataFrame(rows, "features array<double>, label int, fold int")).cache()
    family, fits = M.gradient_boosting(), []
    family.grid = [("depth", family.estimator.maxDepth, [2, 3]), ("rounds", family.estimator.maxIter, [2, 5])]
    fit = type(family.estimator)._fit
    monkeypatch.setattr(type(family.estimator), "_fit", lambda self, rows: fits.append(self.getMaxIter()) or fit(self, rows))
    tuned = M.tune(family, data)
    assert sorted(fits[:-1]) == [5] * 8  # a fit for each depth and fold, then the best settings once more
    for settings, score in zip(family.param_maps(), tuned.avgMetrics):
        alone = []
        for fold in range(4):
            model = GBTClassifier(lossType="logistic", stepSize=0.1, seed=M.SEED, maxDepth=settings[family.estimator.maxDepth], maxIter=settings[family.estimator.maxIter])
            alone.append(family.evaluator().evaluate(model.fit(data.where(F.col("fold") != fold)).transform(data.where(F.col("fold") == fold))))
        assert score == pytest.approx(sum(alone) / 4, abs=1e-12)


def _made_up_rows(spark):
    """Random points of two classes in four folds, made up for the tests."""
    rnd = random.Random(7)
    rows = [([x := rnd.gauss(0, 1), y := rnd.gauss(0, 1)], int(x * y + rnd.gauss(0, 0.3) > 0), j % 4) for j in range(600)]
    return M.as_model_input(spark.createDataFrame(rows, "features array<double>, label int, fold int")).cache()


def _fits(monkeypatch, estimator, setting) -> list:
    """Fills with the ``setting`` of each fit that is really made."""
    made, fit = [], type(estimator)._fit
    monkeypatch.setattr(type(estimator), "_fit", lambda self, rows: made.append(setting(self)) or fit(self, rows))
    return made


def test_forests_that_differ_in_their_number_of_trees_share_a_fit(spark, monkeypatch):
    data, family = _made_up_rows(spark), M.random_forest()
    family.grid = [("trees", family.estimator.numTrees, [3, 6]), ("depth", family.estimator.maxDepth, [2, 4])]
    made = _fits(monkeypatch, family.estimator, lambda e: e.getNumTrees())
    tuned = M.tune(family, data)
    assert made[:-1] == [6] * 8  # a fit for each depth and fold, then the best settings once more
    assert min(tuned.avgMetrics) > 0.5 and len(set(tuned.avgMetrics)) > 2


def test_a_forest_cut_to_all_its_trees_predicts_the_same(spark):
    data = _made_up_rows(spark)
    forest = M.random_forest().estimator.fit(data, {})
    whole = [r["prediction"] for r in forest.transform(data).collect()]
    assert [r["prediction"] for r in M.FirstTrees(forest, forest.getNumTrees).transform(data).collect()] == whole
    assert [r["prediction"] for r in M.FirstTrees(forest, 1).transform(data).collect()] != whole


def test_perceptrons_share_a_fit_where_the_step_size_is_not_used(spark, monkeypatch):
    data, family = _made_up_rows(spark), M.perceptron_grid(2)
    family.estimator.setMaxIter(3)
    made = _fits(monkeypatch, family.estimator, lambda e: e.getSolver())
    scores = M.tune(family, data).avgMetrics
    assert sorted(made[:-1]) == ["gd"] * 12 + ["l-bfgs"] * 4
    assert scores[0] == scores[2] == scores[4]
