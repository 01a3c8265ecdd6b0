"""Jobs that prepare reports for models, rebalance, reduce, tune and compare.

Preparation is always fitted on training reports only (the 75% hash split):
gaps are filled with training means, ratios divided by training sample
deviations without centring, bankrupt training reports oversampled with SMOTE
until the classes are equal, and the result projected on ten principal
components fitted on the oversampled set. Test reports are prepared with the
same fitted values and never oversampled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from distresskit.operators import evaluation as ev
from distresskit.operators import models as M
from distresskit.operators.features import (
    Preparation,
    assign_folds,
    fit_pca,
    fit_scaling,
    scaling_stats,
    split_train_test,
)
from distresskit.operators.neighbors import approx_knn, exact_knn
from distresskit.operators.smote import smote
from distresskit.session import materialize, run_dir, shared_dir
from distresskit.sources.reports import ingest_reports, labelled
from distresskit.sources.tables import REPORT_KEY, ratio_columns, read_table

N_COMPONENTS = 10
K_NEIGHBOURS = 5


def _split(spark: SparkSession, base_dir: str, ratios: bool = True) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, base_dir, "ratio_reports")
    cols = ratio_columns(raw) if ratios else []
    return split_train_test(ingest_reports(raw, cols, (), in_place=ratios)), cols


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reports with their reproducible 75 / 25 training flag."""
    split, _ = _split(spark, base_dir, ratios=False)
    return split.select(*REPORT_KEY, "label", "is_train")


def cv_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training reports with their cross-validation fold, 0 to 3."""
    split, _ = _split(spark, base_dir, ratios=False)
    return assign_folds(split.where("is_train")).select(*REPORT_KEY, "fold")


def impute_mean_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill value of every ratio: its mean over training reports."""
    split, cols = _split(spark, base_dir)
    return scaling_stats(split.where("is_train"), cols).select("attr", "n", "mean")


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled report with its gaps filled with training means."""
    split, cols = _split(spark, base_dir)
    split = materialize(split, "labelled_reports")
    prep = fit_scaling(split.where("is_train"), cols)
    return split.select(*REPORT_KEY, F.array(*prep.filled()).alias("features"), "label", "is_train")


def scale_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaling divisor of every ratio: its filled sample deviation over training reports."""
    split, cols = _split(spark, base_dir)
    return scaling_stats(split.where("is_train"), cols).select("attr", "stddev")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete labelled reports with their 64 cleaned ratios as one array."""
    split, cols = _split(spark, base_dir)
    complete = split.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    return complete.select(*REPORT_KEY, F.array(*cols).alias("features"), "label", "is_train")


@dataclass
class Prepared:
    """Scaled labelled rows and the fitted scaling."""

    scaled: DataFrame
    prep: Preparation


def prepare(spark: SparkSession, base_dir: str) -> Prepared:
    """The labelled reports, scaled by what the training reports among them give."""
    split, cols = _split(spark, base_dir)
    # Fitting and scaling both read the labelled rows: ingest them once.
    return prepare_split(materialize(split, "labelled_reports"), cols)


def prepare_split(split: DataFrame, cols: list[str]) -> Prepared:
    """Fit means and deviations on the training rows of ``split``, a written table; scale every row.

    Every later step (neighbours, oversampling, PCA, tuning) reads the table again and
    scales what it reads, which is cheaper than a second table as wide as the first.
    """
    shared_dir(split.sparkSession)
    prep = fit_scaling(split.where("is_train"), cols)
    return Prepared(prep.scale(split, [*REPORT_KEY, "label", "is_train"]), prep)


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled report, filled and scaled by the training deviations."""
    return prepare(spark, base_dir).scaled


def _minority(scaled: DataFrame) -> DataFrame:
    return scaled.where(F.col("is_train") & (F.col("label") == 1)).select(*REPORT_KEY, "features")


def minority_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact five nearest bankrupt training reports of each bankrupt training report."""
    return exact_knn(_minority(prepare(spark, base_dir).scaled), K_NEIGHBOURS)


def minority_knn_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate five nearest bankrupt neighbours, sought within the cells of random cuts."""
    return approx_knn(_minority(prepare(spark, base_dir).scaled), K_NEIGHBOURS)


def oversample(scaled: DataFrame, approximate: bool = False, keep_base: bool = False) -> DataFrame:
    """SMOTE over the training rows of ``scaled`` (test rows are never used)."""
    train = scaled.where("is_train").select(*REPORT_KEY, "features", "label")
    minority = _minority(scaled)
    nbs = approx_knn(minority, K_NEIGHBOURS) if approximate else exact_knn(minority, K_NEIGHBOURS)
    return smote(train, nbs, K_NEIGHBOURS, seed=M.SEED, keep_base=keep_base)


def smote_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training reports plus synthetic bankrupt reports until the classes are equal."""
    return oversample(prepare(spark, base_dir).scaled)


def smote_resample_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As smote_resample, interpolating along approximate neighbours."""
    return oversample(prepare(spark, base_dir).scaled, approximate=True)


def pca_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten principal components of the scaled training reports (not oversampled)."""
    scaled = prepare(spark, base_dir).scaled
    loadings, explained = fit_pca(scaled.where("is_train"), N_COMPONENTS)
    rows = [(i + 1, w, float(e)) for i, (w, e) in enumerate(zip(loadings, explained))]
    return spark.createDataFrame(rows, "component int, loadings array<double>, explained double")


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled report projected on the ten fitted components."""
    p = prepare(spark, base_dir)
    p.prep.loadings, p.prep.explained = fit_pca(p.scaled.where("is_train"), N_COMPONENTS)
    return p.scaled.select(
        *REPORT_KEY, p.prep.project(F.col("features")).alias("features"), "label", "is_train"
    )


def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (penalty 0.01 on standardised coefficients) at its optimum."""
    from pyspark.ml.classification import LogisticRegression

    projected = pca_project(spark, base_dir).where("is_train")
    model = LogisticRegression(
        regParam=0.01, elasticNetParam=0.0, standardization=True, fitIntercept=True,
        maxIter=1000, tol=1e-12,
    ).fit(M.as_model_input(projected))
    coef = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept))] + [
        (f"pc{i + 1}", float(c)) for i, c in enumerate(coef)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


@dataclass
class ModelInput:
    """Oversampled, projected training rows with folds; projected test rows.

    Both are cached until the end of its ``with`` block.
    """

    train: DataFrame
    test: DataFrame
    prep: Preparation

    def __enter__(self) -> ModelInput:
        return self

    def __exit__(self, *failure) -> None:
        self.train.unpersist()
        self.test.unpersist()


def model_input(spark: SparkSession, base_dir: str) -> ModelInput:
    """Training input for every classifier family, from the labelled reports."""
    return training_input(prepare(spark, base_dir))


def training_input(p: Prepared) -> ModelInput:
    """Oversample the training rows and project all rows on components fitted to them.

    Synthetic rows take the fold of their base report, so each is validated
    with the real rows it was built from.
    """
    resampled = oversample(p.scaled, keep_base=True)
    p.prep.loadings, p.prep.explained = fit_pca(resampled, N_COMPONENTS)
    fold_h = F.coalesce(F.col("base_horizon"), F.col("horizon"))
    fold_i = F.coalesce(F.col("base_id"), F.col("id"))
    train = assign_folds(resampled, horizon=fold_h, rid=fold_i).select(
        *REPORT_KEY, "label", "fold", p.prep.project(F.col("features"), compact=True).alias("features")
    )
    test = p.scaled.where(~F.col("is_train")).select(
        *REPORT_KEY, "label", p.prep.project(F.col("features")).alias("features")
    )
    # Every optimiser iteration is a pass over the training input, so all cores share it.
    parts = p.scaled.sparkSession.sparkContext.defaultParallelism
    train = M.as_model_input(train).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    test = M.as_model_input(test).persist(StorageLevel.MEMORY_AND_DISK)
    return ModelInput(train, test, p.prep)


def _tuned_predictions(spark: SparkSession, base_dir: str, family_name: str, out_dir: str | None):
    with model_input(spark, base_dir) as data:
        family = M.TUNED_FAMILIES[family_name]()
        cv = M.tune(family, data.train)
        out = out_dir or run_dir(spark, family_name)
        cv.bestModel.write().save(f"{out}/model")
        data.prep.save(spark, f"{out}/preparation")
        M.predictions(cv.bestModel, data.test).write.parquet(f"{out}/predictions")
        return spark.read.parquet(f"{out}/predictions")


def logistic_regression_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tuned logistic regression's probabilities on held-out reports."""
    return _tuned_predictions(spark, base_dir, "logistic_regression", out_dir)


def random_forest_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tuned random forest's probabilities on held-out reports."""
    return _tuned_predictions(spark, base_dir, "random_forest", out_dir)


def decision_tree_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tuned decision tree's probabilities on held-out reports."""
    return _tuned_predictions(spark, base_dir, "decision_tree", out_dir)


def gradient_boosted_trees_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tuned gradient-boosted trees' probabilities on held-out reports."""
    return _tuned_predictions(spark, base_dir, "gradient_boosting", out_dir)


def perceptron_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Untuned multilayer perceptron's probabilities on held-out reports."""
    with model_input(spark, base_dir) as data:
        model = M.perceptron(N_COMPONENTS).fit(data.train)
        out = out_dir or run_dir(spark, "perceptron")
        model.write().save(f"{out}/model")
        data.prep.save(spark, f"{out}/preparation")
        M.predictions(model, data.test).write.parquet(f"{out}/predictions")
        return spark.read.parquet(f"{out}/predictions")


def perceptron_grid(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean fold score of the perceptron for each solver and step size.

    The best settings are refitted on all training input and saved with the
    preparation under ``out_dir``.
    """
    with model_input(spark, base_dir) as data:
        family = M.perceptron_grid(N_COMPONENTS)
        tuned = M.tune(family, data.train)
        out = out_dir or run_dir(spark, "perceptron_grid")
        tuned.bestModel.write().save(f"{out}/model")
        data.prep.save(spark, f"{out}/preparation")
        return M.cv_table(spark, family, tuned).select("params", "mean_metric", "is_best")


def cv_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fold score of every grid point of every tuned family, best marked."""
    with model_input(spark, base_dir) as data:
        tables = []
        for make in M.TUNED_FAMILIES.values():
            family = make()
            tables.append(M.cv_table(spark, family, M.tune(family, data.train)))
        out = tables[0]
        for t in tables[1:]:
            out = out.unionByName(t)
        return out


def train_and_compare_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune five classifier families and compare them on held-out reports.

    Writes, under ``out_dir``: each chosen model with the preparation, the
    per-model test predictions and the leaderboard.
    """
    with model_input(spark, base_dir) as data:
        out = out_dir or run_dir(spark, "train_and_compare_models")
        data.prep.save(spark, f"{out}/preparation")
        preds = []
        for name, make in M.TUNED_FAMILIES.items():
            best = M.tune(make(), data.train).bestModel
            best.write().save(f"{out}/models/{name}")
            preds.append(M.predictions(best, data.test).withColumn("model", F.lit(name)))
        mlp = M.perceptron(N_COMPONENTS).fit(data.train)
        mlp.write().save(f"{out}/models/perceptron")
        preds.append(M.predictions(mlp, data.test).withColumn("model", F.lit("perceptron")))
        all_preds = preds[0]
        for p in preds[1:]:
            all_preds = all_preds.unionByName(p)
        all_preds.write.partitionBy("model").parquet(f"{out}/predictions")
        stored = spark.read.parquet(f"{out}/predictions")
        board = compare(stored)
        board.write.parquet(f"{out}/leaderboard")
        return spark.read.parquet(f"{out}/leaderboard")


def compare(predictions: DataFrame) -> DataFrame:
    """Test metrics per model: AUC of the probability and metrics of the prediction."""
    auc = ev.roc_auc(predictions, ["model"], score="probability").select("model", "auc")
    hard = ev.classification_metrics(predictions, ["model"])
    return auc.join(hard, "model").select(
        "model", "auc", "accuracy", "precision", "recall", "f1_positive", "f1_weighted", "rmse"
    )


def fit_scoring_model(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Tune the logistic regression as in the comparison and save it with its preparation."""
    with model_input(spark, base_dir) as data:
        save_scoring_model(spark, data, out_dir)


def save_scoring_model(spark: SparkSession, data: ModelInput, out_dir: str) -> None:
    """Tune the logistic regression on ``data`` and save it with its preparation."""
    best = M.tune(M.logistic_regression(), data.train).bestModel
    best.write().save(f"{out_dir}/model")
    data.prep.save(spark, f"{out_dir}/preparation")


def load_scorer(spark: SparkSession, model_dir: str):
    """The saved logistic model and its preparation."""
    from pyspark.ml.classification import LogisticRegressionModel

    return LogisticRegressionModel.load(f"{model_dir}/model"), Preparation.load(
        spark, f"{model_dir}/preparation"
    )


def score_with(model, prep: Preparation, requests: DataFrame) -> DataFrame:
    """Probability and prediction for each request, prepared with ``prep``.

    Requests are cleaned, filled with the training means, scaled and
    projected; nothing is refitted, so identical ratios score identically.
    """
    from distresskit.sources.reports import ingest_requests

    clean = ingest_requests(requests, prep.columns).withColumn("label", F.lit(0))
    return score_clean(model, prep, clean, ("request_id",))


def score_clean(model, prep: Preparation, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """As :func:`score_with`, for rows whose ratios are cleaned and that have a ``label``."""
    projected = prep.project(prep.scaled_array(), compact=True).alias("features")
    others = [c for c in keep if c != "label"]
    return M.predictions(model, M.as_model_input(rows.select(*others, "label", projected)), keep=keep)


def score_requests(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every scoring request with the saved logistic model and preparation.

    Without ``model_dir`` a model is first trained and saved to a new folder;
    scoring always loads the saved model and preparation.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "scoring_model")
        fit_scoring_model(spark, base_dir, model_dir)
    model, prep = load_scorer(spark, model_dir)
    requests = read_table(spark, base_dir, "scoring_requests")
    out = run_dir(spark, "score_requests")
    score_with(model, prep, requests).write.parquet(out)
    return spark.read.parquet(out)


def explain_with(model, prep: Preparation, requests: DataFrame, most: int = 3) -> DataFrame:
    """The ratios that raise each request's predicted risk most, with the probability.

    The model is linear in the components and these are linear in the ratios, so
    its log-odds are a constant plus a weight times each filled ratio. What a
    ratio contributes is this weight times its distance from the training mean.
    """
    from distresskit.sources.reports import ingest_requests

    per_component = model.coefficients.toArray()
    clean = ingest_requests(requests, prep.columns)
    parts = []
    for j, (value, mean, deviation) in enumerate(zip(prep.filled(), prep.means, prep.stddevs)):
        weight = sum(c * w[j] for c, w in zip(per_component, prep.loadings)) / deviation if deviation else 0.0
        parts.append(F.struct((F.lit(float(weight)) * (value - F.lit(float(mean)))).alias("contribution"), F.lit(j).alias("place")))
    raising = F.filter(F.array(*parts), lambda p: p["contribution"] > 0)
    ordered = F.array_sort(F.transform(raising, lambda p: F.struct((-p["contribution"]).alias("less"), p["place"].alias("place"))))
    rows = clean.select("request_id", prep.project(prep.scaled_array(), compact=True).alias("features"), F.lit(0.0).alias("label"),
                        F.slice(ordered, 1, most).alias("reasons"))
    scored = M.predictions(model, M.as_model_input(rows), keep=("request_id", "reasons"))
    names = F.array(*[F.lit(c) for c in prep.columns])
    return scored.select("request_id", "probability", F.posexplode("reasons").alias("at", "reason")).select(
        "request_id", (F.col("at") + 1).alias("rank"), F.get(names, F.col("reason.place")).alias("attr"),
        (-F.col("reason.less")).alias("contribution"), "probability",
    )


def score_reasons(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """The three ratios that raise each scoring request's predicted bankruptcy risk most.

    Uses the saved model and preparation in ``model_dir``; without one, a model
    is first trained and saved as in :func:`score_requests`.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "scoring_model")
        fit_scoring_model(spark, base_dir, model_dir)
    return explain_with(*load_scorer(spark, model_dir), read_table(spark, base_dir, "scoring_requests"))


def fit_and_predict(train: DataFrame, test: DataFrame, cols: list[str]) -> DataFrame:
    """Prepare and fit the logistic regression on ``train`` alone, and score ``test``.

    Of the training input only its components are written, not all its ratios.
    """
    from pyspark.ml.classification import LogisticRegression

    prep = fit_scaling(train, cols, require_values=False)
    resampled = oversample(prep.scale(train, [*REPORT_KEY, "label", F.lit(True).alias("is_train")]))
    prep.loadings, prep.explained = fit_pca(resampled, N_COMPONENTS)

    def projected(rows: DataFrame) -> DataFrame:
        return rows.select(*REPORT_KEY, "label", prep.project(F.col("features"), compact=True).alias("features"))

    fit_input = materialize(projected(resampled), "backtest_training")
    model = LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=100).fit(M.as_model_input(fit_input))
    return M.predictions(model, M.as_model_input(projected(prep.scale(test, [*REPORT_KEY, "label"]))))


def out_of_time_backtest(spark: SparkSession, base_dir: str, at_once: int = 4) -> DataFrame:
    """Test the bankruptcy model on each fiscal year, trained on outcomes known by then.

    An outcome is known ``horizon`` years after its fiscal year. Years whose
    training reports hold too few bankruptcies for oversampling, or whose own
    reports lack either outcome, have no AUC. ``at_once`` years are fitted at the
    same time, as one alone may not fill the cluster.
    """
    raw = read_table(spark, base_dir, "ratio_reports")
    cols = ratio_columns(raw)
    reports = materialize(labelled(ingest_reports(raw, cols, ("fiscal_year",), in_place=True)), "backtest_reports")
    counts = reports.groupBy("fiscal_year", "horizon", "label").count().collect()  # a few rows a year

    def count(known: bool, year: int, label: int) -> int:
        own = [r for r in counts if r["label"] == label and (r["fiscal_year"] + r["horizon"] <= year if known else r["fiscal_year"] == year)]
        return sum(r["count"] for r in own)

    years = sorted({r["fiscal_year"] for r in counts})
    sizes = {y: [count(known, y, label) for known in (True, False) for label in (0, 1)] for y in years}
    able = [y for y in years if sizes[y][0] > 0 and sizes[y][1] > K_NEIGHBOURS and min(sizes[y][2:]) > 0]

    def backtest(year: int) -> DataFrame:
        known, own = F.col("fiscal_year") + F.col("horizon") <= year, F.col("fiscal_year") == year
        scored = fit_and_predict(reports.where(known), reports.where(own), cols)
        return materialize(scored.select(F.lit(year).alias("fiscal_year"), "label", "probability"), "backtest_scores")

    rows = spark.createDataFrame([(y, sum(sizes[y][:2]), sum(sizes[y][2:])) for y in years], "fiscal_year int, n_train bigint, n_test bigint")
    if not able:
        return rows.withColumn("auc", F.lit(None).cast("double"))
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        scores = reduce(DataFrame.union, pool.map(backtest, able))
    return rows.join(ev.roc_auc(scores, ["fiscal_year"], score="probability").select("fiscal_year", "auc"), "fiscal_year", "left")


def smote_within_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune logistic regression with every preparation step refitted inside each fold.

    For each fold, means, deviations, oversampling and components are fitted
    on the other three folds only; the validation fold's real rows are
    prepared with those values and never oversampled. No statistic of a
    validation fold reaches its training rows.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    shared_dir(spark)
    split, cols = _split(spark, base_dir)
    train_rows = materialize(assign_folds(split.where("is_train")), "fold_rows")
    family = M.logistic_regression()
    maps = family.param_maps()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    scores = [[] for _ in maps]
    for f in range(4):
        fit_rows = train_rows.where(F.col("fold") != f)
        prep = fit_scaling(fit_rows, cols)
        scaled = prep.scale(train_rows, [*REPORT_KEY, "label", (F.col("fold") != f).alias("is_train")])
        resampled = oversample(scaled)
        prep.loadings, prep.explained = fit_pca(scaled.where("is_train"), N_COMPONENTS)
        fit_input = M.as_model_input(
            resampled.select("label", prep.project(F.col("features"), compact=True).alias("features"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        valid = M.as_model_input(
            scaled.where(~F.col("is_train")).select(
                "label", prep.project(F.col("features"), compact=True).alias("features"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with ThreadPoolExecutor(max_workers=len(maps)) as pool:
                fitted = list(pool.map(lambda m: family.estimator.fit(fit_input, m), maps))
            for i, model in enumerate(fitted):
                scores[i].append(evaluator.evaluate(model.transform(valid)))
        finally:
            fit_input.unpersist()
            valid.unpersist()
    means = [sum(s) / len(s) for s in scores]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = [(family.describe(m), float(v), i == best) for i, (m, v) in enumerate(zip(maps, means))]
    return spark.createDataFrame(rows, "params string, mean_auc double, is_best boolean")
