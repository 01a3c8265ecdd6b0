"""Classifier families, their grids, cross-validation and scoring.

Tuning uses MLlib's ``CrossValidator`` with a fixed fold column, so folds come
from report-key hashes instead of a random draw, and several grid points are
fitted in parallel. Every estimator is seeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42


@dataclass
class Family:
    """A classifier family: estimator, named grid and selection metric."""

    name: str
    estimator: object
    grid: list  # list of (short name, Param, values)
    metric: str  # "auc" or "f1_weighted"

    def param_maps(self):
        b = ParamGridBuilder()
        for _, p, values in self.grid:
            b = b.addGrid(p, values)
        return b.build()

    def describe(self, pmap) -> str:
        """Grid settings as ``name=value`` pairs sorted by name."""
        parts = []
        for short, p, _ in self.grid:
            v = pmap[p]
            parts.append(f"{short}={v:g}" if isinstance(v, float) else f"{short}={v}")
        return ",".join(sorted(parts))

    def evaluator(self):
        if self.metric == "auc":
            return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
        return MulticlassClassificationEvaluator(metricName="f1")


def logistic_regression() -> Family:
    est = LogisticRegression(maxIter=100, elasticNetParam=0.0, fitIntercept=True, standardization=True)
    return Family("logistic_regression", est, [("penalty", est.regParam, [0.1, 0.01, 0.001])], "auc")


def random_forest() -> Family:
    est = Forest(impurity="gini", maxBins=32, bootstrap=True, seed=SEED)
    return Family(
        "random_forest", est,
        [("trees", est.numTrees, [10, 20, 30]), ("depth", est.maxDepth, [5, 10, 15])],
        "f1_weighted",
    )


def decision_tree() -> Family:
    est = DecisionTreeClassifier(impurity="gini", minInstancesPerNode=1, seed=SEED)
    return Family(
        "decision_tree", est,
        [("depth", est.maxDepth, [5, 10, 15]), ("bins", est.maxBins, [16, 32, 64])],
        "f1_weighted",
    )


class FirstRounds(Model):
    """What boosted trees predicted after their first ``rounds`` rounds."""

    def __init__(self, boosted=None, rounds: int = 0):
        super().__init__()
        self.boosted, self.rounds = boosted, rounds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin, made = F.lit(0.0), []
        for j, (tree, weight) in enumerate(zip(self.boosted.trees[: self.rounds], self.boosted.treeWeights)):
            made.append(f"_round{j}")
            dataset = tree.setPredictionCol(made[-1]).transform(dataset)
            margin += F.lit(float(weight)) * F.col(made[-1])
        return dataset.withColumn("prediction", (margin > 0).cast("double")).drop(*made)


class FirstTrees(Model):
    """What a random forest of only the first ``n`` trees predicts."""

    def __init__(self, forest=None, n: int = 0):
        super().__init__()
        self.forest, self.n = forest, n

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes, made = [F.lit(0.0), F.lit(0.0)], []
        for j, tree in enumerate(self.forest.trees[: self.n]):
            made.append(f"_tree{j}")
            dataset = tree.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(made[-1]).transform(dataset)
            votes = [total + vector_to_array(made[-1])[label] for label, total in enumerate(votes)]
        return dataset.withColumn("prediction", (votes[1] > votes[0]).cast("double")).drop(*made)


class _Fits:
    """An iterator over (index, model) that several threads can share; the largest model of each group comes first.

    The estimator's ``group_and_size`` tells which settings give the same model up to its size, and its
    ``first`` makes a smaller model from a larger one.
    """

    def __init__(self, estimator: SharedFits, dataset: DataFrame, param_maps: list[dict]):
        self.estimator, self.dataset, self.maps = estimator, dataset, param_maps
        self.alike, self.sizes = zip(*map(estimator.group_and_size, param_maps))
        self.largest = {}
        for i in sorted(range(len(param_maps)), key=lambda i: self.sizes[i]):
            self.largest[self.alike[i]] = i
        leaders = set(self.largest.values())
        self.waiting = iter(sorted(range(len(param_maps)), key=lambda i: i not in leaders))
        self.lock, self.locks, self.fitted = Lock(), {k: Lock() for k in self.largest}, {}

    def __iter__(self) -> Iterator:
        return self

    def __next__(self) -> tuple[int, Model]:
        with self.lock:
            i = next(self.waiting)
        group = self.alike[i]
        with self.locks[group]:
            if group not in self.fitted:
                self.fitted[group] = self.estimator.fit(self.dataset, self.maps[self.largest[group]])
        model = self.fitted[group]
        return i, model if self.sizes[i] == self.sizes[self.largest[group]] else self.estimator.first(model, self.sizes[i])


def _without(param_map: dict, name: str) -> frozenset:
    return frozenset((p.name, v) for p, v in param_map.items() if p.name != name)


class SharedFits:
    """For estimators that fit settings once where one model answers for several of them."""

    def fitMultiple(self, dataset: DataFrame, paramMaps: list[dict]) -> Iterator[tuple[int, Model]]:
        return _Fits(self.copy(), dataset, paramMaps)


class BoostedTrees(SharedFits, GBTClassifier):
    """Gradient-boosted trees that fit settings differing only in the number of rounds once.

    Later rounds leave earlier trees as they are, so the longest fit holds the shorter ones.
    """

    first = FirstRounds

    def group_and_size(self, param_map: dict) -> tuple[frozenset, int]:
        return _without(param_map, "maxIter"), param_map.get(self.maxIter, self.getMaxIter())


class Forest(SharedFits, RandomForestClassifier):
    """A random forest that fits settings differing only in the number of trees once.

    Each tree is grown by itself on its own draw of the rows, so some of a forest's trees are a smaller forest.
    """

    first = FirstTrees

    def group_and_size(self, param_map: dict) -> tuple[frozenset, int]:
        return _without(param_map, "numTrees"), param_map.get(self.numTrees, self.getNumTrees())


class Perceptron(SharedFits, MultilayerPerceptronClassifier):
    """A perceptron that fits settings differing only in the step size once, unless its solver uses that."""

    def group_and_size(self, param_map: dict) -> tuple[frozenset, int]:
        steps = param_map.get(self.solver, self.getSolver()) == "gd"
        return _without(param_map, "" if steps else "stepSize"), 0


def gradient_boosting() -> Family:
    est = BoostedTrees(lossType="logistic", stepSize=0.1, seed=SEED)
    return Family(
        "gradient_boosting", est,
        [("depth", est.maxDepth, [4, 8, 10]), ("rounds", est.maxIter, [2, 5, 10])],
        "f1_weighted",
    )


def perceptron(n_features: int) -> Perceptron:
    """Untuned perceptron; the input layer takes the data's width."""
    return Perceptron(
        layers=[n_features, 20, 10, 2], maxIter=100, blockSize=128, seed=SEED, solver="l-bfgs"
    )


def perceptron_grid(n_features: int) -> Family:
    """The perceptron with both solvers and three step sizes (only gradient descent uses these)."""
    est = perceptron(n_features)
    return Family(
        "perceptron", est,
        [("step", est.stepSize, [0.01, 0.05, 0.1]), ("solver", est.solver, ["l-bfgs", "gd"])],
        "f1_weighted",
    )


TUNED_FAMILIES = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "gradient_boosting": gradient_boosting,
}


def as_model_input(df: DataFrame, features: str = "features") -> DataFrame:
    """Array features to an MLlib vector, label to double."""
    return df.withColumn("features", array_to_vector(features)).withColumn(
        "label", F.col("label").cast("double")
    )


def tune(family: Family, train: DataFrame, fold_col: str = "fold", parallelism: int | None = None,
         n_folds: int = 4) -> CrossValidatorModel:
    """Cross-validate ``family`` over its grid on the given folds and refit the best.

    Grid points are fitted concurrently, up to the cluster's default
    parallelism, since each fit alone may not fill the cluster.
    """
    if parallelism is None:
        cores = train.sparkSession.sparkContext.defaultParallelism
        parallelism = max(1, min(len(family.param_maps()) * n_folds, cores))
    cv = CrossValidator(
        estimator=family.estimator,
        estimatorParamMaps=family.param_maps(),
        evaluator=family.evaluator(),
        numFolds=n_folds,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=SEED,
    )
    return cv.fit(train)


def cv_table(spark: SparkSession, family: Family, model: CrossValidatorModel) -> DataFrame:
    """One row per grid point: params, metric, mean fold metric, is_best (first max wins)."""
    maps = model.getEstimatorParamMaps()
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [
        (family.name, family.describe(m), family.metric, float(v), i == best)
        for i, (m, v) in enumerate(zip(maps, metrics))
    ]
    return spark.createDataFrame(
        rows, "model string, params string, metric string, mean_metric double, is_best boolean"
    )


def predictions(model, rows: DataFrame, keep=("horizon", "id", "label")) -> DataFrame:
    """Probability of label 1 and the 0.5-threshold prediction for each row."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return scored.select(
        *[F.col(c).cast("int") if c == "label" else F.col(c) for c in keep],
        p1.alias("probability"),
        (p1 > 0.5).cast("int").alias("prediction"),
    )
