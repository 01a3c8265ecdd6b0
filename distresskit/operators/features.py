"""Model input preparation: split, folds, mean filling, scaling, PCA.

Everything learned here is a statistic per ratio (a mean, a deviation) or a
small matrix (principal components), computed with one distributed
aggregation and held by :class:`Preparation`. Applying it is a single
projection of column expressions with the learned values as literals, so
scoring needs no join and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distresskit.functions.hashing import report_key_text, salted_hash
from distresskit.sources.reports import labelled

SPLIT_SALT = "42"
FOLD_SALT = "fold"


def split_train_test(reports: DataFrame, train_percent: int = 75, salt: str = SPLIT_SALT) -> DataFrame:
    """Labelled report rows with ``is_train``: ``h(salt, key) mod 100 < train_percent``.

    The split depends only on each report's key, never on order or partitioning.
    """
    return labelled(reports).withColumn(
        "is_train", (salted_hash(salt, report_key_text()) % 100) < train_percent
    )


def assign_folds(rows: DataFrame, n_folds: int = 4, salt: str = FOLD_SALT,
                 horizon: str | Column = "horizon", rid: str | Column = "id") -> DataFrame:
    """Add ``fold`` = ``h(salt, key) mod n_folds`` for the key (horizon, rid)."""
    key = report_key_text(horizon, rid)
    return rows.withColumn("fold", (salted_hash(salt, key) % n_folds).cast("int"))


def scaling_stats(train: DataFrame, cols: Sequence[str], require_values: bool = True) -> DataFrame:
    """Per column, in one pass over ``train``: count, mean and filled deviation.

    ``mean`` averages the non-null values; a column with no value at all makes
    the job fail with an error naming it, or gets a mean and deviation of 0 with
    ``require_values=False``. ``stddev`` is the sample deviation
    after gaps are filled with the mean. Filling with the mean adds values at
    the mean, which leave the sum of squared deviations unchanged, so it
    follows from the observed values: ``sqrt(var_pop * n / (rows - 1))``; 0 for
    a constant column and null with fewer than two rows.
    """
    # Long rows (one per row and column) keep the aggregate small enough for
    # generated code; three buffers per column in one wide row would not be.
    long = train.select(*cols).unpivot([], list(cols), "attr", "_x")
    per = long.groupBy("attr").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("_x").alias("n"),
        F.avg("_x").alias("_mean"),
        F.var_pop("_x").alias("_v"),
    )
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "attr string")
    every = names.join(per, "attr", "left")
    # Both columns fail, so that a job that reads only one of them does too.
    no_value = F.coalesce(F.col("n"), F.lit(0)) == 0
    failure = F.raise_error(F.concat(F.lit("no training value for "), F.col("attr"))) if require_values else F.lit(0.0)
    return every.select(
        "attr",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when(no_value, failure).otherwise(F.col("_mean")).alias("mean"),
        F.when(no_value, failure).when(F.col("_rows") > 1,
               F.sqrt(F.col("_v") * F.col("n") / (F.col("_rows") - 1))).alias("stddev"),
    )


def _dot(features: Column, weights: Sequence[float]) -> Column:
    return sum((features[j] * F.lit(float(w)) for j, w in enumerate(weights)), F.lit(0.0))


def _dot_compact(features: Column, weights: Sequence[float]) -> Column:
    # Same left-to-right sum as ``_dot``, as one higher-order expression.
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


@dataclass
class Preparation:
    """Learned preparation of report ratios for models.

    ``means`` fill gaps, ``stddevs`` divide without centring (a zero deviation
    gives 0), ``loadings`` (components x ratios) project without centring.
    """

    columns: list[str]
    means: list[float]
    stddevs: list[float | None]
    loadings: list[list[float]] = field(default_factory=list)
    explained: list[float] = field(default_factory=list)

    def filled(self) -> list[Column]:
        return [F.coalesce(F.col(c), F.lit(float(m))) for c, m in zip(self.columns, self.means)]

    def scaled_array(self) -> Column:
        parts = []
        for v, s in zip(self.filled(), self.stddevs):
            if s is None:
                parts.append(F.lit(None).cast("double"))
            elif s == 0:
                parts.append(F.lit(0.0))
            else:
                parts.append(v / F.lit(float(s)))
        return F.array(*parts)

    def project(self, features: Column, compact: bool = False) -> Column:
        """Dot products with each component. ``compact`` keeps the expression small
        when it is fused with cleaning and scaling in one generated method."""
        dot = _dot_compact if compact else _dot
        return F.array(*[dot(features, w) for w in self.loadings])

    def scale(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return rows.select(*keep, self.scaled_array().alias("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> Preparation:
        return Preparation(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "preparation string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Preparation:
        return Preparation.from_json(spark.read.parquet(path).first()["preparation"])


def fit_scaling(train: DataFrame, cols: Sequence[str], require_values: bool = True) -> Preparation:
    """Learn means and filled deviations from training rows (two small results).

    A ratio without any training value fails the job. With
    ``require_values=False`` it becomes 0 in every row instead.
    """
    stats = {r["attr"]: r for r in scaling_stats(train, cols, require_values).collect()}
    return Preparation(
        list(cols), [stats[c]["mean"] for c in cols], [stats[c]["stddev"] for c in cols]
    )


def fit_pca(features: DataFrame, k: int, col: str = "features") -> tuple[list[list[float]], list[float]]:
    """Top ``k`` principal components of the array column ``col``.

    MLlib aggregates the covariance matrix across the cluster (its size is
    the square of the feature count) and decomposes it on the driver. Each
    component is signed so its largest-magnitude loading is positive.
    Returns the loadings (k x features) and explained-variance shares.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    vec = features.select(array_to_vector(col).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    pc = np.array(model.pc.toArray().T, dtype='float64')
    for i in range(pc.shape[0]):
        j = int(np.argmax(np.abs(pc[i])))
        if pc[i, j] < 0:
            pc[i] = -pc[i]
    return pc.tolist(), [float(x) for x in model.explainedVariance.toArray()]
