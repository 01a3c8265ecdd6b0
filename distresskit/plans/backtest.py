"""Back-tests of outside risk scorers against realised bankruptcy outcomes.

Each scorer's latest score per report is paired with the report's label; the
jobs below evaluate the scorers' alert flags and scores on those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distresskit.operators import evaluation as ev
from distresskit.operators.scores import latest_scores, scored_pairs, with_labels
from distresskit.session import run_dir
from distresskit.sources.reports import ingest_reports, labelled
from distresskit.sources.tables import REPORT_KEY, read_table

CUTOFFS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _report_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "ratio_reports")
    return ingest_reports(raw, [], ()).select(*REPORT_KEY, "label")


def latest_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scorer's latest score per report, with the report's label."""
    scores = read_table(spark, base_dir, "risk_scores")
    return with_labels(latest_scores(scores), _report_labels(spark, base_dir)).select(
        *REPORT_KEY, "scorer", "score_id", "score", "flagged", "scored_at", "label"
    )


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_pairs(latest_risk_scores(spark, base_dir))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score row whose report has a 0/1 label, with that label."""
    scores = read_table(spark, base_dir, "risk_scores").select("score_id", *REPORT_KEY)
    labels = labelled(_report_labels(spark, base_dir))
    return scores.join(labels, list(REPORT_KEY), "inner").select("score_id", *REPORT_KEY, "label")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tp, fp, tn, fn of each scorer's alert flag."""
    return ev.confusion_counts(_pairs(spark, base_dir), ["scorer"])


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-prediction counts of each scorer's alert flag."""
    return ev.confusion_matrix(_pairs(spark, base_dir), ["scorer"])


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 variants and RMSE of each scorer's flag."""
    return ev.classification_metrics(_pairs(spark, base_dir), ["scorer"])


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of each scorer's score."""
    return ev.roc_auc(_pairs(spark, base_dir), ["scorer"])


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each scorer from at most 1,000 score bins."""
    return ev.roc_auc_binned(_pairs(spark, base_dir), ["scorer"])


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of each scorer at every distinct score."""
    return ev.roc_curve(_pairs(spark, base_dir), ["scorer"])


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of each scorer at a ladder of cut-offs."""
    return ev.threshold_metrics(_pairs(spark, base_dir), ["scorer"], CUTOFFS)


def metrics_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC, accuracy and recall of each scorer within each yearly horizon."""
    pairs = _pairs(spark, base_dir)
    by = ["scorer", "horizon"]
    auc = ev.roc_auc(pairs, by)
    hard = ev.classification_metrics(pairs, by)
    return hard.join(auc, by).select("scorer", "horizon", "n", "n_pos", "auc", "accuracy", "recall")


def leaderboard(pairs: DataFrame) -> DataFrame:
    """Scorers ranked by exact AUC, with the metrics of their alert flags."""
    auc = ev.roc_auc(pairs, ["scorer"])
    hard = ev.classification_metrics(pairs, ["scorer"])
    board = hard.join(auc, "scorer")
    # One row per scorer: the ranking window sees only a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("auc").desc_nulls_last(), F.col("scorer")))
    return board.select(
        "scorer",
        F.col("n").alias("n_scored"),
        "auc", "accuracy", "precision", "recall", "f1_positive", "f1_weighted", "rmse",
        rank.alias("rank"),
    )


def scorer_leaderboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the scorers; the back-test table is written and read back."""
    board = leaderboard(_pairs(spark, base_dir))
    path = out_dir or run_dir(spark, "scorer_leaderboard")
    board.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scorer_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each scorer's probabilities can be taken at face value.

    Over the scored pairs, per scorer and probability decile bin (width 0.1):
    pairs, mean score and the observed bankruptcy rate. A calibrated scorer
    has a mean score close to the rate in every bin.
    """
    return ev.calibration(_pairs(spark, base_dir), ["scorer"], bins=10)


def scorer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two scorers, their AUCs on the reports both scored and the standard error of the gap.

    A gap of less than about two standard errors can be chance.
    """
    return ev.compare_ranking(_pairs(spark, base_dir), "scorer", REPORT_KEY)
