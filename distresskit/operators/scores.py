"""Outside risk scores: latest score per report and scorer, realised labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.sources.tables import REPORT_KEY

SCORE_FIELDS = ("score_id", "score", "flagged", "scored_at")


def normalised_scorer(c: str = "scorer") -> F.Column:
    """Scorer name trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest score of each (report key, normalised scorer).

    Latest means the largest ``scored_at``, ties to the larger ``score_id``.
    ``max_by`` is an ordinary aggregate, so a rescored pair is resolved with
    map-side partial aggregation and no sort.
    """
    order = F.struct("scored_at", "score_id")
    latest = (
        scores.withColumn("scorer", normalised_scorer())
        .groupBy(*REPORT_KEY, "scorer")
        .agg(F.max_by(F.struct(*SCORE_FIELDS), order).alias("_l"))
    )
    return latest.select(*REPORT_KEY, "scorer", *[F.col(f"_l.{c}").alias(c) for c in SCORE_FIELDS])


def with_labels(scored: DataFrame, reports: DataFrame, how: str = "left") -> DataFrame:
    """Attach each report's label by report key (null when absent)."""
    labels = reports.select(*REPORT_KEY, "label")
    return scored.join(labels, list(REPORT_KEY), how)


def scored_pairs(latest_labelled: DataFrame) -> DataFrame:
    """Latest scores with a non-null score and a 0/1 label; prediction from the flag."""
    return latest_labelled.where(
        F.col("score").isNotNull() & F.col("label").isin(0, 1)
    ).withColumn("prediction", F.when(F.col("flagged"), 1).otherwise(0))
