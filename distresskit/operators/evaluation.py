"""Classification metrics over (group, label, score, prediction) rows.

All metrics are aggregations grouped by the caller's columns (a scorer, a
model, a horizon...), so many models or scorers are evaluated in one pass.
Undefined ratios are null rather than errors.

Exact AUC groups the rows by distinct score, then needs, for each score, the
number of negatives below it: a running total that
:func:`distresskit.operators.cumulative.cumulative_sums` computes without
sending a whole group to one task. The binned AUC instead maps scores to at
most 1,000 equal-frequency bins from a quantile sketch, so its final running
total is over a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distresskit.operators.cumulative import cumulative_sums
from distresskit.session import materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def confusion_counts(pairs: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group."""
    y, p = F.col(label), F.col(prediction)
    return pairs.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def confusion_matrix(pairs: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts of each (label, prediction) combination that occurs, per group."""
    return pairs.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def metrics_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Accuracy, precision, recall, positive and weighted F1 and RMSE from tp/fp/tn/fn.

    Weighted F1 averages the F1 of each class taken as positive, weighted by
    its share of rows; an undefined F1 counts as 0.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    f1_pos = _ratio(2 * tp, 2 * tp + fp + fn)
    f1_neg = _ratio(2 * tn, 2 * tn + fn + fp)
    weighted = (
        (tp + fn) / n * F.coalesce(f1_pos, F.lit(0.0))
        + (tn + fp) / n * F.coalesce(f1_neg, F.lit(0.0))
    )
    return counts.select(
        *by,
        n.alias("n"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        f1_pos.alias("f1_positive"),
        F.when(n > 0, weighted).alias("f1_weighted"),
        F.when(n > 0, F.sqrt((fp + fn) / n)).alias("rmse"),
    )


def classification_metrics(pairs: DataFrame, by: Sequence[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Metrics of hard predictions per group."""
    return metrics_from_counts(confusion_counts(pairs, by, label, prediction), by)


def _score_counts(pairs: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    return pairs.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"),
        F.count_if(F.col(label) == 0).alias("_n"),
    )


def roc_auc(pairs: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Result: group columns, n_pos, n_neg, auc (null when a class is absent).
    """
    by = list(by)
    counts = _score_counts(pairs, by, label, score)
    cum = cumulative_sums(counts, by, ["_s"], ["_n"], prefix="_cum")
    # Negatives strictly below a score, plus half of those tied with it.
    part = cum.groupBy(*by).agg(
        F.sum(F.col("_p") * (F.col("_cum_n") - 0.5 * F.col("_n"))).alias("_num"),
        F.sum("_p").cast("bigint").alias("n_pos"),
        F.sum("_n").cast("bigint").alias("n_neg"),
    )
    return part.select(
        *by,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def roc_curve(pairs: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """One ROC point per group and distinct score: shares of each class scoring at least it."""
    by = list(by)
    counts = _score_counts(pairs, by, label, score)
    cum = cumulative_sums(counts, by, ["_s"], ["_p", "_n"], prefix="_ge", descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_p").alias("_tp"), F.sum("_n").alias("_tn"))
    return cum.join(F.broadcast(totals), by).select(
        *by,
        F.col("_s").alias("threshold"),
        _ratio(F.col("_ge_p"), F.col("_tp")).alias("tpr"),
        _ratio(F.col("_ge_n"), F.col("_tn")).alias("fpr"),
    )


def roc_auc_binned(pairs: DataFrame, by: Sequence[str], label: str = "label", score: str = "score",
                   bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """ROC AUC per group from at most ``bins`` equal-frequency score bins.

    Bin edges come from a mergeable quantile sketch (one pass); rows are
    bucketed with a vectorised search against the edges of their group; pairs
    in the same bin count as ties. The per-group edge lists are bounded by
    ``bins`` and the number of groups, and are shipped to the tasks.
    """
    by = list(by)
    probs = [i / bins for i in range(1, bins)]
    edges_df = pairs.where(F.col(label).isin(0, 1)).groupBy(*by).agg(
        F.percentile_approx(F.col(score).cast("double"), probs, accuracy).alias("_edges")
    )
    edges = {tuple(r[c] for c in by): sorted(set(r["_edges"])) for r in edges_df.collect()}

    import numpy as np

    key_names = list(by)

    @F.pandas_udf("int")
    def to_bin(s: pd.Series, *keys: pd.Series) -> pd.Series:
        out = np.zeros(len(s), dtype="int32")
        frame = pd.DataFrame({f"k{i}": k for i, k in enumerate(keys)})
        groups = frame.groupby(list(frame.columns), sort=False).indices if key_names else {(): np.arange(len(s))}
        for key, idx in groups.items():
            k = key if isinstance(key, tuple) else (key,)
            e = np.asarray(edges.get(k, []), dtype="float64")
            out[idx] = np.searchsorted(e, s.to_numpy(dtype="float64")[idx], side="left")
        return pd.Series(out)

    binned = pairs.where(F.col(label).isin(0, 1)).select(
        *by, F.col(label).alias("_y"), to_bin(F.col(score).cast("double"), *[F.col(c) for c in by]).alias("_b")
    )
    per_bin = binned.groupBy(*by, "_b").agg(
        F.count_if(F.col("_y") == 1).alias("_p"), F.count_if(F.col("_y") == 0).alias("_n")
    )
    # At most ``bins`` rows per group reach this window.
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bin.withColumn("_cum_n", F.sum("_n").over(w))
    part = cum.groupBy(*by).agg(
        F.sum(F.col("_p") * (F.col("_cum_n") - 0.5 * F.col("_n"))).alias("_num"),
        F.sum("_p").alias("_P"),
        F.sum("_n").alias("_N"),
    )
    return part.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *by, (F.col("_num") / (F.col("_P") * F.col("_N"))).alias("auc")
    )


def threshold_metrics(pairs: DataFrame, by: Sequence[str], cutoffs: Sequence[float],
                      label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall and positive F1 per group at each score cut-off (score >= t)."""
    by = list(by)
    y, s = F.col(label), F.col(score)
    names = [f"c{i}" for i in range(len(cutoffs))]
    wide = pairs.groupBy(*by).agg(
        F.count_if(y == 1).alias("_pos"),
        *[
            F.struct(
                F.lit(float(t)).alias("cutoff"),
                F.count_if(s >= t).alias("n_predicted"),
                F.count_if((s >= t) & (y == 1)).alias("tp"),
            ).alias(nm)
            for t, nm in zip(cutoffs, names)
        ],
    )
    long = wide.unpivot([*by, "_pos"], names, "_c", "_m").select(*by, "_pos", "_m.*")
    tp, npred, pos = F.col("tp"), F.col("n_predicted"), F.col("_pos")
    return long.select(
        *by,
        "cutoff",
        "n_predicted",
        _ratio(tp, npred).alias("precision"),
        _ratio(tp, pos).alias("recall"),
        _ratio(2 * tp, npred + pos).alias("f1_positive"),
    )


def calibration(pairs: DataFrame, by: Sequence[str], bins: int = 10, label: str = "label",
                score: str = "score") -> DataFrame:
    """Reliability table: per group and equal-width probability bin, the mean
    score against the observed share of label 1.

    Scores in [0, 1] fall in ``bins`` bins of equal width, the last closed on
    the right. One aggregation; bins without pairs are absent.
    """
    s = F.col(score).cast("double")
    b = F.least(F.floor(s * bins), F.lit(bins - 1)).cast("int")
    return pairs.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("bankrupt_rate"),
    ).select(
        *by, "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        "n", "mean_score", "bankrupt_rate",
    )


def compare_ranking(pairs: DataFrame, by: str, key: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Whether one member of ``by`` ranks the same rows better than another, with the gap's standard error.

    ``pairs`` has one row for each ``key`` and member. For every two members,
    named ``<by>_a`` and ``<by>_b``, only keys that both scored count. The error
    is DeLong's: it rests on how each row's place among the rows of the other
    label differs between both members. It needs two rows of each label; an AUC
    needs one of each.

    Rows are first counted by their two scores. Places come from running totals
    over the distinct scores of each member, so no group is sorted in one task.
    """
    a, b = f"{by}_a", f"{by}_b"
    one = pairs.where(F.col(label).isin(0, 1)).select(*key, F.col(by).alias(a), F.col(label).alias("_y"), F.col(score).cast("double").alias("_s0"))
    other = pairs.select(*key, F.col(by).alias(b), F.col(score).cast("double").alias("_s1"))
    counts = materialize(one.join(other, list(key)).where(F.col(a) < F.col(b)).groupBy(a, b, "_s0", "_s1").agg(
        F.count_if(F.col("_y") == 1).alias("_p"), F.count_if(F.col("_y") == 0).alias("_n")
    ), "score_pairs")
    totals = counts.groupBy(a, b).agg(F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"))
    sides = counts.select(a, b, "_p", "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_side"), F.col(f"_s{i}").alias("_s")) for i in (0, 1)
    ])).alias("_x")).select(a, b, "_x.*", "_p", "_n").groupBy(a, b, "_side", "_s").agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    places = cumulative_sums(sides, [a, b, "_side"], ["_s"], ["_p", "_n"], prefix="_upto").join(F.broadcast(totals), [a, b]).select(
        a, b, "_side", "_s",
        F.try_divide(F.col("_upto_n") - 0.5 * F.col("_n"), "n_neg").alias("_u"),
        F.try_divide(F.col("n_pos") - F.col("_upto_p") + 0.5 * F.col("_p"), "n_pos").alias("_v"),
    )
    for i in (0, 1):
        own = places.where(F.col("_side") == i).select(a, b, F.col("_s").alias(f"_s{i}"), F.col("_u").alias(f"_u{i}"), F.col("_v").alias(f"_v{i}"))
        counts = counts.join(own, [a, b, f"_s{i}"])

    def spread(n: str, of: str) -> Column:
        """Sample variance of the members' difference in ``of``, divided by its number of rows."""
        gap, rows = F.col(f"{of}0") - F.col(f"{of}1"), F.sum(n)
        squares = F.sum(F.col(n) * gap * gap) - F.try_divide(F.pow(F.sum(F.col(n) * gap), F.lit(2)), rows)
        return F.when(rows > 1, F.try_divide(F.greatest(squares, F.lit(0.0)), (rows - 1) * rows))

    return counts.groupBy(a, b).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        *[F.try_divide(F.sum(F.col("_p") * F.col(f"_u{i}")), F.sum("_p")).alias(f"auc_{m}") for i, m in enumerate("ab")],
        F.sqrt(spread("_p", "_u") + spread("_n", "_v")).alias("std_error"),
    )
