"""Profiles of report rows: missing values, cell classes, summaries, balance.

Every function takes already-ingested report rows (see
:func:`distresskit.sources.reports.ingest_reports`) unless it says otherwise,
and returns a small long-format DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distresskit.functions.cells import PLAIN_DECIMAL, QUESTION_TOKEN, ZERO_TOKEN, trimmed
from distresskit.functions.masks import pack_codes, unpack_code
from distresskit.operators.quantiles import approx_quantiles, quantiles_of, ranked_values, value_counts
from distresskit.operators.reshape import count_null, count_rows, per_ratio, to_long
from distresskit.sources.reports import labelled
from distresskit.sources.tables import REPORT_KEY


def missing_profile(reports: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, missing cells and missing share of every ratio, optionally per group."""
    out = per_ratio(reports, cols, {"n_rows": count_rows, "n_missing": count_null}, by)
    return out.withColumn("missing_fraction", F.try_divide("n_missing", "n_rows"))


def missing_by_class(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing counts and shares per ratio and label, labelled rows only."""
    return missing_profile(labelled(reports), cols, ["label"]).select(
        "attr", "label", "n_rows", "n_missing", "missing_fraction"
    )


def missing_vs_bankruptcy(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bankruptcy rate among rows with a ratio missing versus present."""
    lab = labelled(reports)
    label = F.col("label").cast("double")
    return per_ratio(
        lab,
        cols,
        {
            "n_missing": count_null,
            "n_present": lambda c: F.count(c),
            "rate_missing": lambda c: F.avg(F.when(c.isNull(), label)),
            "rate_present": lambda c: F.avg(F.when(c.isNotNull(), label)),
        },
    )


def row_missing_distribution(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How many report rows miss how many ratios."""
    m = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return reports.select(m.alias("n_missing")).groupBy("n_missing").agg(
        F.count(F.lit(1)).alias("n_reports")
    )


def raw_cell_classes(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Report rows with each raw ratio replaced by its class code.

    Codes: 0 question token, 1 zero token, 2 plain decimal, 3 junk (incl. null).
    Cells are classed at the scan and travel as two bits each. Copies agree in
    every column, so a ``distinct`` keeps one row per report.
    """
    def code(c: str):
        t = trimmed(c)
        return (
            F.when(t.isNull(), 3)
            .when(t == QUESTION_TOKEN, 0)
            .when(t == ZERO_TOKEN, 1)
            .when(t.rlike(PLAIN_DECIMAL), 2)
            .otherwise(3)
        )

    one = raw.select(*REPORT_KEY, pack_codes([code(c) for c in cols], 2).alias("_codes")).distinct()
    return one.select(*REPORT_KEY, *[unpack_code(F.col("_codes"), j, 2).alias(c) for j, c in enumerate(cols)])


def raw_cell_profile(coded: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts of each cell class per ratio over coded report rows."""
    return per_ratio(
        coded,
        cols,
        {
            "n_question": lambda c: F.count_if(c == 0),
            "n_zero_token": lambda c: F.count_if(c == 1),
            "n_number": lambda c: F.count_if(c == 2),
            "n_junk": lambda c: F.count_if(c == 3),
        },
    )


def feature_summary(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of every cleaned ratio."""
    return per_ratio(
        reports,
        cols,
        {
            "n": lambda c: F.count(c),
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min": F.min,
            "max": F.max,
        },
    )


def feature_summary_by_horizon(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per horizon and ratio: count, mean, sample deviation and missing share."""
    return per_ratio(
        reports,
        cols,
        {
            "n": lambda c: F.count(c),
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "missing_fraction": lambda c: F.count_if(c.isNull()) / F.count(F.lit(1)),
        },
        ["horizon"],
    )


def feature_summary_by_class(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per ratio and label: count, mean, sample deviation and exact median.

    Everything comes from one table of distinct values with their counts per
    (ratio, label): the median from running counts, and the moments from two
    small aggregations over it (mean first, then squared deviations from it).
    """
    lab = labelled(reports)
    long = to_long(lab.select("label", *cols), ["label"], cols)
    by = ["attr", "label"]
    cum = ranked_values(value_counts(long, by, "value"), by)
    v, c = F.col("_v"), F.col("_c")
    first = cum.groupBy(*by).agg(F.sum(c).alias("n"), (F.sum(v * c) / F.sum(c)).alias("mean"))
    spread = cum.join(F.broadcast(first), by).groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean"),
        F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_m2"),
    )
    stats = spread.select(
        *by, F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("_m2") / (F.col("n") - 1))).alias("stddev"),
    )
    med = quantiles_of(cum, by, [0.5]).select(*by, F.col("value").alias("median"))
    # A ratio with no value under a label present still gets a row (n = 0).
    every = lab.select("label").distinct().select(
        F.explode(F.array(*[F.lit(a) for a in cols])).alias("attr"), "label"
    )
    return (
        every.join(stats, by, "left")
        .join(med, by, "left")
        .select("attr", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                "mean", "stddev", "median")
    )


def outlier_counts(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact interpolated quartiles and counts outside the 1.5 IQR fences.

    Quartiles and fence counts both read one table of distinct values with
    their counts, so the reports are scanned once.
    """
    long = to_long(reports.select(*cols), [], cols)
    cum = ranked_values(value_counts(long, ["attr"], "value"), ["attr"])
    q = quantiles_of(cum, ["attr"], [0.25, 0.75])
    quart = q.groupBy("attr").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    fences = quart.select(
        "attr", "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high"),
    )
    counted = cum.join(F.broadcast(fences), "attr").groupBy("attr").agg(
        F.sum(F.when(F.col("_v") < F.col("_low"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_low"),
        F.sum(F.when(F.col("_v") > F.col("_high"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_high"),
    )
    return fences.join(counted, "attr").select("attr", "q1", "q3", "n_low", "n_high")


def feature_quantiles_approx(
    reports: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)
) -> DataFrame:
    """Sketch-based quantiles of every ratio (rank error at most n / 10000)."""
    long = to_long(reports.select(*cols), [], cols)
    return approx_quantiles(long, ["attr"], "value", probs)


def distinct_values_approx(reports: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values; -0.0 folds into 0.0.

    The sketches are built on long rows grouped by ratio: each group's buffer
    is one sketch, which keeps the aggregation on Spark's hash path; a single
    wide row of 64 sketches is far slower to update and merge.
    """
    long = to_long(reports.select(*cols), [], cols)
    return long.groupBy("attr").agg(
        F.approx_count_distinct(F.col("value") + F.lit(0.0), rsd).alias("n_distinct")
    )


def class_distribution(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reports per label with each label's share; ranked by frequency overall."""
    counts = (
        reports.where(F.col("label").isNotNull())
        .groupBy(*by, "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The grouped result has one row per (group, label), so these windows run on a
    # handful of rows, not on report rows.
    per_group = Window.partitionBy(*by) if by else Window.partitionBy()
    out = counts.withColumn("share", F.col("n") / F.sum("n").over(per_group))
    if not by:
        out = out.withColumn(
            "rank",
            F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label").asc())),
        )
    return out


def top_reporting_companies(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with most report rows and their share of all rows."""
    per_company = reports.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_reports"))
    total = reports.select(F.count(F.lit(1))).scalar()
    top = (
        per_company.where(F.col("company_id").isNotNull())
        .orderBy(F.col("n_reports").desc(), F.col("company_id").asc())
        .limit(k)
    )
    return top.select(
        "company_id",
        F.row_number().over(Window.orderBy(F.col("n_reports").desc(), F.col("company_id").asc()))
        .alias("rank"),
        "n_reports",
        (F.col("n_reports") / total).alias("share"),
    )


def late_reports(reports: DataFrame, min_days: int = 365) -> DataFrame:
    """Reports received ``min_days`` or more after 31 December of their fiscal year (UTC)."""
    year_end = F.unix_micros(
        F.make_timestamp(F.col("fiscal_year"), F.lit(12), F.lit(31), F.lit(0), F.lit(0),
                         F.lit(0), F.lit("UTC"))
    )
    days = F.floor((F.unix_micros("received_at") - year_end) / F.lit(86_400_000_000)).cast("int")
    return (
        reports.select("horizon", "id", "fiscal_year", days.alias("days_late"))
        .where(F.col("days_late") >= min_days)
    )


def class_slice(reports: DataFrame, attr: str, label: int) -> DataFrame:
    """Non-null values of one ratio among reports of one label."""
    return reports.where((F.col("label") == label) & F.col(attr).isNotNull()).select(
        "horizon", "id", F.col(attr).alias("value")
    )


def _pair_moments(cols: list[str]):
    """Per task and pair of ratios: count, means, and squares and products about these means."""

    def run(batches):
        import numpy as np
        import pandas as pd

        k, shift = len(cols), None
        n, sx, sxx, sxy = np.zeros((4, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            m = ~np.isnan(x)
            if shift is None and len(x):  # any value near the data keeps the sums well conditioned
                counts = m.sum(axis=0)
                shift = np.where(m, x, 0.0).sum(axis=0) / np.maximum(counts, 1)
            x0 = np.where(m, x - shift if shift is not None else x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            for c in range(k):  # extremes of every ratio over the rows where ratio c is present
                low[:, c] = np.minimum(low[:, c], np.where(m, x, np.inf)[m[:, c]].min(axis=0, initial=np.inf))
                high[:, c] = np.maximum(high[:, c], np.where(m, x, -np.inf)[m[:, c]].max(axis=0, initial=-np.inf))
        if shift is None:
            return
        rows = np.maximum(n, 1)
        mean = sx / rows
        i, j = np.triu_indices(k, 1)
        yield pd.DataFrame({
            "i": i.astype("int32"), "j": j.astype("int32"), "n": n[i, j],
            "mx": (mean + shift[:, None])[i, j], "my": (mean + shift[:, None])[j, i],
            "vx": (sxx - sx * mean)[i, j], "vy": (sxx - sx * mean)[j, i], "cxy": (sxy - sx * mean.T)[i, j],
            "lx": low[i, j], "hx": high[i, j], "ly": low[j, i], "hy": high[j, i],
        })

    return run


def feature_correlation(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of ratios over rows where both are present.

    One pass: each task folds its rows into pairwise moments about its own
    means, with matrix products, and gives one row per pair. The moments of all
    tasks are merged by what their means lie apart, so values far from 0 lose
    no precision. A ratio that is constant over the shared rows has no
    correlation, which its extremes tell exactly.
    """
    cols = list(cols)
    fields = ("n", "mx", "my", "vx", "vy", "cxy", "lx", "hx", "ly", "hy")
    parts = reports.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(
        _pair_moments(cols), "i int, j int, " + ", ".join(f"{f} double" for f in fields)
    )
    # One element a task: their number is bounded by the partitions of the reports.
    merged = parts.where("n > 0").groupBy("i", "j").agg(
        F.collect_list(F.struct("n", "mx", "my", "vx", "vy", "cxy")).alias("_parts"), F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("_x"), (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("_y"),
        (F.min("lx") < F.max("hx")).alias("_varied_x"), (F.min("ly") < F.max("hy")).alias("_varied_y"),
    )

    def about_mean(term) -> F.Column:
        return F.aggregate("_parts", F.lit(0.0), lambda total, p: total + term(p, p["mx"] - F.col("_x"), p["my"] - F.col("_y")))

    vx = about_mean(lambda p, dx, dy: p["vx"] + p["n"] * dx * dx)
    vy = about_mean(lambda p, dx, dy: p["vy"] + p["n"] * dy * dy)
    cov = about_mean(lambda p, dx, dy: p["cxy"] + p["n"] * dx * dy)
    pairs = reports.sparkSession.createDataFrame([(i, j) for j in range(len(cols)) for i in range(j)], "i int, j int")
    found = pairs.join(merged.select("i", "j", "n", "_varied_x", "_varied_y", vx.alias("vx"), vy.alias("vy"), cov.alias("cov")), ["i", "j"], "left")
    names = F.array(*[F.lit(c) for c in cols])
    varied = (F.col("n") >= 2) & F.col("_varied_x") & F.col("_varied_y") & (F.col("vx") > 0) & (F.col("vy") > 0)
    return found.select(
        F.element_at(names, F.col("i") + 1).alias("attr_a"),
        F.element_at(names, F.col("j") + 1).alias("attr_b"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(varied, F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
    )


def feature_label_auc(reports: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How well each ratio alone separates label 1 from label 0 (exact AUC), ranked."""
    from distresskit.operators.evaluation import roc_auc
    from distresskit.sources.tables import ratio_number

    long = to_long(labelled(reports).select("label", *cols), ["label"], cols).where(
        F.col("value").isNotNull()
    )
    auc = roc_auc(long, ["attr"], label="label", score="value")
    every = reports.sparkSession.createDataFrame([(c,) for c in cols], "attr string")
    scored = every.join(auc, "attr", "left").select(
        "attr",
        F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("n"),
        "auc",
        F.greatest(F.col("auc"), 1 - F.col("auc")).alias("strength"),
    )
    # One row per ratio: the ranking window runs over a bounded, tiny table.
    order = Window.orderBy(F.col("strength").desc_nulls_last(), ratio_number(F.col("attr")))
    return scored.withColumn("rank", F.row_number().over(order))
