"""Jobs that profile and validate report deliveries.

Each job reads the tables under ``base_dir`` and returns a DataFrame; nothing
is collected. They answer the exploratory questions asked before modelling:
which ratios are incomplete, how imbalanced the outcome is, which cells are
junk, which rows were delivered twice, and how the ratios are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from distresskit.operators import density as D
from distresskit.operators import profile as P
from distresskit.operators import quality as Q
from distresskit.operators.drift import ratio_drift
from distresskit.operators.features import split_train_test
from distresskit.operators.trend import last_known_report
from distresskit.operators.versions import current_versions, report_versions
from distresskit.session import run_dir
from distresskit.sources.reports import REPORT_ATTRIBUTES, ingest_presence, ingest_reports, ingest_requests
from distresskit.sources.tables import read_table, ratio_columns


def _reports(spark: SparkSession, base_dir: str, ratios: bool = True,
             attributes: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, base_dir, "ratio_reports")
    cols = ratio_columns(raw)
    return ingest_reports(raw, cols if ratios else [], attributes), cols


def _presence(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    raw, cols = _raw(spark, base_dir)
    return ingest_presence(raw, cols), cols


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, base_dir, "ratio_reports")
    return raw, ratio_columns(raw)


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells of every ratio over report rows."""
    reports, cols = _presence(spark, base_dir)
    return P.missing_profile(reports, cols)


def missing_profile_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells of every ratio within each yearly file."""
    reports, cols = _presence(spark, base_dir)
    return P.missing_profile(reports, cols, ["horizon"]).select(
        "horizon", "attr", "n_rows", "n_missing", "missing_fraction"
    )


def missing_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing shares of every ratio for bankrupt and surviving companies."""
    reports, cols = _presence(spark, base_dir)
    return P.missing_by_class(reports, cols)


def missing_vs_bankruptcy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bankruptcy rate with each ratio missing versus present."""
    reports, cols = _presence(spark, base_dir)
    return P.missing_vs_bankruptcy(reports, cols)


def row_missing_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of reports by number of missing ratios."""
    reports, cols = _presence(spark, base_dir)
    return P.row_missing_distribution(reports, cols)


def raw_cell_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of question tokens, zero tokens, numbers and junk per ratio."""
    raw, cols = _raw(spark, base_dir)
    return P.raw_cell_profile(P.raw_cell_classes(raw, cols), cols)


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every ratio."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_summary(reports, cols)


def feature_summary_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of every ratio within each yearly file."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_summary_by_horizon(reports, cols).select(
        "horizon", "attr", "n", "mean", "stddev", "missing_fraction"
    )


def feature_summary_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of every ratio for bankrupt and surviving companies."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_summary_by_class(reports, cols)


def outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the interquartile fences of every ratio."""
    reports, cols = _reports(spark, base_dir)
    return P.outlier_counts(reports, cols)


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quantiles 1%, 25%, 50%, 75%, 99% of every ratio."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_quantiles_approx(reports, cols)


def distinct_values_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every ratio."""
    reports, cols = _reports(spark, base_dir)
    return P.distinct_values_approx(reports, cols)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and share per label, ranked by frequency."""
    reports, _ = _reports(spark, base_dir, ratios=False)
    return P.class_distribution(reports).select("label", "n", "share", "rank")


def class_distribution_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and share per label within each yearly file."""
    reports, _ = _reports(spark, base_dir, ratios=False)
    return P.class_distribution(reports, ["horizon"]).select("horizon", "label", "n", "share")


def top_reporting_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten companies filing the most reports."""
    reports, _ = _reports(spark, base_dir, ratios=False, attributes=("company_id",))
    return P.top_reporting_companies(reports, 10)


def late_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports received a year or more after their fiscal year ended."""
    reports, _ = _reports(spark, base_dir, ratios=False, attributes=("fiscal_year", "received_at"))
    return P.late_reports(reports, 365)


def class_slice(spark: SparkSession, base_dir: str, attr: str = "Attr1", label: int = 1) -> DataFrame:
    """Values of one ratio within one class (default: Attr1 of bankrupt companies)."""
    raw = read_table(spark, base_dir, "ratio_reports")
    return P.class_slice(ingest_reports(raw, [attr], ()), attr, label)


def repeated_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reloaded rows and resent reports per yearly file."""
    raw, cols = _raw(spark, base_dir)
    return Q.repeated_row_report(raw, cols)


def content_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports that repeat an earlier report's content under another id."""
    raw, cols = _raw(spark, base_dir)
    return Q.content_duplicates(raw, cols)


def report_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine flags of every report."""
    raw, cols = _raw(spark, base_dir)
    return Q.report_quality_flags(raw, cols)


def request_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, junk and repeated content of every scoring request."""
    req = read_table(spark, base_dir, "scoring_requests")
    return Q.request_quality_flags(req, ratio_columns(req))


def restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each resubmission changes in its report."""
    reports, cols = _reports(spark, base_dir)
    resub = read_table(spark, base_dir, "ratio_resubmissions")
    return Q.restatement_diff(reports, resub, cols)


def family_values_long(
    spark: SparkSession, base_dir: str, family: str = "leverage", exclude: tuple[str, ...] = ("Attr37",)
) -> DataFrame:
    """Cleaned values of one ratio family as long rows (default: leverage minus Attr37)."""
    attrs = Q.family_ratios(read_table(spark, base_dir, "ratio_definitions"), family, exclude)
    reports = ingest_reports(read_table(spark, base_dir, "ratio_reports"), attrs, ())
    return Q.family_values_long(reports, attrs)


KEY_RATIOS = ("Attr1", "Attr2", "Attr3", "Attr10")


def _class_values(reports: DataFrame, attrs=KEY_RATIOS, label: int = 1) -> DataFrame:
    rows = reports.where(F.col("label") == label).select(*attrs)
    return rows.unpivot([], list(attrs), "attr", "value").where(F.col("value").isNotNull())


def class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histograms of Attr1, Attr2, Attr3 and Attr10 among bankrupt companies."""
    raw = read_table(spark, base_dir, "ratio_reports")
    return D.histogram(_class_values(ingest_reports(raw, list(KEY_RATIOS), ())), ["attr"])


def class_kde(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curves of Attr1, Attr2, Attr3 and Attr10 among bankrupt companies."""
    raw = read_table(spark, base_dir, "ratio_reports")
    return D.kde(_class_values(ingest_reports(raw, list(KEY_RATIOS), ())), ["attr"])


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of ratios."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_correlation(reports, cols)


def feature_label_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratios ranked by how well each alone separates the classes."""
    reports, cols = _reports(spark, base_dir)
    return P.feature_label_auc(reports, cols)


def profile_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory profile in one run.

    Returns, per ratio, the missing count and the mean of its present values
    (the fill value). Also writes under ``out_dir``: the missing-value profile,
    the class distribution and, from a copy with gaps filled by those means and
    Attr37 dropped, histograms and density curves of Attr1, Attr2, Attr3 and
    Attr10 among bankrupt companies.
    """
    from distresskit.operators.reshape import count_null, per_ratio
    from distresskit.session import run_dir

    reports, cols = _reports(spark, base_dir)
    reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir or run_dir(spark, "profile_reports")
    try:
        summary = per_ratio(reports, cols, {"n_missing": count_null, "mean_value": F.avg})
        summary.write.parquet(f"{out}/missing_profile")
        summary = spark.read.parquet(f"{out}/missing_profile")
        P.class_distribution(reports).write.parquet(f"{out}/class_distribution")
        means = {r["attr"]: r["mean_value"] for r in summary.collect()}
        kept = [c for c in cols if c != "Attr37"]
        filled = reports.select(
            "label", *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if means[c] is not None
                       else F.col(c) for c in kept]
        )
        values = _class_values(filled)
        D.histogram(values, ["attr"]).write.parquet(f"{out}/class_histogram")
        D.kde(values, ["attr"]).write.parquet(f"{out}/class_kde")
    finally:
        reports.unpersist()
    return summary


def company_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's reports by fiscal year, with the change of the key ratios since the year before.

    Reports are summed up by company and year first, so a company that files a
    large share of all reports is a few rows by the time years are compared. A
    change is null unless the year right before has a report and both means exist.
    """
    raw = read_table(spark, base_dir, "ratio_reports").where(F.col("company_id").isNotNull())
    reports = ingest_reports(raw, KEY_RATIOS, ("company_id", "fiscal_year"))
    years = reports.groupBy("company_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.min(F.when(F.col("label") == 1, F.col("horizon"))).cast("int").alias("years_to_bankruptcy"),
        *[F.avg(c).alias(c) for c in KEY_RATIOS],
    )
    company = Window.partitionBy("company_id").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(company) == F.col("fiscal_year") - 1
    changes = [(F.col(c), F.when(follows, F.col(c) - F.lag(c).over(company)).alias(f"{c}_change")) for c in KEY_RATIOS]
    return years.select("company_id", "fiscal_year", "n_reports", "years_to_bankruptcy", *[x for pair in changes for x in pair])


def request_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each ratio of the scoring requests has drifted from the training reports."""
    reports, cols = _reports(spark, base_dir)
    requests = ingest_requests(read_table(spark, base_dir, "scoring_requests").select(*cols))
    return ratio_drift(split_train_test(reports).where("is_train"), requests, cols)


def apply_resubmissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report table with the current version of every report, written to ``out_dir``."""
    out = out_dir or run_dir(spark, "current_reports")
    reports, later = (report_versions(read_table(spark, base_dir, name)) for name in ("ratio_reports", "ratio_resubmissions"))
    current_versions(reports, later).write.parquet(out)
    return spark.read.parquet(out).select(
        "horizon", "id", "resubmission_id", "company_id", "fiscal_year", "received_at", "label", "ratios"
    )


def request_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each scoring request's ratios have moved since the company's last report known by then."""
    raw = read_table(spark, base_dir, "ratio_reports")
    cols = ratio_columns(raw)
    requests = ingest_requests(read_table(spark, base_dir, "scoring_requests"), cols)
    last = last_known_report(ingest_reports(raw, [], REPORT_ATTRIBUTES), requests)
    reports = ingest_reports(raw, cols, ()).select(
        F.col("horizon").alias("last_horizon"), F.col("id").alias("last_id"), F.array(*cols).alias("_old")
    )
    asked = requests.select("request_id", "fiscal_year", F.array(*cols).alias("_new"))
    return asked.join(last.join(reports, ["last_horizon", "last_id"]), "request_id", "left").select(
        "request_id", "last_horizon", "last_id", (F.col("fiscal_year") - F.col("last_year")).alias("years_since"),
        F.zip_with("_new", "_old", lambda new, old: new - old).alias("changes"),
    )
