"""Delivery checks: repeated rows, resent content, quarantine flags, restatements.

Content identity compares many text columns exactly. Rather than shuffling
all of them, each row carries a SHA-256 digest of an unambiguous JSON encoding
of its content (field names kept, nulls omitted), so equal content means equal
digest and the shuffles move 32 bytes per row. Groups of equal content are
found with an aggregation (map-side combined, so a hot group of copies costs no
more than any other), and only groups with more than one member are joined
back; adaptive execution broadcasts that side when it is small at run time and
splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.functions.cells import clean_ratio, is_junk
from distresskit.sources.reports import distinct_reports
from distresskit.sources.tables import REPORT_KEY


def content_digest(cols: Sequence[str]) -> F.Column:
    """SHA-256 of the JSON of ``cols``: equal exactly when the contents are equal."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def _earliest_twin(df: DataFrame, scope: Sequence[str], id_col: str, how: str = "left") -> DataFrame:
    """For each row, the smallest id among rows with the same digest and scope.

    Only digests shared by several rows are joined back; with ``how="inner"``
    rows of unique content drop out before the join.
    """
    scope = list(scope)
    groups = (
        df.groupBy(*scope, "_digest")
        .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_size"))
        .where(F.col("_size") > 1)
    )
    return df.join(groups.drop("_size"), [*scope, "_digest"], how)


def repeated_row_report(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, distinct rows and rows resent under a new id, per horizon."""
    content = ["company_id", "fiscal_year", "class", *cols]
    n_rows = raw.groupBy("horizon").agg(F.count(F.lit(1)).alias("n_rows"))
    dist = distinct_reports(raw.select(*REPORT_KEY, content_digest(content).alias("_digest")))
    # Within a horizon, a content group of g distinct rows holds g - 1 resent rows.
    per_h = dist.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("_digest").alias("_n_contents"),
    )
    return n_rows.join(per_h, "horizon").select(
        "horizon",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_distinct_rows") - F.col("_n_contents")).alias("n_resent"),
    )


def content_duplicates(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Report keys whose content repeats a report with a smaller id in the same horizon."""
    content = ["company_id", "fiscal_year", "class", *cols]
    dist = distinct_reports(raw.select(*REPORT_KEY, content_digest(content).alias("_digest")))
    twins = _earliest_twin(dist, ["horizon"], "id", how="inner")
    return twins.where(F.col("id") > F.col("_first")).select(
        "horizon", "id", F.col("_first").alias("original_id")
    )


def report_quality_flags(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per report: missing and junk ratio counts, null label or company, quarantine."""
    n_missing = sum((clean_ratio(c).isNull().cast("int") for c in cols), F.lit(0))
    n_junk = sum((is_junk(c).cast("int") for c in cols), F.lit(0))
    flags = raw.select(
        *REPORT_KEY,
        n_missing.alias("n_missing"),
        n_junk.alias("n_junk"),
        F.col("class").isNull().alias("null_label"),
        F.col("company_id").isNull().alias("null_company"),
    )
    return distinct_reports(flags).withColumn(
        "quarantined", F.col("null_label") | (F.col("n_junk") > 0)
    )


def request_quality_flags(requests: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per request: missing and junk ratio counts and the earliest identical request."""
    content = ["company_id", "horizon", "fiscal_year", *cols]
    n_missing = sum((clean_ratio(c).isNull().cast("int") for c in cols), F.lit(0))
    n_junk = sum((is_junk(c).cast("int") for c in cols), F.lit(0))
    flagged = requests.select(
        "request_id",
        n_missing.alias("n_missing"),
        n_junk.alias("n_junk"),
        content_digest(content).alias("_digest"),
        F.lit(0).alias("_scope"),
    )
    twins = _earliest_twin(flagged, ["_scope"], "request_id")
    return twins.select(
        "request_id",
        "n_missing",
        "n_junk",
        F.when(F.col("_first") < F.col("request_id"), F.col("_first")).alias("repeat_of"),
    )


def restatement_diff(reports: DataFrame, resubmissions: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How each resubmission changes its report: changed, filled and blanked ratios."""
    rs = resubmissions.select(
        "resubmission_id",
        *REPORT_KEY,
        F.col("class").cast("int").alias("_label_new"),
        *[clean_ratio(c).alias(f"_new_{c}") for c in cols],
    )
    base = reports.select(
        *REPORT_KEY, F.col("label").alias("_label_old"), *[F.col(c).alias(f"_old_{c}") for c in cols]
    )
    j = rs.join(base, list(REPORT_KEY), "inner")
    old = [F.col(f"_old_{c}") for c in cols]
    new = [F.col(f"_new_{c}") for c in cols]
    changed = sum(((o.isNotNull() & n.isNotNull() & (o != n)).cast("int")
                   for o, n in zip(old, new)), F.lit(0))
    filled = sum(((o.isNull() & n.isNotNull()).cast("int") for o, n in zip(old, new)), F.lit(0))
    blanked = sum(((o.isNotNull() & n.isNull()).cast("int") for o, n in zip(old, new)), F.lit(0))
    return j.select(
        "resubmission_id",
        *REPORT_KEY,
        changed.alias("n_changed"),
        filled.alias("n_filled"),
        blanked.alias("n_blanked"),
        F.coalesce(F.col("_label_old") != F.col("_label_new"), F.lit(False)).alias("label_changed"),
    )


def family_ratios(definitions: DataFrame, family: str, exclude: Sequence[str] = ()) -> list[str]:
    """Ratio names of one family in the data dictionary, minus ``exclude``.

    The dictionary has one row per ratio, so collecting the selection is a
    bounded read of metadata.
    """
    rows = (
        definitions.where(F.lower(F.trim("family")) == family.strip().lower())
        .select("attr")
        .collect()
    )
    keep = {r["attr"] for r in rows} - set(exclude)
    return sorted(keep, key=lambda a: (len(a), a))


def family_values_long(reports: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """One row per report and selected ratio with its cleaned value, nulls kept."""
    if not attrs:
        return reports.sparkSession.createDataFrame(
            [], "horizon int, id bigint, attr string, value double"
        )
    return reports.select(*REPORT_KEY, *attrs).unpivot(list(REPORT_KEY), list(attrs), "attr", "value")
