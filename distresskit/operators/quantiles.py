"""Exact and approximate quantiles per group, with bounded memory per task.

Spark's exact ``percentile``/``median`` keeps every distinct value of a group in
one aggregation buffer, which does not survive a group of billions of values.
The exact path here first counts each distinct value (map-side combined, so
heavy ties cost nothing), then finds the values at the wanted ranks with the
distributed running totals of :mod:`distresskit.operators.cumulative`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.operators.cumulative import cumulative_sums


def value_counts(long: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-null values per group with their multiplicity: group, ``_v``, ``_c``."""
    vals = long.where(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("_v")
    )
    return vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))


def ranked_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Value counts with ``_cum_c``: how many values of the group are <= each value.

    The result is backed by a table written once to the shared folder, so
    later passes (quantiles, fences, moments) read it instead of recomputing
    the counts.
    """
    return cumulative_sums(counts, list(group_cols), ["_v"], ["_c"], prefix="_cum")


def quantiles_of(cum: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles from :func:`ranked_values` output."""
    group_cols = list(group_cols)
    sizes = cum.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    # Two target ranks per quantile (the neighbours of p * (n - 1)); one small
    # row each, so the join below is a hash join against a tiny table.
    pos = [(float(p), F.lit(float(p)) * (F.col("_n") - 1)) for p in probs]
    targets = sizes.select(
        *group_cols,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(q).alias("q"), F.lit(end).alias("end"),
                             (F.floor(x) if end == 0 else F.ceil(x)).alias("r"),
                             (x - F.floor(x)).alias("frac"))
                    for q, x in pos
                    for end in (0, 1)
                ]
            )
        ).alias("_hit"),
    )
    # A distinct value covers ranks [cum - c, cum).
    hits = cum.join(F.broadcast(targets), group_cols, "inner").where(
        (F.col("_cum_c") - F.col("_c") <= F.col("_hit.r")) & (F.col("_hit.r") < F.col("_cum_c"))
    )
    picked = hits.groupBy(*group_cols, F.col("_hit.q").alias("q")).agg(
        F.max(F.when(F.col("_hit.end") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_hit.end") == 1, F.col("_v"))).alias("_hi"),
        F.first("_hit.frac").alias("_frac"),
    )
    return picked.select(
        *group_cols,
        "q",
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value"),
    )


def exact_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` within each group.

    The quantile at ``p`` sits at position ``p * (n - 1)`` of the sorted
    non-null values (from 0); between two positions the value is interpolated
    linearly, so ``p = 0.5`` is the usual median. Groups without values give
    no rows. Result: group columns, ``q``, ``value``.
    """
    cum = ranked_values(value_counts(long, group_cols, value_col), group_cols)
    return quantiles_of(cum, group_cols, probs)


def approx_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from Spark's mergeable quantile sketch; rank error <= n / accuracy."""
    group_cols = list(group_cols)
    agg = long.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, list(map(float, probs)), accuracy).alias("_qs")
    )
    return agg.select(
        *group_cols,
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                         F.col("_qs").alias("value"))
        ).alias("_z"),
    ).select(*group_cols, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
