"""Density histograms and Gaussian kernel density curves per group.

Both work on long rows (group columns plus one value) and keep row-level data
on the executors: small per-group statistics (count, range, quartiles,
deviation) are computed by aggregation and joined back, then every value
contributes to its bin or to nearby grid points and the contributions are
summed by an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.operators.quantiles import exact_quantiles

# A Gaussian kernel term exp(-z^2 / 2) is exactly 0.0 in double precision once
# |z| exceeds about 38.6, so grid points farther than this many bandwidths from
# a value receive nothing from it and are skipped.
KERNEL_REACH = 39.0


def _stats(long: DataFrame, by: list[str], value: str) -> DataFrame:
    return long.groupBy(*by).agg(
        F.count(value).alias("_n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.stddev_samp(value).alias("_s"),
    )


def histogram(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Density histogram per group with automatically chosen equal-width bins.

    With ``n`` values, range ``r`` and interpolated quartiles ``q1``, ``q3``:
    ``fd = 2 (q3 - q1) n^(-1/3)``, width ``w = min(max(fd, r / (2 sqrt n)),
    r / (log2 n + 1))`` and ``ceil(r / w)`` bins from min to max, each closed on
    the left and the last also on the right. A constant group gets one bin of
    width 1 centred on its value. Empty bins are included.
    Result: group columns, bin, lower, upper, n_in_bin, density.
    """
    by = list(by)
    vals = long.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    quart = exact_quantiles(vals, by, "_x", [0.25, 0.75]).groupBy(*by).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("_q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("_q3"),
    )
    n, r = F.col("_n"), F.col("_max") - F.col("_min")
    fd = 2 * (F.col("_q3") - F.col("_q1")) * F.pow(n, -1.0 / 3)
    width = F.least(F.greatest(fd, r / (2 * F.sqrt(n))), r / (F.log2(n) + 1))
    stats = _stats(vals, by, "_x").join(quart, by).select(
        *by, "_n",
        F.when(r == 0, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(r == 0, F.lit(1.0)).otherwise(r).alias("_r"),
        F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int").alias("_b"),
    )
    binned = vals.join(F.broadcast(stats), by).select(
        *by,
        F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_r") * F.col("_b")),
                F.col("_b") - 1).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n_in_bin"))
    # The number of bins is at most about 2 sqrt(n) per group.
    grid = stats.select(*by, "_n", "_lo", "_r", "_b",
                        F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("bin"))
    lower = F.col("_lo") + F.col("bin") * F.col("_r") / F.col("_b")
    upper = F.col("_lo") + (F.col("bin") + 1) * F.col("_r") / F.col("_b")
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n_in_bin"), F.lit(0)).cast("bigint").alias("n_in_bin"),
        (F.coalesce(F.col("n_in_bin"), F.lit(0)) / (F.col("_n") * (upper - lower))).alias("density"),
    )


def kde(long: DataFrame, by: Sequence[str], value: str = "value", points: int = 200,
        cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points per group (Scott's bandwidth).

    ``h = s n^(-1/5)`` with ``s`` the sample deviation; the grid runs from
    ``min - cut h`` to ``max + cut h``. Groups with ``n < 2`` or ``h = 0`` give
    no rows. Each value only visits grid points within ``KERNEL_REACH``
    bandwidths, which are the only ones it adds a non-zero term to.
    Result: group columns, point, x, density.
    """
    by = list(by)
    vals = long.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    h = F.col("_s") * F.pow(F.col("_n"), -0.2)
    stats = (
        _stats(vals, by, "_x")
        .withColumn("_h", h)
        .where((F.col("_n") >= 2) & (F.col("_h") > 0))
        .withColumn("_g0", F.col("_min") - cut * F.col("_h"))
        .withColumn("_dx", (F.col("_max") - F.col("_min") + 2 * cut * F.col("_h")) / (points - 1))
    )
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("_x") - reach - F.col("_g0")) / F.col("_dx")))
    last = F.least(F.lit(points - 1), F.floor((F.col("_x") + reach - F.col("_g0")) / F.col("_dx")))
    terms = (
        vals.join(F.broadcast(stats), by)
        .where(first <= last)
        .select(*by, "_x", "_h", "_g0", "_dx",
                F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    )
    gx = F.col("_g0") + F.col("point") * F.col("_dx")
    sums = terms.groupBy(*by, "point").agg(
        F.sum(F.exp(-0.5 * F.pow((gx - F.col("_x")) / F.col("_h"), 2))).alias("_k")
    )
    grid = stats.select(*by, "_n", "_h", "_g0", "_dx",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, [*by, "point"], "left").select(
        *by,
        "point",
        (F.col("_g0") + F.col("point") * F.col("_dx")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
    )
