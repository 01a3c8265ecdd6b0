"""How far the ratios of one set of reports have moved from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.operators.cumulative import cumulative_sums
from distresskit.operators.reshape import to_long


def ratio_drift(training: DataFrame, requests: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per ratio: both groups' share of missing values, and the distance between their values.

    The distance is the largest difference, over all thresholds, between the
    shares of each group's values up to it (the Kolmogorov-Smirnov statistic).
    Both groups' values are counted together, value by value, so one running
    total over the distinct values gives every threshold. A share or distance of
    a group without rows or values is null.
    """
    both = training.select(*cols, F.lit(1).alias("_training")).unionByName(requests.select(*cols, F.lit(0).alias("_training")))
    own = F.col("_training") == 1
    present = F.col("_v").isNotNull()
    counts = to_long(both, ["_training"], cols).withColumnRenamed("value", "_v").groupBy("attr", "_v").agg(
        F.count_if(own & present).alias("t"), F.count_if(~own & present).alias("r"),
        F.count_if(own & ~present).alias("missing_t"), F.count_if(~own & ~present).alias("missing_r"),
    )
    upto = cumulative_sums(counts, ["attr"], ["_v"], ["t", "r"], prefix="upto_")
    sums = upto.groupBy("attr").agg(*[F.sum(c).alias(f"all_{c}") for c in ("t", "r", "missing_t", "missing_r")])
    gap = F.abs(F.try_divide("upto_t", "all_t") - F.try_divide("upto_r", "all_r"))
    found = upto.join(F.broadcast(sums), "attr").groupBy("attr").agg(
        F.first(F.try_divide("all_missing_t", F.col("all_t") + F.col("all_missing_t"))).alias("missing_training"),
        F.first(F.try_divide("all_missing_r", F.col("all_r") + F.col("all_missing_r"))).alias("missing_requests"),
        F.max(gap).alias("distance"),
    )
    names = training.sparkSession.createDataFrame([(c,) for c in cols], "attr string")
    return names.join(found, "attr", "left")
