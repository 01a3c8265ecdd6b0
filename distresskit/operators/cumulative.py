"""Distributed running totals within groups.

A window ``sum(...) over (partition by g order by o)`` sorts each whole group in
one task, so one hot group (or one scorer holding a third of all scores) would
land on a single executor. Here the rows are instead range-partitioned on
``(g, o)``: a large group is spread over many partitions in order. Each
partition is sorted and streamed once, carrying the running total across
Arrow batches, and the totals of earlier partitions of the same group are added
from a small offset table with at most ``partitions + groups`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distresskit.session import run_dir

_PID = "_part"


def _running_totals(group_cols: list[str], sum_cols: list[str], out_cols: list[str]):
    def run(batches):
        import numpy as np
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key = None
        carry = np.zeros(len(sum_cols))
        for pdf in batches:
            if pdf.empty:
                continue
            # Rows arrive sorted by group, so each group is one contiguous run;
            # ngroup numbers the runs in order of appearance (the first is 0).
            if group_cols:
                codes = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
                first_key = tuple(pdf[c].iloc[0] for c in group_cols)
                end_key = tuple(pdf[c].iloc[-1] for c in group_cols)
            else:
                codes = np.zeros(len(pdf), dtype="int64")
                first_key = end_key = ()
            values = pdf[sum_cols].astype("float64").fillna(0.0)
            local = values.groupby(codes, sort=False).cumsum().to_numpy()
            if last_key is not None and first_key == last_key:
                local[codes == 0] += carry
            last_key = end_key
            carry = local[-1].copy()
            out = pdf.copy()
            for j, name in enumerate(out_cols):
                out[name] = local[:, j]
            out[_PID] = pid
            yield out

    return run


def cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    prefix: str = "cum_",
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><c>``: the inclusive running total of each ``c`` in ``sum_cols``.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``
    (descending if asked). Order values should be unique within a group;
    aggregate ties first. Totals are returned as doubles.
    """
    group_cols, order_cols, sum_cols = list(group_cols), list(order_cols), list(sum_cols)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order_exprs
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)

    out_cols = [f"{prefix}{c}" for c in sum_cols]
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(c, T.DoubleType()) for c in out_cols]
        + [T.StructField(_PID, T.IntegerType())]
    )
    # Range bounds come from a sample of the input, whose order after a shuffle
    # is not fixed; the local totals are therefore written once as a table in
    # the shared folder, so the offsets and the rows they are added to come from
    # the same partitioning (and a lost executor re-reads rather than re-samples).
    path = run_dir(spark, "running_totals")
    ranged.mapInPandas(_running_totals(group_cols, sum_cols, out_cols), schema).write.parquet(path)
    local = spark.read.parquet(path)

    totals = local.groupBy(_PID, *group_cols).agg(*[F.sum(c).alias(c) for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        _PID,
        *group_cols,
        *[F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(f"_off_{c}") for c in sum_cols],
    )
    joined = local.join(offsets, [_PID, *group_cols], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(o) + F.col(f"_off_{c}")).alias(o) for c, o in zip(sum_cols, out_cols)],
    )
