"""SMOTE oversampling of the minority class, distributed.

Synthetic rows are interpolated between a minority point ``b`` and one of its
nearest minority neighbours ``c``: ``b + u * (c - b)`` with one ``u`` in
[0, 1) shared by all features (Chawla et al., 2002). Oversampling grows the
minority class until it equals the majority.

Every minority point is the base of ``need // m`` or one more synthetic rows,
where ``need`` is the shortfall and ``m`` the minority count; the extra rows
go to the first ``need mod m`` points in a seeded hash order, ranked with the
distributed running count. The neighbour slot and ``u`` of each synthetic row
are drawn from seeded hashes of its base key and copy number, so the same seed
gives the same rows on any partitioning. A base is joined with its neighbours'
features by key; no data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distresskit.functions.hashing import report_key_text, salted_hash, uniform
from distresskit.operators.cumulative import cumulative_sums
from distresskit.session import materialize
from distresskit.sources.tables import REPORT_KEY

OUTPUT_COLUMNS = ("horizon", "id", "features", "label", "is_synthetic")


def class_counts(rows: DataFrame, label: str = "label") -> tuple[int, int]:
    """(majority count M, minority count m) for labels 0 and 1."""
    r = rows.agg(F.count_if(F.col(label) == 0).alias("M"), F.count_if(F.col(label) == 1).alias("m")).first()
    return int(r["M"]), int(r["m"])


def interpolate(base: str, other: str, share: str, width: int) -> Column:
    """The point that lies ``share`` of the way from ``base`` to ``other``, arrays of ``width`` numbers."""
    # Element by element: inside a higher-order function, Spark would draw ``share`` anew for each element.
    b, c, u = F.col(base), F.col(other), F.col(share)
    return F.array(*[b[j] + u * (c[j] - b[j]) for j in range(width)])


def smote(rows: DataFrame, neighbours: DataFrame, k: int = 5, seed: int = 42,
          keep_base: bool = False) -> DataFrame:
    """Oversample label 1 of ``rows`` along ``neighbours`` until the classes are equal.

    ``rows``: horizon, id, features, label (0/1). ``neighbours``: horizon, id,
    rank, nb_horizon, nb_id for the label-1 rows (from an exact or approximate
    search). Returns the input rows unchanged (``is_synthetic`` false) plus the
    synthetic rows (label 1, null key). With ``keep_base`` the synthetic rows
    also carry their base key as ``base_horizon`` and ``base_id``.
    """
    big, small = class_counts(rows)
    if small <= k:
        raise ValueError(f"SMOTE needs more than {k} minority rows, got {small}")
    originals = rows.select(*REPORT_KEY, "features", "label", F.lit(False).alias("is_synthetic"))
    if keep_base:
        originals = originals.withColumns(
            {"base_horizon": F.lit(None).cast("int"), "base_id": F.lit(None).cast("bigint")}
        )
    need = big - small
    if need <= 0:
        return originals

    per_base, extra = divmod(need, small)
    key = report_key_text()
    minority = rows.where(F.col("label") == 1).select(
        *REPORT_KEY, "features", salted_hash(F.lit(f"{seed}:order"), key).alias("_order"),
        F.lit(1).alias("_one"),
    )
    ranked = cumulative_sums(minority, [], ["_order", "horizon", "id"], ["_one"], prefix="_rank")
    quota = F.lit(per_base) + F.when(F.col("_rank_one") <= extra, 1).otherwise(0)
    # Each base gets its neighbours' features once; the copies are made last, so no join carries them.
    nb_features = rows.where(F.col("label") == 1).select(
        F.col("horizon").alias("nb_horizon"), F.col("id").alias("nb_id"), F.col("features").alias("_nb")
    )
    near = (
        neighbours.join(nb_features, ["nb_horizon", "nb_id"])
        .groupBy(*REPORT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "_nb"))).alias("_near"))
    )
    # Only the bases are written. The many synthetic rows are made from them whenever they are read,
    # so the bases lie in as many files as there are cores: few files would leave most cores idle.
    bases = ranked.select(*REPORT_KEY, F.col("features").alias("_base"), quota.alias("_quota")).where(F.col("_quota") > 0).join(near, list(REPORT_KEY))
    bases = materialize(bases.repartition(rows.sparkSession.sparkContext.defaultParallelism), "smote_bases")
    width = len(bases.select("_base").first()["_base"])
    copies = bases.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_quota"))))
    draw_key = F.concat(key, F.lit("#"), F.col("_copy").cast("string"))
    drawn = copies.select(
        *REPORT_KEY, "_base",
        F.get("_near", (salted_hash(F.lit(f"{seed}:slot"), draw_key) % F.size("_near")).cast("int"))["_nb"].alias("_nb"),
        uniform(F.lit(f"{seed}:gap"), draw_key).alias("_u"),
    )
    synth = drawn.select(
        F.lit(None).cast("int").alias("horizon"),
        F.lit(None).cast("bigint").alias("id"),
        interpolate("_base", "_nb", "_u", width).alias("features"),
        F.lit(1).alias("label"),
        F.lit(True).alias("is_synthetic"),
        F.col("horizon").alias("base_horizon"),
        F.col("id").alias("base_id"),
    )
    if not keep_base:
        synth = synth.drop("base_horizon", "base_id")
    return originals.unionByName(synth)
