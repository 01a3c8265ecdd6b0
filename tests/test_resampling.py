import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from distresskit.operators import neighbors
from distresskit.operators.neighbors import approx_knn, cells_of, exact_knn, halve, learn_cuts, nearest, pick_pivots, within_reach
from distresskit.operators.smote import smote
from distresskit.plans import modeling
from distresskit.session import materialize

SCHEMA = "horizon int, id bigint, features array<double>, label int"


def _brute_knn(points, k):
    out = {}
    for h, i, x in points:
        d = sorted((float(np.linalg.norm(np.array(x) - np.array(y))), h2, i2)
                   for h2, i2, y in points if (h2, i2) != (h, i))
        out[(h, i)] = [(h2, i2) for _, h2, i2 in d[:k]]
    return out


def test_exact_knn_matches_brute_force_with_twins(spark):
    rnd = random.Random(1)
    pts = [(1 + j % 3, j, [float(rnd.randint(-3, 3)) for _ in range(4)]) for j in range(120)]
    pts += [(5, 1000 + j, list(pts[0][2])) for j in range(3)]  # exact twins of the first point
    df = spark.createDataFrame(pts, "horizon int, id bigint, features array<double>")
    got = {}
    for r in exact_knn(df, 5, block_size=16).collect():
        got.setdefault((r["horizon"], r["id"]), []).append((r["rank"], (r["nb_horizon"], r["nb_id"])))
    want = _brute_knn(pts, 5)
    assert len(got) == len(pts)
    for key, lst in got.items():
        assert [nb for _, nb in sorted(lst)] == want[key]


def test_exact_knn_copies_points_once_a_tile_and_not_once_a_block(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "TILES", 2)
    written = []
    monkeypatch.setattr(neighbors, "materialize", lambda df, job: written.append(materialize(df, job)) or written[-1])
    rnd = random.Random(2)
    pts = [(1 + j % 2, j, [rnd.gauss(0, 1) for _ in range(6)]) for j in range(400)]
    pts += [(3, j, pts[j % 3][2]) for j in range(20)]  # some points have many twins, others none
    found = exact_knn(spark.createDataFrame(pts, "horizon int, id bigint, features array<double>"), 5, block_size=16).orderBy("horizon", "id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault((r["horizon"], r["id"]), []).append((r["nb_horizon"], r["nb_id"]))
    assert got == _brute_knn(pts, 5)
    assert sum(df.count() for df in written) <= 2 * len(pts)


def test_exact_knn_needs_more_points_than_k(spark):
    df = spark.createDataFrame([(1, j, [float(j)]) for j in range(5)], "horizon int, id bigint, features array<double>")
    with pytest.raises(ValueError):
        exact_knn(df, 5)


def _pairs(found):
    return {(r["horizon"], r["id"], r["nb_horizon"], r["nb_id"]) for r in found}


def test_approximate_neighbours_of_bankrupt_reports(spark, data_root):
    """At least 95% of the true neighbours, though each point is compared with few others."""
    points = modeling._minority(modeling.prepare(spark, f"{data_root}/sf0.1").scaled)
    n, exact = points.count(), _pairs(exact_knn(points, 5).collect())
    found = approx_knn(points, 5, cell_size=-(-n // 16), trees=14).collect()  # 16 cells a tree
    assert len(exact & _pairs(found)) >= 0.95 * len(exact)
    assert len({(r["horizon"], r["id"]) for r in found}) == n


def test_cells_stay_balanced_with_far_and_equal_points():
    rng = np.random.default_rng(3)
    x = rng.standard_cauchy((4000, 8))
    x[:1500] = x[0]
    noise = rng.uniform(-1, 1, len(x))
    cells = np.bincount(cells_of(x, noise, learn_cuts(x[::2], noise[::2], 4, rng)), minlength=16)
    assert len(cells) == 16 and cells.min() > 125 and cells.max() < 500
    halves = list(halve(x, noise, 300, rng))
    assert sorted(np.concatenate(halves)) == list(range(4000)) and {len(h) for h in halves} == {250}


def test_far_blocks_are_skipped_and_near_ones_are_not():
    rng = np.random.default_rng(5)
    blocks = [rng.normal(size=(50, 6)) + 30 * rng.normal(size=6) for _ in range(20)]
    x = np.vstack(blocks)
    pivots = pick_pivots(x, 8)
    to_pivots = np.linalg.norm(x[:, None] - pivots, axis=2)
    ranges = to_pivots.reshape(20, 50, 8)
    bound = np.full(len(x), 4.0)
    reach = within_reach(to_pivots, bound, ranges.min(1), ranges.max(1))
    true = (np.linalg.norm(x[:, None] - x, axis=2) <= 4.0).reshape(len(x), 20, 50).any(2)
    assert not (true & ~reach).any()
    assert (~reach).mean() > 0.8


def test_nearest_finds_ties_that_rounding_hides():
    refs = np.array([[1e4 + j % 3, 0.5] for j in range(90)])
    found, distance = nearest(refs[:3], refs, 5, np.arange(3))
    assert found.tolist() == [[3, 6, 9, 12, 15], [4, 7, 10, 13, 16], [5, 8, 11, 14, 17]] and not distance.any()


def _line_case(spark):
    rows = [(1, j, [float(j % 7), float(j % 5)], 0) for j in range(20)]
    rows += [(2, i, [float(i), float(i)], 1) for i in range(6)]
    return spark.createDataFrame(rows, SCHEMA)


def test_smote_counts_and_segments(spark):
    rows = _line_case(spark)
    nbs = exact_knn(rows.where("label = 1").select("horizon", "id", "features"), 5)
    out = smote(rows, nbs, 5, seed=42, keep_base=True)
    synth = out.where("is_synthetic").collect()
    assert len(synth) == 14
    assert out.where("label = 1").count() == out.where("label = 0").count() == 20
    for r in synth:
        x, y = r["features"]
        assert x == pytest.approx(y) and 0.0 <= x <= 5.0
        assert r["horizon"] is None and r["id"] is None
    per_base = {}
    for r in synth:
        per_base[r["base_id"]] = per_base.get(r["base_id"], 0) + 1
    assert sorted(per_base.values()) == [2, 2, 2, 2, 3, 3]
    originals = {(r["horizon"], r["id"]): r["features"] for r in out.where("not is_synthetic").collect()}
    assert originals == {(r["horizon"], r["id"]): r["features"] for r in rows.collect()}


def test_smote_is_reproducible(spark):
    rows = _line_case(spark)
    nbs = exact_knn(rows.where("label = 1").select("horizon", "id", "features"), 5)
    a = sorted(tuple(r["features"]) for r in smote(rows, nbs, 5, seed=42).collect())
    b = sorted(tuple(r["features"]) for r in smote(rows.repartition(3), nbs, 5, seed=42).collect())
    assert a == b


def test_synthetic_reports_are_not_written_before_they_are_read(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(modeling, "materialize", lambda df, job: written.append(materialize(df, job)) or written[-1])
    made = modeling.smote_resample(spark, sf0001).count()
    assert written and max(df.count() for df in written) < made


def test_synthetic_rows_are_made_by_several_tasks(spark):
    rows = [(1, j, [float(j), 1.0], 0) for j in range(2000)] + [(2, i, [float(i), 0.5], 1) for i in range(100)]
    rows = spark.createDataFrame(rows, SCHEMA)
    nbs = exact_knn(rows.where("label = 1").select("horizon", "id", "features"), 5)
    made = smote(rows, nbs, 5).where("is_synthetic").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 1900
    assert len(made) == spark.sparkContext.defaultParallelism


def test_few_cores_need_few_copies_of_each_point():
    assert [neighbors.tiles_for(15_000, cores) for cores in (1, 8, 12, 100)] == [2, 4, 5, 8]
    assert neighbors.tiles_for(1_000_000, 8) == 16


def test_backtests_write_components_and_not_ratios(spark, monkeypatch):
    written, rnd, cols = [], random.Random(4), [f"Attr{j}" for j in range(1, 13)]
    monkeypatch.setattr(modeling, "materialize", lambda df, job: written.append(materialize(df, job)) or written[-1])
    rows = [(1, i, int(i % 8 == 0), *(rnd.gauss(i % 8 == 0, 1) for _ in cols)) for i in range(160)]
    reports = spark.createDataFrame(rows, f"horizon int, id bigint, label int, {', '.join(f'{c} double' for c in cols)}")
    scored = modeling.fit_and_predict(reports.where("id < 120"), reports.where("id >= 120"), cols).collect()
    assert {r.id for r in scored} == set(range(120, 160)) and all(0 < r.probability < 1 for r in scored)
    assert [len(df.first()["features"]) for df in written] == [modeling.N_COMPONENTS]


def test_smote_needs_more_minority_rows_than_k(spark):
    rows = spark.createDataFrame(
        [(1, j, [float(j)], 0) for j in range(10)] + [(2, j, [float(j)], 1) for j in range(5)], SCHEMA)
    with pytest.raises(ValueError):
        smote(rows, rows.limit(0), 5)
