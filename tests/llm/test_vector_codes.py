"""Vector codes against plain k-means on small vectors made up for the test."""

import numpy as np
import pytest

from distresskit.llm import vector_codes
from distresskit.llm.vector_codes import compress_vectors, hilbert_places, nearest_entries, shortlist

SCHEMA = "vec_id long, label int, embedding array<float>, part int, row string"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[2] is not None and all(v is not None and np.isfinite(v) for v in r[2])), key=lambda r: r[0])
    x = np.floor(np.array([r[2] for r in rows], np.float32).astype(float) * 1024).astype(int).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest(p):
        distances = ((x[:, p, None] - books[p]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        for p in range(parts):
            code, _ = nearest(p)
            for e in set(code.tolist()):
                books[p, e] = x[code == e, p].sum(0) // (code == e).sum()
    found = [nearest(p) for p in range(parts)]
    return sorted((r[0], r[1], [int(c[i]) for c, _ in found], int(sum(d[i] for _, d in found))) for i, r in enumerate(rows)), books


@pytest.mark.parametrize("size", [3, 400])
def test_codes_equal_plain_k_means(spark, monkeypatch, size):
    monkeypatch.setattr(vector_codes, "BLOCK_PARTS", 16)
    r = np.random.default_rng(size)
    centres = r.normal(size=(5, 8)) * 9
    rows = [(int(i), int(i % 3), (centres[i % 5] + r.normal(size=8) * (i % 7) / 50).tolist(), 1, "x") for i in r.permutation(size)]
    rows += [(size + i, None, [0.25] * 8, 1, "x") for i in range(size // 3)]  # one vector many times
    rows += [(9001, 1, None, 1, "x"), (9002, 1, [None] + [0.0] * 7, 1, "x"), (9003, 1, [float("nan")] * 8, 1, "x"), (9004, 1, [float("-inf")] * 8, 1, "x")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=6, rounds=3)
    expected, expected_books = plain_codes(rows, 2, 6, 3)
    assert sorted((tuple(x) for x in coded.select("vec_id", "label", "codes", "error").collect()), key=lambda x: x[0]) == expected
    assert books.tolist() == expected_books.tolist()


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, [1.0, 2.0], 1, "x")] * 3 + [(2, 1, [1.5, 2.0], 1, "x")]
    coded, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2, rounds=1)
    assert sorted(r.vec_id for r in coded.collect()) == [1, 1, 1, 2]
    coded, books = compress_vectors(spark.createDataFrame([(1, 1, None, 1, "x")], SCHEMA))
    assert coded.collect() == [] and books.size == 0


def test_shortlists_hold_the_nearest_entries():
    r = np.random.default_rng(1)
    entries, shorter = r.integers(-900, 900, (40, 4)), 0
    for _ in range(200):
        points = r.integers(-900, 900, 4) + r.integers(-60, 60, (20, 4))
        able = shortlist(entries, points.min(0), points.max(0))
        assert set(nearest_entries(points, entries)[0]) <= set(able)
        shorter += len(able) < 20
    assert shorter > 150


def test_large_components_are_exact():
    points, entries = np.array([[1 << 27, 3], [5, -(1 << 27)]]), np.array([[1 << 27, 1], [4, -(1 << 27)], [1 << 27, 5]])
    found, distance = nearest_entries(points, entries)
    assert found.tolist() == [0, 1] and distance.tolist() == [4, 1]


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = hilbert_places(grid, 3)
    assert sorted(places) == list(range(512))
    assert (abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()
