import numpy as np
import pytest

from distresskit.operators.features import fit_pca, fit_scaling, scaling_stats


def test_impute_and_scale_examples(spark):
    df = spark.createDataFrame([(1.0, 5.0), (None, 5.0), (4.0, 5.0), (None, 5.0)], "a double, b double")
    stats = {r["attr"]: r for r in scaling_stats(df, ["a", "b"]).collect()}
    assert stats["a"]["mean"] == 2.5 and stats["a"]["n"] == 2
    filled = np.array([1.0, 2.5, 4.0, 2.5])
    assert stats["a"]["stddev"] == pytest.approx(filled.std(ddof=1))
    assert stats["b"]["stddev"] == 0.0


def test_scale_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0, 10.0), (2.0, 5.0, 30.0), (3.0, 5.0, 20.0)], "a double, b double, c double")
    prep = fit_scaling(df, ["a", "b", "c"])
    rows = [r["features"] for r in prep.scale(df, []).collect()]
    assert rows == [pytest.approx([1.0, 0.0, 1.0]), pytest.approx([2.0, 0.0, 3.0]), pytest.approx([3.0, 0.0, 2.0])]


def test_all_missing_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, empty double")
    with pytest.raises(Exception, match="empty"):
        fit_scaling(df, ["a", "empty"])


def test_pca_against_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    loadings, explained = fit_pca(df, 3)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for i in range(3):
        v = vecs[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(loadings[i], v, atol=1e-6)
        assert explained[i] == pytest.approx(vals[order[i]] / vals.sum(), rel=1e-6)
