"""Updating the report table, and drift on small values made up for the test."""

import random

from distresskit.operators.drift import ratio_drift


def test_drift_equals_comparison_at_every_threshold(spark):
    r = random.Random(8)
    a = [(r.choice([None, -0.0, 0.0, 1.0, r.gauss(0, 9)]), 1.0, None, 2.0) for _ in range(300)]
    b = [(r.choice([None, 0.0, 1.0, 5.0, r.gauss(3, 9)]), None, 1.0, 3.0) for _ in range(90)]
    names = ["w", "x", "y", "z"]
    schema = ", ".join(f"{c} double" for c in names)
    found = {d.attr: d for d in ratio_drift(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), names).collect()}
    own, other = ([v[0] for v in rows if v[0] is not None] for rows in (a, b))
    gap = max(abs(sum(v <= t for v in own) / len(own) - sum(v <= t for v in other) / len(other)) for t in own + other)
    assert abs(found["w"].distance - gap) < 1e-12 and found["w"].missing_training == 1 - len(own) / 300
    assert found["x"].distance is None and found["x"].missing_requests == 1 and found["z"].distance == 1
    empty = ratio_drift(spark.createDataFrame([], schema), spark.createDataFrame(b, schema), names).collect()
    assert {(d.missing_training, d.distance) for d in empty} == {(None, None)} and len(empty) == 4
