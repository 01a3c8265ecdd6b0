import pytest
from pyspark.sql import functions as F

from distresskit.functions.cells import cell_class, clean_ratio, is_junk

# Made-up raw cells covering every class, with padding and junk forms.
CASES = [
    ("?", None, "question"),
    ("0", None, "zero"),
    (" 0\t", None, "zero"),
    ("0.0", 0.0, "number"),
    ("-0", -0.0, "number"),
    ("abc", None, "junk"),
    ("1e3", 1000.0, "number"),
    ("1.2346E-01", 0.12346, "number"),
    ("NaN", None, "junk"),
    ("inf", None, "junk"),
    ("-inf", None, "junk"),
    ("", None, "junk"),
    ("-", None, "junk"),
    ("null", None, "junk"),
    ("1,25", None, "junk"),
    ("#DIV/0!", None, "junk"),
    ("−0.25", None, "junk"),
    ("\t 12.5 ", 12.5, "number"),
    ("0.681780000000000052651217", 0.68178, "number"),
    (None, None, "junk"),
]


def test_clean_and_classes(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CASES], "raw string")
    rows = df.select(clean_ratio("raw").alias("v"), cell_class("raw").alias("c"),
                     is_junk("raw").alias("j")).collect()
    for (raw, value, cls), row in zip(CASES, rows):
        assert row["c"] == cls, raw
        assert row["j"] == (cls == "junk"), raw
        if value is None:
            assert row["v"] is None, raw
        else:
            assert row["v"] == pytest.approx(value), raw


def test_clean_is_a_builtin_expression(spark):
    df = spark.createDataFrame([("1.5",)], "raw string").select(clean_ratio("raw"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert df.first()[0] == 1.5


def test_hash_split_matches_known_value(spark):
    """The portable hash: h('42', k) is the first 32 bits of MD5('42:k')."""
    import hashlib

    from distresskit.functions.hashing import report_key_text, salted_hash

    df = spark.createDataFrame([(3, 1225), (1, 7)], "horizon int, id bigint")
    got = [r[0] for r in df.select(salted_hash("42", report_key_text())).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) for k in ("3/1225", "1/7")]
    assert got == want
