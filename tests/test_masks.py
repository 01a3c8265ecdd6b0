"""Packed codes, and presence flags against the values themselves on odd cells made up for the test."""

from pyspark.sql import functions as F

from distresskit.functions.cells import clean_ratio, is_present
from distresskit.functions.masks import pack_codes, unpack_code

CELLS = ["?", "0", " 0\t", "0.0", "-0", "00", ".5", "5.", ".", "", None, " 1.5 ", "1.5\n", "1e400", "-1E-400", "1e5", "inf", "NaN", "1" * 299, "1" * 310, "1" * 310 + "e-20",
         "−3", "1,25", "1d", "0x1", "+7", "--7", "1 2", " 1", "e", "1e", "0 0"]


def test_presence_equals_having_a_clean_value(spark):
    rows = spark.createDataFrame([(c,) for c in CELLS], "x string").select("x", is_present("x").alias("a"), clean_ratio("x").isNotNull().alias("b")).collect()
    assert [r.x for r in rows if r.a != r.b] == [] and sum(r.a for r in rows) > 8


def test_codes_survive_packing(spark):
    for bits, count in ((1, 64), (1, 130), (2, 64), (2, 5)):
        codes = [(7 * j + j // 3) % (1 << bits) for j in range(count)]
        packed = spark.range(1).select(pack_codes([F.lit(c) for c in codes], bits).alias("p"))
        assert list(packed.select(*[unpack_code(F.col("p"), j, bits).alias(f"c{j}") for j in range(count)]).first()) == codes
