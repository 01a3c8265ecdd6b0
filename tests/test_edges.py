"""Edge cases: tables without rows, odd cells, constant ratios, and scans of narrow jobs."""

import pytest
from pyspark.errors import PySparkException

from distresskit.functions.cells import cell_class
from distresskit.operators.features import scaling_stats
from distresskit.operators.profile import feature_correlation, feature_summary, missing_profile
from distresskit.plans import exploration, modeling
from distresskit.session import run_dir
from distresskit.sources.files import read_yearly_files


def test_line_break_after_a_number_is_junk(spark):
    rows = spark.createDataFrame([("1.5\n",), (" 1.5\t",)], "x string").select(cell_class("x").alias("c")).collect()
    assert [r.c for r in rows] == ["junk", "number"]


def test_tables_without_rows_keep_a_row_for_each_ratio(spark):
    none = spark.createDataFrame([], "label int, Attr1 double, Attr2 double")
    assert sorted(tuple(r) for r in missing_profile(none, ["Attr1", "Attr2"]).collect()) == [("Attr1", 0, 0, None), ("Attr2", 0, 0, None)]
    assert {r.attr for r in feature_summary(none, ["Attr1", "Attr2"]).collect()} == {"Attr1", "Attr2"}


def test_ratio_constant_over_shared_rows_has_no_correlation(spark):
    rows = [(0.1, 1.0 * k, 2.0 * k) for k in range(50)] + [(1e6, None, 3.0)]
    found = {(r.attr_a, r.attr_b): r.correlation for r in feature_correlation(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert found["a", "b"] is None
    assert found["b", "c"] == pytest.approx(1)


@pytest.mark.parametrize("column", ["mean", "stddev"])
def test_ratio_without_training_value_fails(spark, column):
    rows = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    with pytest.raises(PySparkException, match="no training value for b"):
        scaling_stats(rows, ["a", "b"]).select("attr", column).collect()


@pytest.mark.parametrize("job, ratios", [(modeling.train_test_split, 0), (modeling.cv_folds, 0), (exploration.family_values_long, None)])
def test_narrow_jobs_scan_few_ratios(spark, sf0001, job, ratios):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    read = scan[scan.index("[") : scan.index("]")].count("Attr")
    assert read == ratios if ratios is not None else 0 < read < 64


def test_yearly_files_stack_by_name_and_by_position(spark, scratch_dir):
    first, second = f"{scratch_dir}/1.csv", f"{scratch_dir}/2.csv"
    for path, text in ((first, "Attr1,class\n?,0\n"), (second, "class,Attr1\n1,0.5\n")):
        with open(path, "w") as f:
            f.write(text)
    files = {1: first, 2: second}
    assert sorted(map(tuple, read_yearly_files(spark, files).select("horizon", "Attr1", "class").collect())) == [(1, "?", "0"), (2, "0.5", "1")]
    assert sorted(map(tuple, read_yearly_files(spark, files, by_name=False).collect())) == [("1", "0.5", 2), ("?", "0", 1)]


def test_output_folder_comes_from_the_session(spark):
    assert run_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
