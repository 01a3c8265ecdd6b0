"""Physical plans: built-in expressions only, and only needed columns scanned."""

import pytest

from distresskit.plans import backtest, exploration


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    exploration.missing_profile, exploration.raw_cell_profile, exploration.feature_summary,
    exploration.report_quality_flags, exploration.content_duplicates, backtest.latest_risk_scores,
    backtest.classification_metrics,
])
def test_no_row_at_a_time_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_label_only_job_scans_three_columns(spark, sf0001):
    plan = _plan(exploration.class_distribution(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    read = scan[scan.index("[") + 1: scan.index("]")]
    assert sorted(c.split("#")[0] for c in read.split(",")) == ["class", "horizon", "id"]


def test_late_reports_reads_no_ratio(spark, sf0001):
    plan = _plan(exploration.late_reports(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "Attr" not in scan[scan.index("["): scan.index("]")]
