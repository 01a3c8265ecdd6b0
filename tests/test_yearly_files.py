"""Import of yearly CSV files. The deliveries are made up for the tests, dirty cells included."""

import csv
import os
from datetime import datetime

import pytest

from distresskit.sources.files import ingest_yearly_files, read_yearly_files, yearly_files
from distresskit.sources.reports import clean_reports, typed_reports

HEADER = ["id", "company_id", "fiscal_year", "received_at", "Attr1", "Attr2", "Attr64", "class"]
ODD_CELLS = ['a "b", c', "two\nlines", "two\r\nlines, and \"more\"", " 1.5\t", "−3", "\\", 'ends with "', "", "#kommentar", "1,25", "0.0", "-0", "?", "0", "1e400", "é漢"]


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])


def _row(i, cell, label="0"):
    return [str(i), str(i % 3), "2019", "2020-02-03 04:05:06.123456", cell, str(i) + ".5", "7", label]


def test_cells_with_quotes_and_line_breaks_survive(spark, scratch_dir):
    rows = [_row(i, cell) for i, cell in enumerate(ODD_CELLS)]
    _write(f"{scratch_dir}/csv_result-2year.csv", HEADER, rows)
    found = read_yearly_files(spark, yearly_files(spark, scratch_dir)).collect()
    cells = [c.replace("\r\n", "\n") for c in ODD_CELLS]
    assert sorted((int(r.id), r.Attr1 or "", r.Attr2, r["class"], r.horizon) for r in found) == [(i, c, f"{i}.5", "0", 2) for i, c in enumerate(cells)]


def test_files_in_other_column_orders_and_parts_make_one_clean_table(spark, scratch_dir):
    first = [_row(i, c) for i, c in enumerate(ODD_CELLS)]
    _write(f"{scratch_dir}/in/csv_result-1year.csv/part-0.csv", HEADER, first)
    _write(f"{scratch_dir}/in/csv_result-1year.csv/part-1.csv", HEADER[::-1], [r[::-1] for r in [*first, _row(99, "4", "1")]])
    _write(f"{scratch_dir}/in/csv_result-5year.csv", ["class", "id", "note", "Attr2"], [["1", "3", "x", "8"], ["", "4", "y, z", "?"], ["2b", "5", "", "-1e-3"]])
    table = ingest_yearly_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert table.columns == ["horizon", "id", "company_id", "fiscal_year", "received_at", "label", "ratios"]
    found = {(r.horizon, r.id): r for r in table.collect()}
    assert len(found) == table.count() == len(ODD_CELLS) + 1 + 3
    assert [found[1, i].ratios[0] for i in range(len(ODD_CELLS))] == [None, None, None, 1.5, None, None, None, None, None, None, 0.0, 0.0, None, None, None, None]
    assert found[1, 99].received_at == datetime(2020, 2, 3, 4, 5, 6, 123456) and found[1, 99].label == 1
    assert [(found[5, i].label, found[5, i].ratios[1], found[5, i].company_id) for i in (3, 4, 5)] == [(1, 8.0, None), (None, None, None), (None, -0.001, None)]
    assert all(len(r.ratios) == 64 for r in found.values())
    assert spark.read.parquet(f"{scratch_dir}/out").count() == table.count()


def test_no_files(spark, scratch_dir):
    _write(f"{scratch_dir}/notes.csv", ["a"], [["1"]])
    with pytest.raises(ValueError, match="no yearly files"):
        ingest_yearly_files(spark, scratch_dir)


def test_clean_reports_count_copies_once(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ratio_reports.parquet")
    assert clean_reports(raw.union(raw)).count() == raw.select("horizon", "id").distinct().count()
    assert typed_reports(raw).count() == raw.count()
