"""Reading yearly report files as the provider ships them."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distresskit.session import run_dir
from distresskit.sources.reports import clean_reports

#: The horizon in a yearly file's name, such as ``csv_result-3year.csv``.
YEARLY_FILE = r"([0-9]+)year[^/]*\.csv"
# Quoted cells may hold commas, line breaks and doubled quotes.
_CSV = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}


def yearly_files(spark: SparkSession, folder: str, name: str = YEARLY_FILE) -> dict[int, list[str]]:
    """The report files anywhere below ``folder``, by the horizon in their name.

    A yearly file may also be a folder of that name that holds several parts.
    Files without a horizon in their path are left out.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")  # reads no content
    found: dict[int, list[str]] = {}
    for (path,) in sorted(listed.collect()):
        if horizons := re.findall(name, path):
            found.setdefault(int(horizons[-1]), []).append(path)
    return found


def read_yearly_files(spark: SparkSession, files: Mapping[int, str | Sequence[str]], by_name: bool = True) -> DataFrame:
    """Stack yearly CSV files with a header, keeping every cell as raw text.

    ``files`` maps each horizon, kept in a column ``horizon``, to a path or
    several. Columns are matched by name, whatever their order in a file, and
    one that a file lacks is null there; with ``by_name=False`` they are matched
    by position and named as in the first file. Commas, quotes and line breaks
    inside quoted cells stay there; the two characters of a Windows line break
    may come back as one.

    Since a line break can stand inside a cell, one task reads each file from
    its start. Large years should therefore come in several parts.
    """
    parts = [(horizon, path) for horizon, paths in files.items() for path in ([paths] if isinstance(paths, str) else paths)]
    if not parts:
        raise ValueError("there are no yearly files to read")
    with ThreadPoolExecutor(max_workers=16) as pool:  # each reads one line
        headers = list(pool.map(lambda part: tuple(spark.read.csv(part[1], **_CSV).columns), parts))
    alike: dict[tuple, list[str]] = {}
    for (horizon, path), header in zip(parts, headers):
        if header:  # an empty file has none
            alike.setdefault((horizon, header), []).append(path)
    tables = [
        spark.read.csv(paths, schema=", ".join(f"`{c}` string" for c in header), **_CSV).withColumn("horizon", F.lit(horizon))
        for (horizon, header), paths in alike.items()
    ]
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return reduce(DataFrame.union, tables)


def ingest_yearly_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the yearly files below ``folder`` as one clean, typed report table.

    The table is written to ``out_dir`` (by default a new folder under the
    session's shared one) and read back; see
    :func:`distresskit.sources.reports.clean_reports` for its columns.
    """
    out = out_dir or run_dir(spark, "clean_reports")
    clean_reports(read_yearly_files(spark, yearly_files(spark, folder))).write.parquet(out)
    return spark.read.parquet(out)
