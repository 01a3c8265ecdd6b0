"""Reading the input tables and naming their column families."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

REPORT_KEY = ("horizon", "id")
_RATIO_NAME = re.compile(r"^Attr(\d+)$")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column selection at the scan, so callers select
    what they need and Catalyst prunes the rest.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ratio_columns(df: DataFrame) -> list[str]:
    """The ratio columns ``Attr<j>`` of a frame, in numeric order."""
    found = [(int(m.group(1)), c) for c in df.columns if (m := _RATIO_NAME.match(c))]
    return [c for _, c in sorted(found)]


def ratio_number(attr_col):
    """Numeric part of an ``Attr<j>`` name as an int column expression."""
    from pyspark.sql import functions as F

    return F.regexp_extract(attr_col, r"(\d+)$", 1).cast("int")
