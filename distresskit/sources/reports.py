"""Ingest of ratio reports, resubmissions and scoring requests.

A *report row* is a row of ``ratio_reports`` with exact repeats counted once.
Rows that agree on the report key ``(horizon, id)`` are exact copies of each
other, so one row per key remains; map-side partial aggregation drops copies
that share a partition before anything moves.

Each job asks only for the columns it uses, so the scan reads and the shuffle
carries nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distresskit.functions.cells import clean_ratio, is_present
from distresskit.functions.masks import pack_codes, unpack_code
from distresskit.session import materialize
from distresskit.sources.tables import REPORT_KEY, ratio_columns

REPORT_ATTRIBUTES = ("company_id", "fiscal_year", "received_at")
RATIOS = tuple(f"Attr{j}" for j in range(1, 65))
_TYPES = {"horizon": "int", "id": "bigint", "company_id": "bigint", "fiscal_year": "int", "received_at": "timestamp", "class": "int"}

REPEATED_KEYS = 2_000_000  # at most so many are broadcast


def apart_by_key(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose report key occurs once in ``rows``, and all others.

    Only keys are counted and moved. A report with all its ratios is hundreds of
    bytes wide and rarely loaded twice, so what compares rows with equal keys can
    leave most reports where they are.
    """
    key = F.xxhash64(*REPORT_KEY)  # keys that share a hash by chance merely count as repeated
    repeated = materialize(rows.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeated_keys")
    if repeated.count() > REPEATED_KEYS:
        return rows.where(F.lit(False)), rows
    return tuple(rows.join(F.broadcast(repeated), key == F.col("_key"), how) for how in ("left_anti", "left_semi"))


def distinct_reports(raw: DataFrame) -> DataFrame:
    """Raw report rows with exact repeats counted once (key-based)."""
    return raw.dropDuplicates(list(REPORT_KEY))


def typed_reports(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every row of ``raw`` with typed columns, ``label`` for ``class`` and all ratios, cleaned, in one array.

    Columns named in ``also`` stay as they are, others are left out, and a column that ``raw`` lacks is null. A value
    that doesn't fit its type is null too.
    """
    def value(c: str) -> Column:
        return F.col(c).try_cast(_TYPES[c]) if c in raw.columns else F.lit(None).cast(_TYPES[c])

    ratios = [clean_ratio(c) if c in raw.columns else F.lit(None).cast("double") for c in RATIOS]
    return raw.select(*(value(c).alias("label" if c == "class" else c) for c in _TYPES), F.array(*ratios).alias("ratios"), *also)


def clean_reports(raw: DataFrame) -> DataFrame:
    """One typed row for each report in ``raw``, however often it was loaded.

    Columns: horizon, id, company_id, fiscal_year, received_at, label and
    ``ratios``, the 64 cleaned values in order of their number. Cells are parsed
    at the scan, so numbers and no text are shuffled.
    """
    return typed_reports(raw).distinct()


def ingest_reports(
    raw: DataFrame,
    ratio_cols: Sequence[str] | None = None,
    attributes: Sequence[str] = REPORT_ATTRIBUTES,
    in_place: bool = False,
) -> DataFrame:
    """Report rows with cleaned ratios and ``class`` renamed to ``label``.

    Columns: horizon, id, the requested ``attributes`` (company_id,
    fiscal_year, received_at by default), label and the ratio columns of
    ``ratio_cols`` (all ``Attr`` columns by default) as doubles, null for
    tokens, junk and null cells.

    Only the requested columns are read and shuffled. Copies agree in every
    column, so a ``distinct`` over the key and those columns keeps one row per
    report; it has no aggregation buffers, which keeps the shuffle's aggregate
    in generated code. Cells are parsed after the shuffle, on the
    de-duplicated rows.

    With ``in_place`` keys are counted first, and only rows whose key occurs more
    than once are shuffled. This suits jobs that read most ratios.
    """
    cols = list(ratio_cols) if ratio_cols is not None else ratio_columns(raw)
    keep = [c for c in (*REPORT_KEY, *attributes) if c in raw.columns]
    one = raw.select(*keep, "class", *cols)
    if in_place:
        once, repeated = apart_by_key(one)
        one = once.unionByName(repeated.distinct())
    else:
        one = one.distinct()
    return one.select(
        *keep, F.col("class").cast("int").alias("label"), *[clean_ratio(c).alias(c) for c in cols]
    )


def ingest_presence(raw: DataFrame, ratio_cols: Sequence[str], attributes: Sequence[str] = ()) -> DataFrame:
    """As :func:`ingest_reports`, but each ratio is only true where it has a value and null where not.

    One bit a ratio is read from its text at the scan, so that no text is shuffled.
    """
    keep = [*REPORT_KEY, *attributes]
    one = raw.select(*keep, "class", pack_codes([is_present(c).cast("int") for c in ratio_cols], 1).alias("_present")).distinct()
    flags = [F.when(unpack_code(F.col("_present"), j, 1) == 1, True).alias(c) for j, c in enumerate(ratio_cols)]
    return one.select(*keep, F.col("class").cast("int").alias("label"), *flags)


def labelled(reports: DataFrame) -> DataFrame:
    """Report rows whose label is 0 or 1."""
    return reports.where(F.col("label").isin(0, 1))


def ingest_requests(raw: DataFrame, ratio_cols: Sequence[str] | None = None) -> DataFrame:
    """Scoring requests with cleaned ratios; one row per request, none dropped."""
    cols = list(ratio_cols) if ratio_cols is not None else ratio_columns(raw)
    others = [c for c in raw.columns if c not in cols]
    return raw.select(*others, *[clean_ratio(c).alias(c) for c in cols])
