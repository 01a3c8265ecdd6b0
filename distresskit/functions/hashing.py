"""Portable, partition-independent hashes of report keys.

A split or fold must not change when the data is repartitioned or re-read in
another order, and it must be reproducible outside Spark. The recipe is:

* key text ``k`` of a report is ``"<horizon>/<id>"``, such as ``3/1225``;
* ``h(s, k)`` is the first eight hex digits of the MD5 of ``"<s>:<k>"``,
  read as an unsigned 32-bit integer;
* a uniform draw in [0, 1) is ``h / 2**32``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def report_key_text(horizon: str | Column = "horizon", rid: str | Column = "id") -> Column:
    """Key text ``horizon/id`` of a report."""
    h = F.col(horizon) if isinstance(horizon, str) else horizon
    i = F.col(rid) if isinstance(rid, str) else rid
    return F.concat(h.cast("string"), F.lit("/"), i.cast("string"))


def salted_hash(salt: str | Column, key_text: Column) -> Column:
    """``h(salt, key)``: first 32 bits of MD5(salt:key) as a non-negative bigint."""
    s = F.lit(salt) if isinstance(salt, str) else salt.cast("string")
    digest = F.md5(F.concat(s, F.lit(":"), key_text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(salt: str | Column, key_text: Column) -> Column:
    """A draw in [0, 1) derived from ``h(salt, key)``."""
    return salted_hash(salt, key_text).cast("double") / F.lit(TWO_POW_32)
