"""Joins that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def join_small(rows: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with ``few``, which should be a written table of narrow rows.

    ``few`` is counted first. Up to ``most`` rows it is broadcast, so ``rows``
    need no shuffle; beyond that both sides are shuffled. The result is the same.
    """
    return rows.join(F.broadcast(few) if few.count() <= most else few, on, how)
