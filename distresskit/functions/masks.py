"""Small codes of many columns, packed into 64-bit numbers.

A report's ratios take hundreds of bytes as text, while what most profiles ask
of a cell (is it missing, what kind is it) takes a bit or two. Packed at the scan,
a report crosses a shuffle as one or two numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_codes(codes: Sequence[Column], bits: int) -> Column:
    """Pack non-negative codes below ``2**bits`` (1, 2 or 4 bits) into an array of longs."""
    per = 64 // bits
    numbers = []
    for first in range(0, len(codes), per):
        placed = [F.shiftleft(code.cast("long"), bits * place) for place, code in enumerate(codes[first : first + per])]
        numbers.append(F.aggregate(F.array(*placed), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))
    return F.array(*numbers)


def unpack_code(packed: Column, index: int, bits: int) -> Column:
    """The code at ``index`` of an array made by :func:`pack_codes`."""
    per = 64 // bits
    return F.shiftright(packed[index // per], bits * (index % per)).bitwiseAND(F.lit((1 << bits) - 1))
