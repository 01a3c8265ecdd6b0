"""Column expressions that read raw ratio text.

Ratio cells arrive as text. A cell is trimmed of surrounding spaces and tabs
and then falls in exactly one class:

* ``question`` -- the text ``?``, the provider's missing marker;
* ``zero``     -- the text ``0``, which the provider also uses for missing;
* ``number``   -- any other plain ASCII decimal (sign, digits with an optional
  point, optional exponent); ``0.0`` and ``-0`` are numbers;
* ``junk``     -- everything else, including empty text and null cells.

The cleaned value of a cell is its number for the ``number`` class and null
otherwise. Everything here is a plain Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw cell.
PAD_CHARACTERS = " \t"
# A plain ASCII decimal: optional sign, digits with an optional point (or a
# leading point), optional exponent with e or E. \z is the very end, where $
# would also match before a last line break.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same with padding on both sides, except for the token 0.
_PADDED_NUMBER = r"^[ \t]*(?!0[ \t]*\z)[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"
# A decimal without exponent and with fewer characters is always finite.
_SAFE_LENGTH = 300
# The two tokens that mean "missing".
QUESTION_TOKEN = "?"
ZERO_TOKEN = "0"

CELL_CLASSES = ("question", "zero", "number", "junk")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The cell text without surrounding spaces and tabs (null stays null)."""
    return F.btrim(_col(c), F.lit(PAD_CHARACTERS))


def cell_class(c: str | Column) -> Column:
    """One of ``question``, ``zero``, ``number`` or ``junk`` for a raw cell."""
    t = trimmed(c)
    return (
        F.when(t.isNull(), F.lit("junk"))
        .when(t == QUESTION_TOKEN, F.lit("question"))
        .when(t == ZERO_TOKEN, F.lit("zero"))
        .when(t.rlike(PLAIN_DECIMAL), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def is_junk(c: str | Column) -> Column:
    """True when the raw cell is neither a token nor a plain decimal."""
    t = trimmed(c)
    return (
        t.isNull() | ~((t == QUESTION_TOKEN) | (t == ZERO_TOKEN) | t.rlike(PLAIN_DECIMAL))
    )


def clean_ratio(c: str | Column) -> Column:
    """Cleaned double of a raw ratio cell; null for tokens, junk and nulls.

    A plain decimal too large for a double would parse to infinity; such a
    value carries no usable magnitude, so it is treated as missing too.
    """
    t = trimmed(c)
    parsed = t.try_cast("double")
    number = t.rlike(PLAIN_DECIMAL) & (t != ZERO_TOKEN)
    return F.when(number & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def is_present(c: str | Column) -> Column:
    """True where :func:`clean_ratio` gives a number, without parsing most of them."""
    cell = _col(c)
    short = (F.length(cell) < _SAFE_LENGTH) & ~F.contains(cell, F.lit("e")) & ~F.contains(cell, F.lit("E"))
    finite = F.abs(trimmed(cell).try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(cell.rlike(_PADDED_NUMBER) & (short | finite), F.lit(False))
