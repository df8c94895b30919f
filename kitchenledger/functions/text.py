"""Column expressions that read the typed value out of exported text.

The exports spell a missing value as NULL, as an empty or blank string, or as
the word ``null`` in any case; numbers carry unit suffixes (``20km``,
``15 minute``); id lists are comma-separated text. Everything here is a
built-in Spark expression and runs in the JVM; the functions over lists are
evaluated outside generated code, so they are best applied to few rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# A whole number, a leading decimal number, and a wall-clock timestamp, in that order.
WHOLE_NUMBER = r"^[0-9]+$"
LEADING_DECIMAL = r"^([0-9]+(\.[0-9]+)?)"
LEADING_WHOLE = r"^([0-9]+)"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName) -> Column:
    """True when the text is NULL, blank, or the word 'null' in any case."""
    t = F.lower(F.trim(_col(c)))
    return F.coalesce(t.isin("", "null"), F.lit(True))


def present_text(c: ColumnOrName) -> Column:
    """The trimmed text, or NULL when it is missing."""
    return F.when(~is_missing(c), F.trim(_col(c)))


def id_list(c: ColumnOrName) -> Column:
    """Comma-separated ids as ``array<bigint>``.

    Pieces are trimmed; empty pieces and pieces that are not whole numbers are
    dropped; order and repeats are kept. A missing value gives an empty list,
    never NULL.
    """
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    numbers = F.transform(F.filter(pieces, lambda p: p.rlike(WHOLE_NUMBER)),
                          lambda p: p.try_cast(T.LongType()))
    ids = F.filter(numbers, lambda x: x.isNotNull())
    return F.coalesce(ids, F.array().cast(T.ArrayType(T.LongType())))


def leading_decimal(c: ColumnOrName, dtype: T.DecimalType) -> Column:
    """The number a text starts with, unit text ignored, rounded half up to ``dtype``."""
    digits = F.regexp_extract(F.trim(_col(c)), LEADING_DECIMAL, 1)
    exact = digits.try_cast(T.DecimalType(38, 10))
    return F.when(digits != "", F.round(exact, dtype.scale).try_cast(dtype))


def leading_whole(c: ColumnOrName) -> Column:
    """The whole number a text starts with, unit words ignored; NULL otherwise."""
    digits = F.regexp_extract(F.trim(_col(c)), LEADING_WHOLE, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def wall_clock(c: ColumnOrName) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` as a time-zone-free timestamp; NULL if unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WALL_CLOCK), t.try_cast(T.TimestampNTZType()))


def squeeze_spaces(c: ColumnOrName) -> Column:
    """Trimmed, inner runs of white space made one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
