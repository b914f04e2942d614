"""Strict number parsing for text columns.

A *plain decimal* is an optional sign, one or more digits, an optional point
followed by digits, and an optional exponent: ``12``, ``-0``, ``50.5``,
``1e2``, ``+3.25E-1``.  Hex (``0x40``), thousands or decimal commas (``50,5``),
doubled points (``12.5.1``), words, ``NaN`` and ``Infinity`` are not numbers.
Casting alone would accept some of those or raise under ANSI mode, so the text
is checked with a regular expression first and only then cast, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import strip_space

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text, strip: bool = True) -> Column:
    """True when ``text`` (after stripping white space, if asked) is a plain decimal."""
    t = strip_space(_col(text)) if strip else _col(text)
    return F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_decimal(text, strip: bool = True) -> Column:
    """The plain decimal in ``text`` as a double, NULL when it is not one."""
    t = strip_space(_col(text)) if strip else _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_bigint(text) -> Column:
    """Whole number text as a bigint; NULL when not a plain integer or out of range."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def parse_int(text) -> Column:
    """Whole number text as an int; NULL when not a plain integer or out of range."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))
