"""Text clean-up builders used for grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, Unicode spaces).
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text) -> Column:
    """Remove white space of any kind from both ends; inner text is kept."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def blank_to_null(text) -> Column:
    """NULL for NULL or text that is empty once stripped, else the stripped text."""
    t = strip_space(text)
    return F.when(t != "", t)


def fold_lower(text) -> Column:
    """Case-folded key: upper-case then lower-case, so ``Straße`` and ``STRASSE`` agree.

    Upper-casing first expands letters such as ``ß``, which plain ``lower``
    keeps; the result does not change when the input is upper-cased.
    """
    return F.lower(F.upper(_col(text)))


def fold_upper(text) -> Column:
    """Upper-case key that does not change when the input is lower-cased."""
    return F.upper(F.lower(_col(text)))
