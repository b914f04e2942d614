"""Calendar keys taken from wall-clock timestamps, without any zone shift.

The order and reading times are ``timestamp_ntz``: wall-clock values.  Day and
month keys are formatted straight from their fields and the hour start is
rebuilt from its fields, so the session time zone never moves a row to another
day.  Zoned ``timestamp`` input is formatted in the session zone, as Spark does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(ts) -> Column:
    """Calendar day as ``yyyy-MM-dd`` text; NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_text(ts) -> Column:
    """Calendar month as ``yyyy-MM`` text; NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_start(ts) -> Column:
    """The timestamp truncated to its whole hour, as ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def delay_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


# Accepted forms of an order time in export files: a space or a T between date and time.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_timestamp_text(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) as a session-zone timestamp; NULL when invalid.

    Impossible dates such as February 30th are NULL as well.
    """
    t = _col(text)
    normal = F.regexp_replace(t, r"^(.{10})T", "$1 ")
    return F.when(t.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss")))


def wall_clock(value) -> Column:
    """A datetime or its text as a literal without a time zone, so that no zone setting moves it."""
    return F.lit(str(value)).cast("timestamp_ntz")
