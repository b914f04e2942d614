"""Latest version of each keyed row.

The winner per key is the greatest ``struct(version, every other column)``.
``max`` over a struct is an ordinary aggregate with a partial (map-side) step,
so only one candidate per key and task crosses the shuffle.  Its buffer is a
whole row, which Spark's hash aggregate cannot hold, so it is planned as a
sort-based aggregate: each task sorts its rows by key (spilling to disk
rather than failing when they do not fit in memory).  Comparing the
whole row after the version makes ties repeatable: the same row wins whatever
the batching or partitioning, and it is always one whole input row, never a
mix of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    Rows whose key is NULL cannot be matched to a version and are left out;
    callers route them elsewhere (see ``null_key_rows``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    ranked = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in others])
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    best = keyed.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, F.col("__best.__v").alias(version),
                       *[F.col(f"__best.{c}").alias(c) for c in others]).select(*df.columns)


def null_key_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows that have a NULL in any key column."""
    keys = [key] if isinstance(key, str) else list(key)
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)
