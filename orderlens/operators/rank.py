"""Top-k selections.

``top_k`` is a sort followed by a limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own best ``k`` rows and
the final merge sees ``k`` rows per task, never a full sort.

``top_k_per_group`` filters ``row_number() <= k`` over a window.  Spark turns
that filter into a ``WindowGroupLimit`` that also runs before the shuffle, so
each task forwards at most ``k`` rows per group and a hot group costs no more
than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order``; exactly ``k`` even when the k-th value is tied."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Per group the first ``k`` rows by ``order``, numbered 1..k without gaps or repeats.

    ``order`` must end in a unique tie-break for the numbering to be repeatable.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
