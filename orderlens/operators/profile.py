"""Column profiles computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows`` (all rows) and ``nulls``.

    All counts come from a single aggregate over the table (partial counts per
    task, one tiny merge); the result is then unpivoted.  NaN is not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return one.select(F.col("__rows").alias("rows"), F.inline(pairs)).select("column_name", "rows", "nulls")
