"""Scores from 1 to 5 by rank, without sorting all rows in one place.

A score only depends on four values, those that a fifth, two fifths, ... of all rows
do not exceed.  An approximate quantile summary first says between which values each of
them must lie.  The few different values in between are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.clean import CLEAN_ORDERS_SQL
from orderlens.plans.closing import exact_net_amount

#: Rank error of the quantile summaries, as a share of all rows.
ERROR = 1e-4


def fifths(df: DataFrame, column: str, rows: int) -> list:
    """The values at ranks 1/5, 2/5, 3/5 and 4/5 (rounded up) among ``rows`` non-NULL values of ``column``."""
    shares = [min(1.0, max(0.0, k / 5 + side * 2 * ERROR)) for k in range(1, 5) for side in (-1, 1)]
    bounds = df.agg(F.percentile_approx(column, shares, int(1 / ERROR)).alias("b")).first()["b"]
    kind, value, found = df.schema[column].dataType, F.col(column), []
    for k, low, high in zip(range(1, 5), bounds[::2], bounds[1::2]):
        low, high = F.lit(low).cast(kind), F.lit(high).cast(kind)
        below = df.where(value < low).count()
        near = df.where(value.between(low, high)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.orderBy(column)) + below
        found.append(near.withColumn("upto", upto).where(F.col("upto") >= -(-k * rows // 5)).agg(F.min(column)).first()[0])
    return found


def score(column: str, cuts: list, kind: str) -> Column:
    """1 and one more for each of ``cuts`` that the value exceeds."""
    return sum(((F.col(column) > F.lit(cut).cast(kind)).cast("int") for cut in cuts), F.lit(1))


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer of clean orders: when they last ordered, how often, and for how much in exact money."""
    return clean.groupBy("customer_id").agg(F.max("order_date").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
                                            F.sum(exact_net_amount()).cast("decimal(38,4)").alias("revenue"))


def customer_scores(totals: DataFrame) -> DataFrame:
    """``customer_totals`` with a score from 1 to 5 for each measure.

    With L of C customers strictly below one, the score is 1 + 5 * L / C, rounded down, so
    equal values share a score.  ``totals`` is read several times and should be a written table.
    """
    rows, scored = totals.count(), totals
    for column, name in (("last_order_at", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        cuts = fifths(totals, column, rows) if rows else []
        scored = scored.withColumn(name, score(column, cuts, totals.schema[column].dataType.simpleString()))
    return scored


CUSTOMER_SCORES_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), totals AS (
  SELECT customer_id, max(order_date) AS last_order_at, count(*) AS orders,
         sum(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(28,12)), 2)::DECIMAL(12,2) * quantity::DECIMAL(10,0)
             * (1.00::DECIMAL(5,2) - round(CAST(CAST(discount AS VARCHAR) AS DECIMAL(28,12)), 2)::DECIMAL(4,2)))::DECIMAL(38,4) AS revenue
  FROM clean GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM totals
"""
