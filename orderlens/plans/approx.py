"""Approximate order reports: sketches and samples instead of exact distinct counts or sorts.

- Distinct counts use Spark's HLL sketches (``hll_sketch_agg``).  The sketch
  counts exactly while small (it stores the hashed values themselves until it
  fills) and has a relative standard error of about ``1.04 / 2**(lg_k / 2)``
  when large: 0.8% at the default ``lg_k = 14``.  Sketches merge across tasks,
  so no distinct values are shuffled.
- Quantiles use ``percentile_approx``, a mergeable quantile summary whose rank
  error is at most ``n / accuracy``.
- The revenue estimate reads a seeded Bernoulli sample.
- Frequent products are counted exactly: one partial count per product and
  task is all that crosses the shuffle, which is cheaper than any sketch at
  the shop's number of product codes, and it meets any error bound.  The row
  total is a scalar subquery, run once and folded into the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import day_text


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated number of distinct non-NULL values of ``col`` (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_distinct_customers_by_country(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per exact country: estimated distinct buyers."""
    return orders.groupBy("country").agg(approx_distinct("customer_id", lg_k).alias("distinct_customers"))


APPROX_DISTINCT_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT customer_id) AS distinct_customers FROM shop_orders GROUP BY country
"""


def approx_distinct_products_by_day(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per calendar day of the order time: estimated distinct product codes.

    Codes get a mark in front, because a sketch passes over empty text.
    """
    return (orders.groupBy(day_text("order_date").alias("date"))
            .agg(approx_distinct(F.concat(F.lit("="), "product_id"), lg_k).alias("distinct_products")))


APPROX_DISTINCT_PRODUCTS_BY_DAY_SQL = """
SELECT strftime(order_date, '%Y-%m-%d') AS date, count(DISTINCT product_id) AS distinct_products
FROM shop_orders GROUP BY 1
"""


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact country with amounts: approximate median and 90th percentile of the amount."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (orders.where(F.col("total_amount").isNotNull())
            .groupBy("country").agg(q.alias("q"))
            .select("country", F.col("q")[0].alias("median_amount"), F.col("q")[1].alias("p90_amount")))


def sampled_country_revenue(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per exact country: rows in a seeded Bernoulli sample and the revenue scaled back up.

    Only the sampled rows reach the aggregate, so the cost after the scan falls
    with ``fraction``.  A row is drawn by the hash of the seed, its file and its
    place there, so the same files and seed give the same sample however Spark
    splits them.  ``orders`` must be read from Parquet files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    return (orders.where(draw < F.lit(fraction * 1_000_000)).select("country", "total_amount")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 (F.sum("total_amount") / F.lit(fraction)).alias("est_revenue")))


def frequent_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes on at least ``share`` of all rows, with their row counts."""
    per_product = (orders.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = orders.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("est_rows") >= F.lit(share) * total).select("product_id", "est_rows")


FREQUENT_PRODUCTS_SQL = """
SELECT product_id, count(*) AS est_rows
FROM shop_orders WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shop_orders)
"""
