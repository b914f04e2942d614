"""Validation reports over loaded order rows: what is unfit, repeated or inconsistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import net_amount
from orderlens.operators import null_profile


def orders_with_net_amount(orders: DataFrame) -> DataFrame:
    """Every row with ``total_amount`` recomputed from price, quantity and discount."""
    return orders.withColumn("total_amount", net_amount())


ORDERS_WITH_NET_AMOUNT_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, discount, country, order_date,
       price * CAST(quantity AS DOUBLE) * (1.0 - discount) AS total_amount, loaded_at
FROM shop_orders
"""


def net_amount_mismatch(orders: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Rows whose stored total differs from the recomputed net amount by more than ``rel_tol``."""
    computed = net_amount()
    return (orders.where(F.col("price").isNotNull() & F.col("quantity").isNotNull()
                         & F.col("discount").isNotNull() & F.col("total_amount").isNotNull())
            .select("order_id", "loaded_at", "total_amount", computed.alias("computed_amount"))
            .where(F.abs(F.col("total_amount") - F.col("computed_amount"))
                   > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("computed_amount"))))


NET_AMOUNT_MISMATCH_SQL = """
SELECT order_id, loaded_at, total_amount, computed_amount
FROM (SELECT *, price * CAST(quantity AS DOUBLE) * (1.0 - discount) AS computed_amount FROM shop_orders)
WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND total_amount IS NOT NULL
  AND abs(total_amount - computed_amount) > 1e-6 * greatest(1.0, abs(computed_amount))
"""


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows: row count, distinct versions, first and last load time.

    The id counts come from a narrow aggregate (id and load time only).  Only
    rows whose id repeats are then grouped on all columns to count versions;
    Spark can prune the wide side with a runtime Bloom filter built from the
    small set of repeated ids before it is shuffled.
    """
    keyed = orders.where(F.col("order_id").isNotNull())
    counts = (keyed.groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"),
                   F.max("loaded_at").alias("last_loaded_at"))
              .where(F.col("rows") >= 2))
    repeated = keyed.join(counts.select("order_id"), "order_id", "left_semi")
    versions = (repeated.groupBy(*orders.columns).agg(F.lit(1).alias("__one"))
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")))
    return counts.join(versions, "order_id").select(
        "order_id", "rows", "versions", "first_loaded_at", "last_loaded_at")


DUPLICATE_ORDER_ROWS_SQL = """
WITH counts AS (
  SELECT order_id, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
), versions AS (
  SELECT order_id, count(*) AS versions
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL)
  GROUP BY order_id
)
SELECT c.order_id, rows, versions, first_loaded_at, last_loaded_at
FROM counts c JOIN versions v ON c.order_id = v.order_id
"""


def orders_column_profile(orders: DataFrame) -> DataFrame:
    """Per column of the orders table: row count and NULL count (NaN and empty text are not NULL)."""
    return null_profile(orders)


def invalid_order_rules() -> list[tuple[str, Column]]:
    """Rules an order row must pass to be fit for the reports, in the order they are tested."""
    return [
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_date", F.col("order_date").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("bad_price", F.col("price").isNull() | ~(F.col("price") > 0)),
        ("bad_discount", F.col("discount").isNull() | (F.col("discount") < 0) | ~(F.col("discount") < 1)),
        ("missing_amount", F.col("total_amount").isNull()),
    ]


def first_broken_rule(rules=None):
    """Name of the first rule a row breaks, NULL when it breaks none."""
    rules = invalid_order_rules() if rules is None else rules
    expr = None
    for name, broken in reversed(rules):
        expr = F.when(broken, F.lit(name)) if expr is None else F.when(broken, F.lit(name)).otherwise(expr)
    return expr


def orders_invalid_rows(orders: DataFrame) -> DataFrame:
    """Rows unfit for the reports, each with the first rule it breaks."""
    return (orders.select("order_id", "loaded_at", first_broken_rule().alias("reason"))
            .where(F.col("reason").isNotNull()))


ORDERS_INVALID_ROWS_SQL = """
SELECT order_id, loaded_at, reason FROM (
  SELECT order_id, loaded_at,
         CASE WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN order_date IS NULL THEN 'missing_date'
              WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
              WHEN price IS NULL OR NOT (price > 0) THEN 'bad_price'
              WHEN discount IS NULL OR discount < 0 OR NOT (discount < 1) THEN 'bad_discount'
              WHEN total_amount IS NULL THEN 'missing_amount'
         END AS reason
  FROM shop_orders)
WHERE reason IS NOT NULL
"""
