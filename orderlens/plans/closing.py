"""Monthly closing for the books, in exact decimal money.

Prices and discounts have two places, so all amounts are exact in four, and no digit
depends on the order in which rows are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_text
from orderlens.plans.clean import CLEAN_ORDERS_SQL


def two_places(stored: str, digits: int) -> Column:
    """A stored double as a decimal of two places: its shortest text, halves rounded away from zero."""
    return F.round(F.col(stored).cast("string").try_cast("decimal(38,18)"), 2).cast(f"decimal({digits},2)")


def gross_amount() -> Column:
    """Price times quantity."""
    return (two_places("price", 18) * F.col("quantity").cast("decimal(10,0)")).cast("decimal(38,4)")


def exact_net_amount() -> Column:
    """Price times quantity, less the discount."""
    full = two_places("price", 18) * F.col("quantity").cast("decimal(10,0)")
    return (full * (F.lit(1).cast("decimal(5,2)") - two_places("discount", 5))).cast("decimal(38,4)")


def in_order(closing: DataFrame) -> DataFrame:
    """By month, then country, NULL first."""
    return closing.orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("country"))


def monthly_close(clean: DataFrame) -> DataFrame:
    """Per month and country of clean orders: orders, items, gross sales, discounts given and net revenue."""
    sums = (clean.groupBy(month_text("order_date").alias("month"), "country")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("items"),
                      F.sum(gross_amount()).alias("gross_amount"), F.sum(exact_net_amount()).alias("net_amount")))
    discount = (F.col("gross_amount") - F.col("net_amount")).cast("decimal(38,4)").alias("discount_amount")
    return in_order(sums.select("month", "country", "orders", "items", "gross_amount", discount, "net_amount"))


MONTHLY_CLOSE_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), priced AS (
  SELECT *, round(CAST(CAST(price AS VARCHAR) AS DECIMAL(28,12)), 2)::DECIMAL(12,2) * quantity::DECIMAL(10,0) AS gross,
         1.00::DECIMAL(5,2) - round(CAST(CAST(discount AS VARCHAR) AS DECIMAL(28,12)), 2)::DECIMAL(4,2) AS rest
  FROM clean
)
SELECT strftime(order_date, '%Y-%m') AS month, country, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS items,
       sum(gross)::DECIMAL(38,4) AS gross_amount, (sum(gross) - sum(gross * rest))::DECIMAL(38,4) AS discount_amount,
       sum(gross * rest)::DECIMAL(38,4) AS net_amount
FROM priced GROUP BY 1, 2
ORDER BY month NULLS FIRST, country NULLS FIRST
"""
