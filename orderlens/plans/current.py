"""Current version of each order: resent and repeated rows count once.

An order can be loaded again later with another quantity and amount, and ~1%
of rows are exact repeats.  The current table keeps, per non-NULL
``order_id``, the row with the greatest ``loaded_at`` (whole-row comparison
breaks ties the same way every time).  Rows without an order id cannot be
keyed and are reported separately instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.versions import latest_per_key, null_key_rows
from orderlens.plans import sales


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order id: its latest loaded version."""
    return latest_per_key(orders, "order_id", "loaded_at")


def unkeyed_orders(orders: DataFrame) -> DataFrame:
    """Rows with a NULL order id, which cannot be merged into the current table."""
    return null_key_rows(orders, "order_id")


CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                    quantity DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST,
                    country DESC NULLS LAST, order_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
"""


COUNTRY_STATS_CURRENT_SQL = (f"WITH cur AS ({CURRENT_ORDERS_SQL}) "
                             + sales.COUNTRY_STATS_SQL.replace("FROM shop_orders", "FROM cur"))

DAILY_STATS_CURRENT_SQL = (f"WITH cur AS ({CURRENT_ORDERS_SQL}) "
                           + sales.DAILY_STATS_SQL.replace("FROM shop_orders", "FROM cur"))


def country_stats_current(orders: DataFrame) -> DataFrame:
    """``country_stats`` over the current version of each order."""
    return sales.country_stats(current_orders(orders))


def daily_stats_current(orders: DataFrame) -> DataFrame:
    """``daily_stats`` over the current version of each order."""
    return sales.daily_stats(current_orders(orders))
