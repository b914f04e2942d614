"""Orders fit for reports and the books: checked, one row per order, spelt alike and priced anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import net_amount
from orderlens.operators import latest_per_key
from orderlens.plans.quality import ORDERS_INVALID_ROWS_SQL, first_broken_rule
from orderlens.plans.sales import normalized_country, normalized_product


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Every row unfit for the reports as loaded, with the first rule that it breaks as ``reason``."""
    return orders.withColumn("reason", first_broken_rule()).where(F.col("reason").isNotNull())


def clean_orders(orders: DataFrame) -> DataFrame:
    """The latest fit version of each order.

    Countries and product codes are trimmed and written in one case, blank ones are
    NULL, and ``total_amount`` is computed from price, quantity and discount.  Of rows
    loaded at the same time the greatest one wins, column by column after cleaning.
    """
    fit = (orders.where(first_broken_rule().isNull())
                 .withColumns({"country": normalized_country(), "product_id": normalized_product(), "total_amount": net_amount()}))
    return latest_per_key(fit, "order_id", "loaded_at")


CLEAN_ORDERS_SQL = f"""
WITH fit AS (
  SELECT order_id, customer_id,
         nullif(upper(replace(trim(product_id, ' \t\n\r\x0b\x0c'), 'ß', 'ss')), '') AS product_id, quantity, price, discount,
         nullif(lower(replace(trim(country, ' \t\n\r\x0b\x0c'), 'ß', 'ss')), '') AS country, order_date,
         price * CAST(quantity AS DOUBLE) * (1.0 - discount) AS total_amount, loaded_at
  FROM shop_orders WHERE {ORDERS_INVALID_ROWS_SQL[ORDERS_INVALID_ROWS_SQL.index("CASE"):ORDERS_INVALID_ROWS_SQL.index("END") + 3]} IS NULL
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY order_id
           ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                    quantity DESC, price DESC, discount DESC, country DESC NULLS LAST,
                    order_date DESC, total_amount DESC) AS rn
  FROM fit)
WHERE rn = 1
"""
