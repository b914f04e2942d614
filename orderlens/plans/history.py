"""Every version of each order with the span of time in which it held.

An order can be loaded again with other values.  The stored table keeps one row per
order and load time, also where nothing changed: an older row that arrives later can
fall between two equal ones, which then become versions of their own.  Rows that open
a version carry its number; the history is those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from orderlens.operators import latest_per_key
from orderlens.sources.tables import SHOP_ORDERS_SCHEMA

STORED_SCHEMA = StructType(SHOP_ORDERS_SCHEMA.fields + [StructField("version", IntegerType()), StructField("valid_to", TimestampNTZType())])
VALUES = [name for name in SHOP_ORDERS_SCHEMA.fieldNames() if name not in ("order_id", "loaded_at")]


def number_versions(loads: DataFrame) -> DataFrame:
    """One row per order and load time, numbered where its values differ from those before.

    Of rows loaded at the same time the greatest one counts, column by column.  Rows
    without an order id or a load time are left out.  Numbers that ``loads`` already
    holds are replaced, so stored and new rows can be passed together.
    """
    rows = latest_per_key(loads.drop("version", "valid_to"), ["order_id", "loaded_at"], VALUES[0])
    values, order = F.struct(*VALUES), Window.partitionBy("order_id")
    opens = ~F.equal_null(values, F.lag(values).over(order.orderBy("loaded_at")))
    opened = F.when(F.col("opens"), F.col("loaded_at"))
    later = order.orderBy(F.desc("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    number = F.count(opened).over(order.orderBy("loaded_at")).cast("int")
    return (rows.withColumn("opens", opens)
                .withColumns({"version": F.when(F.col("opens"), number), "valid_to": F.when(F.col("opens"), F.min(opened).over(later))})
                .drop("opens"))


def order_versions(numbered: DataFrame) -> DataFrame:
    """The versions among rows from :func:`number_versions`; the last one of an order has no end."""
    return numbered.where("version is not null").select(
        "order_id", *VALUES, "version", F.col("loaded_at").alias("valid_from"), "valid_to")


ORDER_VERSIONS_SQL = f"""
WITH loads AS (
  SELECT * FROM shop_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in VALUES)}) = 1
), opening AS (
  SELECT * FROM loads
  WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in VALUES)}
)
SELECT order_id, {", ".join(VALUES)}, CAST(row_number() OVER w AS INTEGER) AS version,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM opening WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""
