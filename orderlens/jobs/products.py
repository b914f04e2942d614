"""Jobs for stocking and selling products, and for auditing their orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.sales import ID_RANGE_WIDTH, current_table, load_batches, merge_batch
from orderlens.plans import baskets, demand, history
from orderlens.sinks import write_table
from orderlens.sources import shop_orders
from orderlens.workspace import fresh_folder


def add_to_history(spark: SparkSession, batch: DataFrame, table_root: str, batch_key: str,
                   id_range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Take one batch of loaded rows into the history table and return all versions.

    Batches may come in any order, overlap and hold rows of any age: the table is always
    the same as if all rows had come at once.  Only the ranges of order ids that the batch
    touches are rewritten.  A stopped batch is repeated under the same key before any other.
    """
    return history.order_versions(merge_batch(spark, batch, table_root, batch_key, history.number_versions, history.STORED_SCHEMA, id_range_width))


def orders_history(spark: SparkSession, source_dir: str, table_root: str | None = None, batches: int = 3) -> DataFrame:
    """Take the loaded rows into the history table in ``batches`` runs of increasing load time; return all versions."""
    root = table_root or fresh_folder(spark, "orders_history")
    for key, rows in load_batches(shop_orders(spark, source_dir), batches):
        add_to_history(spark, rows, root, key)
    return history.order_versions(current_table(spark, root, history.STORED_SCHEMA))


def products_bought_together(spark: SparkSession, source_dir: str, output_root: str | None = None, k: int = 10) -> DataFrame:
    """Write which products each customer bought to ``<root>/bought`` and return each product's ``k`` best companions."""
    root = output_root or fresh_folder(spark, "bought_together")
    bought = write_table(baskets.customer_products(shop_orders(spark, source_dir)), f"{root}/bought")
    return baskets.bought_together(spark.read.parquet(bought), k)


def product_demand_forecast(spark: SparkSession, source_dir: str, output_root: str | None = None,
                            cutoff: datetime = datetime(2024, 12, 4), days: int = 28) -> DataFrame:
    """Write the items sold per product and period to ``<root>/periods`` and return the forecast from ``cutoff`` on."""
    root = output_root or fresh_folder(spark, "demand_forecast")
    path = write_table(demand.items_by_period(shop_orders(spark, source_dir), cutoff, days), f"{root}/periods")
    periods = spark.read.parquet(path)
    return demand.demand_forecast(periods, demand.best_factor(periods, days), days)
