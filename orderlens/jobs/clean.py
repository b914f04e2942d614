"""Jobs on clean orders: checking and publishing them, and closing the books month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import clean, closing, sales, scores
from orderlens.sinks import Release, cached, write_table
from orderlens.sources import shop_orders
from orderlens.workspace import fresh_folder


def orders_clean_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the clean orders, the rejected rows and three reports over the clean orders; return the orders.

    The tables are ``clean_orders``, ``rejected_rows``, ``country_stats``, ``top_products``
    and ``daily_stats``; read them with :func:`orderlens.sinks.read_released`.  They
    replace those of the last run all at once, so that reports and orders always fit
    together, also where a run stops half-way.
    """
    release, orders = Release(spark, output_root or fresh_folder(spark, "orders_clean")), shop_orders(spark, source_dir)
    release.write("rejected_rows", clean.rejected_orders(orders))
    kept = release.write("clean_orders", clean.clean_orders(orders))
    with cached(sales.sales_summary(kept), True) as summary:
        for name, report in sales.reports_from_summary(summary).items():
            release.write(name, report)
    release.publish()
    return kept


def monthly_close(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the closing table of all months, replacing earlier output, and return it in order."""
    path = output or fresh_folder(spark, "monthly_close")
    write_table(closing.monthly_close(clean.clean_orders(shop_orders(spark, source_dir))), path)
    return closing.in_order(spark.read.parquet(path))


def customer_scores(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write what every customer bought to ``<root>/totals`` and return it with scores from 1 to 5."""
    root = output_root or fresh_folder(spark, "customer_scores")
    write_table(scores.customer_totals(clean.clean_orders(shop_orders(spark, source_dir))), f"{root}/totals")
    return scores.customer_scores(spark.read.parquet(f"{root}/totals"))
