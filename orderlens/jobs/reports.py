"""Report jobs over the tables in a source folder; each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import approx, current, quality, readings as rd, sales, trends
from orderlens.sources import readings, shop_orders


def country_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.country_stats(shop_orders(spark, source_dir), sales.AMOUNT_SCALE)


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return sales.top_products(shop_orders(spark, source_dir), k, sales.AMOUNT_SCALE)


def daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_stats(shop_orders(spark, source_dir), sales.AMOUNT_SCALE)


def product_stats_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_stats_all(shop_orders(spark, source_dir))


def country_stats_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.country_stats_normalized(shop_orders(spark, source_dir))


def product_stats_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_stats_normalized(shop_orders(spark, source_dir))


def customer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.customer_stats(shop_orders(spark, source_dir))


def country_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.country_daily_stats(shop_orders(spark, source_dir))


def monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_stats(shop_orders(spark, source_dir))


def hourly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.hourly_stats(shop_orders(spark, source_dir))


def country_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.country_revenue_share(shop_orders(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return sales.top_customers(shop_orders(spark, source_dir), k)


def top_products_per_country(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return sales.top_products_per_country(shop_orders(spark, source_dir), k)


def late_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.late_arrivals_by_day(shop_orders(spark, source_dir))


def daily_stats_as_of(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Daily report as of ``cutoff``; by default the middle of the load-time range."""
    orders = shop_orders(spark, source_dir)
    if cutoff is None:
        bounds = orders.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
        if bounds["lo"] is None:
            return sales.daily_stats(orders)
        cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return sales.daily_stats_as_of(orders, cutoff)


def daily_stats_as_of_many(spark: SparkSession, source_dir: str, cutoffs: list | None = None) -> DataFrame:
    """Daily reports at several load times; by default at the start of every quarter."""
    return sales.daily_stats_as_of_many(shop_orders(spark, source_dir), cutoffs or sales.quarter_starts())


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.customer_retention(shop_orders(spark, source_dir))


def daily_stats_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_stats_filled(shop_orders(spark, source_dir))


def daily_revenue_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_revenue_rolling_7d(shop_orders(spark, source_dir))


def country_stats_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.country_stats_current(shop_orders(spark, source_dir))


def daily_stats_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.daily_stats_current(shop_orders(spark, source_dir))


def orders_with_net_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_with_net_amount(shop_orders(spark, source_dir))


def net_amount_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.net_amount_mismatch(shop_orders(spark, source_dir))


def duplicate_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_order_rows(shop_orders(spark, source_dir))


def orders_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_column_profile(shop_orders(spark, source_dir))


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(shop_orders(spark, source_dir))


def approx_distinct_products_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_products_by_day(shop_orders(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(shop_orders(spark, source_dir))


def sampled_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_country_revenue(shop_orders(spark, source_dir))


def frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_products(shop_orders(spark, source_dir))


def category_stats(spark: SparkSession, source_dir: str, threshold: float = 50) -> DataFrame:
    return rd.category_stats(readings(spark, source_dir), threshold)


def category_stats_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.category_stats_normalized(readings(spark, source_dir))


def category_stats_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.category_stats_by_site(readings(spark, source_dir))


def category_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.category_value_profile(readings(spark, source_dir))


def readings_bad_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.readings_bad_values(readings(spark, source_dir))


def approx_category_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rd.approx_category_value_quantiles(readings(spark, source_dir))
