"""The shop's tables as stored in a folder of Parquet files, one file or folder per table.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``.  Only the
columns a plan selects are read, and filters reach the Parquet scan, because
everything downstream is declared on the lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

# Loaded orders: one row per load of an order line.
SHOP_ORDERS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("price", DoubleType()),
    StructField("discount", DoubleType()),
    StructField("country", StringType()),
    StructField("order_date", TimestampNTZType()),
    StructField("total_amount", DoubleType()),
    StructField("loaded_at", TimestampNTZType()),
])

# The nine declared fields of an order export line, bound by position.
ORDER_CSV_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("price", DoubleType()),
    StructField("discount", DoubleType()),
    StructField("country", StringType()),
    StructField("order_date", TimestampType()),
    StructField("total_amount", DoubleType()),
])

READINGS_SCHEMA = StructType([
    StructField("reading_id", LongType()),
    StructField("category", StringType()),
    StructField("value", StringType()),
    StructField("site", StringType()),
    StructField("taken_at", TimestampNTZType()),
])

TEXT_FILES_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("text", StringType()),
    StructField("written_at", TimestampNTZType()),
])

RUN_MANIFEST_SCHEMA = StructType([
    StructField("position", LongType()),
    StructField("file", StringType()),
    StructField("label", StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def order_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_exports")


def run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_logs")


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_manifest")
