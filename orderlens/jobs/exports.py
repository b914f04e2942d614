"""Jobs over the raw order export files: load, quarantine, summarize, export, incremental load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions import wall_clock
from orderlens.plans import exports as X
from orderlens.plans import sales
from orderlens.sinks import cached, write_csv, write_reports, write_table
from orderlens.sources import order_exports, read_csv, shop_orders
from orderlens.sources.generate import generate_orders
from orderlens.sources.paths import read_parquet_if_present, write_finished
from orderlens.sources.tables import SHOP_ORDERS_SCHEMA
from orderlens.workspace import fresh_folder


def orders_csv_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Parse every export file into the typed orders table at ``<root>/orders`` (replaced) and return it."""
    root = output_root or fresh_folder(spark, "orders_csv_load")
    write_table(X.orders_from_exports(order_exports(spark, source_dir)), f"{root}/orders")
    return spark.read.parquet(f"{root}/orders")


def orders_csv_bad_lines(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the quarantine of bad export lines next to the loaded orders and return it."""
    root = output_root or fresh_folder(spark, "orders_csv_load")
    write_table(X.bad_export_lines(order_exports(spark, source_dir)), f"{root}/bad_lines")
    return spark.read.parquet(f"{root}/bad_lines")


def export_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.export_file_summary(order_exports(spark, source_dir))


REPORTS = ("country_stats", "top_products", "daily_stats")


def _report_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name in REPORTS]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union


def run_sales_reports(orders: DataFrame, root: str, cache: bool = False) -> None:
    """Compute the country, top-product and daily reports and write each to ``<root>/<report>``.

    The orders are scanned once: ``sales.sales_summary`` aggregates all three
    groupings in one pass into a small table (one row per country, product and
    day), which is kept in memory for the three writes and released after.
    With ``cache`` the six columns read are cached as well, as the job's
    option asks; with a single pass that buys nothing.  Each report replaces
    its own folder, so a rerun after a stop leaves the same three tables as
    one clean run.
    """
    needed = orders.select("order_id", "product_id", "quantity", "country", "order_date", "total_amount")
    with cached(needed, cache) as rows, cached(sales.sales_summary(rows), True) as summary:
        write_reports(sales.reports_from_summary(summary), root)


def sales_reports_from_csv_job(spark: SparkSession, source_dir: str, output_root: str | None = None,
                               cache: bool = False) -> DataFrame:
    """The sales job on CSV exports: parse with the declared schema, write three reports, count them."""
    root = output_root or fresh_folder(spark, "sales_reports_from_csv")
    run_sales_reports(X.orders_from_exports(order_exports(spark, source_dir)), root, cache)
    return _report_counts(spark, root)


#: Column names of the written reports, and what they are called side by side.
REPORT_COLUMNS = {
    "country_stats": ("country", "total_orders", "total_revenue", "avg_order_value", "total_items_sold"),
    "top_products": ("product_id", "orders_count", "total_revenue", None, "total_quantity"),
    "daily_stats": ("date", "daily_orders", "daily_revenue", None, None),
}


def sales_reports_from_csv_path(spark: SparkSession, csv_path: str, output_root: str | None = None,
                                cache: bool = False, multiline: bool = False) -> DataFrame:
    """The sales job on headed order CSV files: write the three reports and return their rows side by side.

    The nine fields are bound by position with their declared types.  Set
    ``multiline`` when quoted fields may hold line ends; each file is then one task.
    """
    root = output_root or fresh_folder(spark, "sales_reports_from_csv_path")
    schema = StructType([f for f in SHOP_ORDERS_SCHEMA.fields if f.name != "loaded_at"])
    run_sales_reports(read_csv(spark, csv_path, schema, multiline=multiline), root, cache)
    names, types = ("group_key", "orders", "revenue", "avg_order_value", "items"), ("string", "bigint", "double", "double", "bigint")
    parts = [spark.read.parquet(f"{root}/{report}").select(F.lit(report).alias("report"), *[
        (F.col(c) if c else F.lit(None)).cast(t).alias(n) for c, n, t in zip(columns, names, types)])
        for report, columns in REPORT_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_csv_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the orders table as headed CSV files and return them read back with the table's schema."""
    path = output_dir or fresh_folder(spark, "orders_csv_export")
    write_csv(shop_orders(spark, source_dir), path)
    return read_csv(spark, path, SHOP_ORDERS_SCHEMA, multiline=True)


#: From this number of rows on, generated orders come every minute instead of every hour, so that their years stay in range.
BY_MINUTE = 50_000_000


def generated_orders_csv(spark: SparkSession, target: str, seed: int = 1, rows: int = 100_000) -> DataFrame:
    """Synthetic orders as headed CSV files in ``target``, for trials without real orders; return them as read back.

    A complete table that is already there is kept, whatever its seed; the rest of a
    write that stopped is replaced.
    """
    if not write_finished(spark, target):
        write_csv(generate_orders(spark, seed, rows, unit="MINUTE" if rows > BY_MINUTE else "HOUR"), target)
    return read_csv(spark, target, StructType([f for f in SHOP_ORDERS_SCHEMA.fields if f.name != "loaded_at"]))


def orders_generate(spark: SparkSession, source_dir: str, target: str | None = None, seed: int = 1) -> DataFrame:
    """Generate as many orders as the shop has loaded, to try jobs at its size."""
    return generated_orders_csv(spark, target or fresh_folder(spark, "orders_generate"), seed, shop_orders(spark, source_dir).count())


def load_new_exports(spark: SparkSession, exports: DataFrame, table_root: str) -> DataFrame:
    """Append the rows of export files not loaded before; return the whole loaded table.

    Layout under ``table_root``: ``data/load_id=<id>`` holds the rows of one
    run and ``loaded/load_id=<id>`` lists the files that run loaded.  The list
    is written only after the rows, and each of its rows says how many there
    are.  Only runs whose list is whole count, so a run stopped at any point is
    simply repeated by the next one: no file is lost or loaded twice.
    """
    data, ledger = f"{table_root}/data", f"{table_root}/loaded"
    done = _finished_loads(spark, ledger)
    new_files = exports if done is None else exports.join(done.select("file"), "file", "left_anti")
    load_id = uuid.uuid4().hex
    files = new_files.select("file")
    n = files.count()
    if n:
        (X.orders_from_exports(new_files).withColumn("load_id", F.lit(load_id))
         .write.mode("append").partitionBy("load_id").parquet(data))
        (files.withColumns({"load_id": F.lit(load_id), "files": F.lit(n)})
         .write.mode("append").partitionBy("load_id").parquet(ledger))
    return loaded_orders(spark, table_root)


def _finished_loads(spark: SparkSession, ledger: str) -> DataFrame | None:
    """``(load_id, file)`` of the runs whose list of files is whole; None before the first run."""
    listed = _read_or_none(spark, ledger)
    if listed is None:
        return None
    whole = listed.groupBy("load_id").agg(F.count(F.lit(1)).alias("n"), F.max("files").alias("files")).where("n = files")
    return listed.join(whole.select("load_id"), "load_id", "left_semi").select("load_id", "file")


def loaded_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The committed rows of an incrementally loaded orders table."""
    rows = _read_or_none(spark, f"{table_root}/data")
    done = _finished_loads(spark, f"{table_root}/loaded")
    names = [f.name for f in X.ORDER_CSV_SCHEMA.fields] + ["file"]
    if rows is None or done is None:
        schema = StructType(X.ORDER_CSV_SCHEMA.fields + [StructField("file", StringType())])
        return spark.createDataFrame([], schema)
    committed = done.select("load_id").distinct()
    return rows.join(committed, "load_id", "left_semi").select(*names)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there."""
    return read_parquet_if_present(spark, path)


def orders_csv_incremental_load(spark: SparkSession, source_dir: str, table_root: str | None = None,
                                arrived_by=None) -> DataFrame:
    """Load export files written up to ``arrived_by`` (all by default) that are not loaded yet."""
    root = table_root or fresh_folder(spark, "orders_csv_incremental")
    exports = order_exports(spark, source_dir)
    if arrived_by is not None:
        exports = exports.where(F.col("written_at") <= wall_clock(arrived_by))
    return load_new_exports(spark, exports, root)
