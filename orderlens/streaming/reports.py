"""Structured Streaming versions of the reports and loads.

Every job takes a landing folder (where new files arrive) and a job folder
(holding the checkpoint and the outputs), processes what has landed and
returns the current result.  Calling a job again with the same job folder
continues from its checkpoint: files already taken are never read again.

- Report streams (daily, country, category) keep a running aggregate in
  Spark's state store, one entry per group, and publish the complete result
  after each micro-batch.  No watermark is set, so late rows still update
  their group; the state is bounded by the number of groups (days, countries,
  categories), not by the number of rows.
- Load streams (export files, run logs, current orders) transform each
  micro-batch as a static DataFrame inside ``foreachBatch`` and write it under
  the batch id, so a replayed batch replaces its own output.
- The hourly stream is the one that drops rows: a watermark on the order
  time finalises each hour window once, and rows older than the allowed
  lateness are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.jobs.sales import current_table, upsert_orders
from orderlens.plans import exports as X
from orderlens.plans import readings as rd
from orderlens.plans import runs, sales
from orderlens.sources.tables import ORDER_CSV_SCHEMA
from orderlens.streaming.runner import all_batches, latest_batch, report_writer, run_available, write_batch_part
from orderlens.streaming.sources import file_records_stream, order_rows_stream, readings_stream

DAILY_SCHEMA = "date string, daily_orders bigint, daily_revenue double"
COUNTRY_SCHEMA = ("country string, total_orders bigint, total_revenue double, "
                  "avg_order_value double, total_items_sold bigint")
CATEGORY_SCHEMA = "category string, avg_value double, records bigint"
METRICS_SCHEMA = "file string, time_s double, memory_mb double"
HOURLY_SCHEMA = "hour_start timestamp_ntz, hour_end timestamp_ntz, orders bigint, order_rows bigint, revenue double"
LOADED_EXPORTS_SCHEMA = StructType(ORDER_CSV_SCHEMA.fields + [StructField("file", StringType())])


def _complete_report(report: DataFrame, job_root: str, name: str) -> None:
    """Keep ``report`` (a streaming aggregate) published as a whole after every micro-batch."""
    writer = (report.writeStream.outputMode("complete")
              .foreachBatch(report_writer(f"{job_root}/report")))
    run_available(writer, f"{job_root}/checkpoint", name)


def daily_stats_stream(spark: SparkSession, landing: str, job_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily report over every order row landed so far, late rows included."""
    orders = order_rows_stream(spark, landing, max_files_per_trigger)
    _complete_report(sales.daily_stats(orders), job_root, None)
    return latest_batch(spark, f"{job_root}/report", DAILY_SCHEMA)


def country_stats_stream(spark: SparkSession, landing: str, job_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The country report over every order row landed so far."""
    orders = order_rows_stream(spark, landing, max_files_per_trigger)
    _complete_report(sales.country_stats(orders), job_root, None)
    return latest_batch(spark, f"{job_root}/report", COUNTRY_SCHEMA)


def category_stats_stream(spark: SparkSession, landing: str, job_root: str, threshold: float = 50,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The above-threshold category report over every measurement landed so far."""
    rows = readings_stream(spark, landing, max_files_per_trigger)
    _complete_report(rd.category_stats(rows, threshold), job_root, None)
    return latest_batch(spark, f"{job_root}/report", CATEGORY_SCHEMA)


def orders_current_stream(spark: SparkSession, landing: str, job_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch of landed order rows into the current orders table.

    The table lives in ``<job_root>/table`` (see ``orderlens.jobs.sales.upsert_orders``):
    the latest ``loaded_at`` per order id wins, rows without an order id go to
    its quarantine, and a replayed batch changes nothing.
    """
    table_root = f"{job_root}/table"
    orders = order_rows_stream(spark, landing, max_files_per_trigger)
    writer = orders.writeStream.foreachBatch(
        lambda df, batch_id: upsert_orders(spark, df, table_root, f"{batch_id:012d}"))
    run_available(writer, f"{job_root}/checkpoint")
    return current_table(spark, table_root)


def orders_csv_stream_load(spark: SparkSession, landing: str, job_root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse each landed export file into typed order rows, each file exactly once."""
    files = file_records_stream(spark, landing, max_files_per_trigger)
    writer = files.writeStream.foreachBatch(
        lambda df, batch_id: write_batch_part(X.orders_from_exports(df), f"{job_root}/orders", batch_id))
    run_available(writer, f"{job_root}/checkpoint")
    return all_batches(spark, f"{job_root}/orders", LOADED_EXPORTS_SCHEMA)


def run_metrics_stream(spark: SparkSession, landing: str, job_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest time and memory values of each landed run log, each log exactly once.

    A log arrives whole in one record, so its last metric lines are always in
    the same micro-batch and the per-batch result is final for that log.
    """
    logs = file_records_stream(spark, landing, max_files_per_trigger)

    def metrics(df: DataFrame, batch_id: int) -> None:
        latest = runs.log_latest_metrics(runs.log_metric_lines(runs.log_lines(df)))
        write_batch_part(latest, f"{job_root}/metrics", batch_id)

    run_available(logs.writeStream.foreachBatch(metrics), f"{job_root}/checkpoint")
    return all_batches(spark, f"{job_root}/metrics", METRICS_SCHEMA)


def hourly_orders_watermarked(spark: SparkSession, landing: str, job_root: str,
                              allowed_lateness: str = "2 hours",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Order count and revenue per hour of order time, each hour emitted once when final.

    The watermark trails the greatest order time seen by ``allowed_lateness``;
    an hour window is emitted when the watermark passes its end, and rows for
    hours already past the watermark are dropped.  Rows without an order time
    belong to no hour and are left out.  Windows still open when the input
    stops are emitted by a later run, once newer rows move the watermark on.
    """
    # Event time must be a zoned timestamp: the wall-clock order time is read in
    # the session time zone and the hour bounds are turned back into wall clock.
    orders = (order_rows_stream(spark, landing, max_files_per_trigger)
              .where(F.col("order_date").isNotNull())
              .withColumn("event_time", F.col("order_date").cast("timestamp"))
              .withWatermark("event_time", allowed_lateness))
    hourly = (orders.groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count("order_id").alias("orders"), F.count(F.lit(1)).alias("order_rows"),
                   F.sum("total_amount").alias("revenue"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
                      "orders", "order_rows", "revenue"))
    writer = hourly.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: write_batch_part(df, f"{job_root}/hours", batch_id))
    run_available(writer, f"{job_root}/checkpoint")
    return all_batches(spark, f"{job_root}/hours", HOURLY_SCHEMA).orderBy("hour_start")
