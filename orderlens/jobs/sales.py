"""Sales jobs over loaded orders: the report job, day-split writes, quarantine, upserts and
incremental daily reports.  Each is safe to rerun after a stop."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.functions import day_text, wall_clock
from orderlens.jobs.exports import _read_or_none, _report_counts, run_sales_reports
from orderlens.operators.versions import latest_per_key, null_key_rows
from orderlens.plans import quality, sales
from orderlens.sinks import cached, write_table
from orderlens.sources import shop_orders
from orderlens.sources.paths import remove_folder, write_finished
from orderlens.sources.tables import SHOP_ORDERS_SCHEMA
from orderlens.workspace import fresh_folder


def sales_reports_job(spark: SparkSession, source_dir: str, output_root: str | None = None,
                      cache: bool = False) -> DataFrame:
    """Compute and write the country, top-product and daily reports; one row per report with its size."""
    root = output_root or fresh_folder(spark, "sales_reports")
    run_sales_reports(shop_orders(spark, source_dir), root, cache)
    return _report_counts(spark, root)


def write_orders_by_day(orders: DataFrame, target: str) -> None:
    """Write every row unchanged into ``<target>/date=<yyyy-MM-dd>``; NULL order times in a part of their own.

    The ``rebalance`` hint lets adaptive execution split a day that holds a
    large share of the rows over several tasks and merge small days, so no
    task writes a whole hot day and the number of files stays bounded.
    """
    (orders.withColumn("date", day_text("order_date"))
     .hint("rebalance", "date")
     .write.mode("overwrite").partitionBy("date").parquet(target))


def read_orders_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Read a day-split orders folder, with ``date`` as text (NULL for the part of NULL times)."""
    schema = StructType(SHOP_ORDERS_SCHEMA.fields + [StructField("date", StringType())])
    return spark.read.schema(schema).parquet(target)


def orders_by_day_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the orders split by order day and return one row per written part with its row count."""
    path = target or fresh_folder(spark, "orders_by_day")
    write_orders_by_day(shop_orders(spark, source_dir), path)
    return read_orders_by_day(spark, path).groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


def orders_invalid_rows(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write rows unfit for the reports, with the first rule each breaks, to a quarantine table."""
    path = quarantine or fresh_folder(spark, "orders_quarantine")
    write_table(quality.orders_invalid_rows(shop_orders(spark, source_dir)), path)
    return spark.read.parquet(path)


# --- current orders table -------------------------------------------------------------------
#
# Layout under ``table_root``:
#   current/id_range=<k>/    the live table, one row per order id, split by order-id range
#   staged/batch=<key>/      merged rows of the ranges one batch touches, until it is recorded
#   commits/                 one row per applied batch: (version, batch_key)
#   quarantine/batch=<key>/  the batch's rows without an order id
#
# Order ids grow with load time, so a batch touches the newest ranges and the
# few older ones holding resent orders; only those ranges are read, merged and
# rewritten, never the whole table.

# Order ids per range of the current table; about ten million rows per partition.
ID_RANGE_WIDTH = 10_000_000


def _latest_version(spark: SparkSession, commits: str) -> int | None:
    log = _read_or_none(spark, commits)
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def _ranged(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("id_range", F.floor(F.col("order_id") / F.lit(width)).cast("bigint"))


def _current_ranged(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(schema.fields + [StructField("id_range", LongType())])).parquet(f"{table_root}/current")


def current_table(spark: SparkSession, table_root: str, schema: StructType = SHOP_ORDERS_SCHEMA) -> DataFrame:
    """The committed current orders table (one row per order id), empty before the first batch."""
    if _latest_version(spark, f"{table_root}/commits") is None:
        return spark.createDataFrame([], schema)
    return _current_ranged(spark, table_root, schema).select(*schema.fieldNames())


def _latest_order(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "order_id", "loaded_at")


def upsert_orders(spark: SparkSession, batch: DataFrame, table_root: str, batch_key: str,
                  id_range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Merge one batch of loaded rows into the current table; the latest ``loaded_at`` wins.

    Only the order-id ranges the batch touches are read and rewritten.  The
    merge is the latest version per order id over those ranges of the table
    and the batch together, so applying a batch twice, or an older batch after
    a newer one, changes nothing.  The merged ranges are first written to
    ``staged/batch=<key>``; then they replace their ranges in ``current``
    (dynamic partition overwrite) and the batch is recorded in ``commits``.
    A run stopped after staging finished (Spark's ``_SUCCESS`` marker is
    there) takes the staged rows instead of merging again, so a range is never
    left half replaced; a stopped batch must be retried before any other batch
    is applied.  A batch already recorded in ``commits`` is not applied again.
    Rows with a NULL order id go to ``quarantine/batch=<key>``.  The batch is read
    once and kept in memory or on disk meanwhile; its staged rows go once it is recorded.
    """
    return merge_batch(spark, batch, table_root, batch_key, _latest_order, SHOP_ORDERS_SCHEMA, id_range_width)


def merge_batch(spark: SparkSession, batch: DataFrame, table_root: str, batch_key: str, merge: Callable[[DataFrame], DataFrame],
                schema: StructType, id_range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Apply one batch as :func:`upsert_orders` does, to a table of any ``schema`` that begins with the order columns.

    ``merge`` gets the stored and the new rows of the touched ranges together (columns that
    only the table has are NULL in new rows) and returns the rows to store.  It must give the
    same rows however the loaded rows were split into batches.
    """
    with cached(batch.select(*SHOP_ORDERS_SCHEMA.fieldNames()), True) as rows:
        return _merge(spark, rows, table_root, batch_key, merge, schema, id_range_width)


def _merge(spark: SparkSession, rows: DataFrame, table_root: str, batch_key: str, merge: Callable[[DataFrame], DataFrame],
           schema: StructType, id_range_width: int) -> DataFrame:
    staged_path = f"{table_root}/staged/batch={batch_key}"
    commits = _read_or_none(spark, f"{table_root}/commits")
    previous, applied = None, False
    if commits is not None:
        # One pass over the (small) commit log: the last version and whether this batch is in it.
        last, seen = commits.agg(F.max("version"),
                                 F.max(F.when(F.col("batch_key") == batch_key, F.lit(1)))).first()
        previous, applied = last, seen is not None
    if applied:
        return current_table(spark, table_root, schema)
    (null_key_rows(rows, "order_id").write.mode("overwrite")
     .parquet(f"{table_root}/quarantine/batch={batch_key}"))
    # Staged rows are taken only from a staging write that finished; a partial one is
    # merged again, which is safe because ``current`` is replaced only after staging.
    staged = spark.read.parquet(staged_path) if write_finished(spark, staged_path) else None
    staged_here = staged is None
    if staged_here:
        incoming = _ranged(rows.where(F.col("order_id").isNotNull()), id_range_width)
        touched = incoming.select("id_range").distinct()
        existing = None
        if previous is not None:
            # The semi-join on the partition column lets Spark prune the ranges not touched.
            existing = _current_ranged(spark, table_root, schema).join(touched, "id_range", "left_semi")
        both = incoming if existing is None else existing.unionByName(incoming, allowMissingColumns=True)
        # Dealt by ranges of order ids once: the merge then finds the rows of an order together,
        # and each staged file holds rows of few id ranges, so that neither needs a shuffle of its own.
        write_table(merge(both.repartitionByRange("order_id")), staged_path)
        staged = spark.read.parquet(staged_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_range").parquet(f"{table_root}/current"))
    version = 0 if previous is None else previous + 1
    (spark.createDataFrame([(version, batch_key)], "version bigint, batch_key string").coalesce(1)
     .write.mode("append").parquet(f"{table_root}/commits"))
    if staged_here:
        remove_folder(spark, staged_path)
    return current_table(spark, table_root, schema)


def load_time_cutoffs(orders: DataFrame, batches: int) -> list:
    """``batches`` increasing load-time bounds that split the rows into ranges of equal time span."""
    bounds = orders.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    return [lo + (hi - lo) * (i + 1) / batches for i in range(batches - 1)] + [hi]


def load_batches(orders: DataFrame, batches: int) -> Iterator[tuple[str, DataFrame]]:
    """The rows in ``batches`` parts of increasing load time, each with a key that names it."""
    lower = None
    for cutoff in load_time_cutoffs(orders, batches):
        in_batch = F.col("loaded_at") <= wall_clock(cutoff)
        if lower is not None:
            in_batch = in_batch & (F.col("loaded_at") > wall_clock(lower))
        yield cutoff.strftime("%Y%m%dT%H%M%S%f"), orders.where(in_batch)
        lower = cutoff


def orders_current_upsert(spark: SparkSession, source_dir: str, table_root: str | None = None,
                          batches: int = 3, id_range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Apply the loaded rows in ``batches`` runs of increasing load time; return the current table."""
    root = table_root or fresh_folder(spark, "orders_current")
    for key, rows in load_batches(shop_orders(spark, source_dir), batches):
        upsert_orders(spark, rows, root, key, id_range_width)
    return current_table(spark, root)


def quarantined_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows with a NULL order id set aside by ``upsert_orders``, over all batches."""
    found = _read_or_none(spark, f"{table_root}/quarantine")
    if found is None:
        return spark.createDataFrame([], SHOP_ORDERS_SCHEMA)
    return found.select(*SHOP_ORDERS_SCHEMA.fieldNames())


# --- incremental daily report ---------------------------------------------------------------

DAILY_SCHEMA = "date string, daily_orders bigint, daily_revenue double"


def stored_daily_report(spark: SparkSession, state_root: str) -> tuple[DataFrame, object, int | None]:
    """The committed daily report, the load time it covers up to, and its version."""
    log = _read_or_none(spark, f"{state_root}/applied")
    if log is None:
        return spark.createDataFrame([], DAILY_SCHEMA), None, None
    last = log.orderBy(F.desc("version")).first()
    report = spark.read.schema(DAILY_SCHEMA).parquet(f"{state_root}/report/v={last['version']}")
    return report, last["loaded_until"], last["version"]


def update_daily_report(spark: SparkSession, orders: DataFrame, state_root: str, loaded_until) -> DataFrame:
    """Merge the rows loaded after the last applied bound and up to ``loaded_until`` into the report.

    Only the new rows are aggregated; their per-day counts and sums are added
    to the stored report with one outer join on the (small) per-day table.
    ``applied`` records each version with the load time it covers; a version
    counts only once recorded, so a repeated or interrupted run neither loses
    nor double counts a batch.
    """
    report, applied_until, version = stored_daily_report(spark, state_root)
    if applied_until is not None and loaded_until <= applied_until:
        return report.orderBy(F.asc_nulls_first("date"))
    new_rows = orders.where(F.col("loaded_at") <= wall_clock(loaded_until))
    if applied_until is not None:
        new_rows = new_rows.where(F.col("loaded_at") > wall_clock(applied_until))
    delta = sales.daily_stats(new_rows).select(
        "date", F.col("daily_orders").alias("n"), F.col("daily_revenue").alias("r"))
    both = report.join(delta, report["date"].eqNullSafe(delta["date"]), "full_outer")

    def add(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    merged = both.select(
        F.coalesce(report["date"], delta["date"]).alias("date"),
        (F.coalesce(report["daily_orders"], F.lit(0)) + F.coalesce(delta["n"], F.lit(0))).alias("daily_orders"),
        add(report["daily_revenue"], delta["r"]).alias("daily_revenue"))
    next_version = 0 if version is None else version + 1
    write_table(merged, f"{state_root}/report/v={next_version}")
    (spark.createDataFrame([(next_version, loaded_until)], "version bigint, loaded_until timestamp_ntz")
     .coalesce(1).write.mode("append").parquet(f"{state_root}/applied"))
    return stored_daily_report(spark, state_root)[0].orderBy(F.asc_nulls_first("date"))


def daily_stats_incremental(spark: SparkSession, source_dir: str, state_root: str | None = None,
                            batches: int = 3) -> DataFrame:
    """Bring the stored daily report up to date in ``batches`` runs of increasing load time."""
    root = state_root or fresh_folder(spark, "daily_stats_incremental")
    orders = shop_orders(spark, source_dir)
    result = None
    for cutoff in load_time_cutoffs(orders, batches):
        result = update_daily_report(spark, orders, root, cutoff)
    return result if result is not None else stored_daily_report(spark, root)[0]
