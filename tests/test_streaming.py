"""Stream jobs: after all rows have landed, in slices with restarts between, they equal the batch reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_same, duck
from orderlens import streaming
from orderlens.jobs.sales import load_time_cutoffs
from orderlens.plans import current, readings as rd, runs, sales
from orderlens.plans import exports as X
from orderlens.sources import order_exports, readings, run_logs, shop_orders


def land_and_run(rows, time_col, folder, job, slices=3, **kw):
    """Land ``rows`` in slices of increasing ``time_col``, running (restarting) ``job`` after each."""
    landing, job_root = f"{folder}/landing", f"{folder}/job"
    lower, result = None, None
    for cutoff in load_time_cutoffs(rows.select(F.col(time_col).alias("loaded_at")), slices):
        cond = F.col(time_col) <= F.lit(cutoff)
        if lower is not None:
            cond = cond & (F.col(time_col) > F.lit(lower))
        rows.where(cond).write.mode("append").parquet(landing)
        result = job(rows.sparkSession, landing, job_root, **kw)
        lower = cutoff
    return result


def test_daily_and_country_streams_equal_batch_reports(spark, odd, scratch):
    orders = shop_orders(spark, odd)
    daily = land_and_run(orders, "loaded_at", f"{scratch}/daily", streaming.daily_stats_stream)
    assert_same(daily, duck(odd), sales.DAILY_STATS_SQL)
    country = land_and_run(orders, "loaded_at", f"{scratch}/country", streaming.country_stats_stream,
                           max_files_per_trigger=2)
    assert_same(country, duck(odd), sales.COUNTRY_STATS_SQL)


def test_rerun_without_new_files_changes_nothing(spark, sf0001, scratch):
    orders = shop_orders(spark, sf0001)
    land_and_run(orders, "loaded_at", scratch, streaming.daily_stats_stream, slices=2)
    again = streaming.daily_stats_stream(spark, f"{scratch}/landing", f"{scratch}/job")
    assert_same(again, duck(sf0001), sales.DAILY_STATS_SQL)


def test_current_orders_stream_equals_latest_versions(spark, odd, scratch):
    got = land_and_run(shop_orders(spark, odd), "loaded_at", scratch, streaming.orders_current_stream)
    assert_same(got, duck(odd), current.CURRENT_ORDERS_SQL)


def test_category_stream_equals_batch_report(spark, odd, scratch):
    got = land_and_run(readings(spark, odd), "taken_at", scratch, streaming.category_stats_stream)
    assert_same(got, duck(odd), rd.CATEGORY_STATS_SQL)


def test_export_and_log_streams_take_each_file_once(spark, odd, scratch):
    exports = order_exports(spark, odd)
    loaded = land_and_run(exports, "written_at", f"{scratch}/exports", streaming.orders_csv_stream_load)
    want = X.orders_from_exports(exports)
    assert loaded.exceptAll(want).count() == 0 and want.exceptAll(loaded).count() == 0
    metrics = land_and_run(run_logs(spark, odd), "written_at", f"{scratch}/logs", streaming.run_metrics_stream)
    assert_same(metrics, duck(odd), runs.LOG_LATEST_METRICS_SQL)


def test_hourly_windows_are_emitted_once_and_never_overcount(spark, sf0001, scratch):
    orders = shop_orders(spark, sf0001)
    got = land_and_run(orders, "loaded_at", scratch, streaming.hourly_orders_watermarked,
                       max_files_per_trigger=1)
    rows = got.collect()
    starts = [r.hour_start for r in rows]
    assert len(starts) == len(set(starts))
    full = {r.h: r.n for r in orders.where(F.col("order_date").isNotNull())
            .groupBy(F.date_trunc("hour", "order_date").alias("h")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in rows:
        assert 0 < r.order_rows <= full[r.hour_start]


def test_raw_text_file_stream_reads_whole_files(spark, scratch):
    landing = os.path.join(scratch.removeprefix("file:"), "raw")
    os.makedirs(landing, exist_ok=True)
    # Made-up export files for the test.
    texts = {"one.csv": "h\n1,2,P1,1,2.5,0,USA,2023-01-01 00:00:00,2.5\n",
             "two.csv": "h\r\n3,4,P2,2,1,0.5,China,2023-01-02 00:00:00,1\r\n5,,,,,,,,"}
    for name, text in texts.items():
        with open(os.path.join(landing, name), "w", newline="") as fh:
            fh.write(text)
    seen = []
    query = (streaming.raw_text_files_stream(spark, landing).writeStream
             .foreachBatch(lambda df, _: seen.extend(X.orders_from_exports(df).collect()))
             .option("checkpointLocation", f"{scratch}/raw-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 3
    assert sorted(r.order_id for r in seen) == [1, 3, 5]


def test_latest_batch_passes_over_a_part_whose_write_did_not_finish(spark, scratch):
    import shutil
    from orderlens.streaming.runner import latest_batch, write_batch_part
    schema = "day string, n bigint"
    write_batch_part(spark.createDataFrame([("2024-01-01", 1)], schema), f"{scratch}/report", 0)
    # Made up for the test: data files of batch 1 without the _SUCCESS marker,
    # as left by a write that stopped during its job commit.
    spark.createDataFrame([("2024-01-01", 99)], schema).write.parquet(f"{scratch}/partial")
    os.makedirs(f"{scratch}/report/batch_id=1")
    for name in os.listdir(f"{scratch}/partial"):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(f"{scratch}/partial", name), f"{scratch}/report/batch_id=1")
    got = [tuple(r) for r in latest_batch(spark, f"{scratch}/report", schema).collect()]
    assert got == [("2024-01-01", 1)]
    write_batch_part(spark.createDataFrame([("2024-01-01", 2)], schema), f"{scratch}/report", 1)
    got = [tuple(r) for r in latest_batch(spark, f"{scratch}/report", schema).collect()]
    assert got == [("2024-01-01", 2)]


def test_reports_do_not_need_the_cluster_s_success_marker(spark, scratch):
    from orderlens.streaming.runner import latest_batch, report_writer
    schema, write = "day string, n bigint", report_writer(f"{scratch}/report")
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marker, "false")
    try:
        for batch in range(4):
            write(spark.createDataFrame([("2024-01-01", batch)], schema), batch)
    finally:
        spark.conf.unset(marker)
    assert [r.n for r in latest_batch(spark, f"{scratch}/report", schema).collect()] == [3]
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/report").collect()) == [2, 3]
