"""Whole jobs: written tables read back equal the direct reports; reruns and restarts are safe."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import assert_same, duck
from orderlens.jobs import categories, exports, runs, sales
from orderlens.plans import current, readings as rd
from orderlens.plans import exports as X
from orderlens.plans import sales as sales_plans
from orderlens.sources import order_exports, read_csv, readings, shop_orders
from orderlens.sources.tables import SHOP_ORDERS_SCHEMA


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_sales_job_writes_the_three_reports_in_both_modes(spark, sf0001, scratch):
    for cache in (False, True):
        root = f"{scratch}/{cache}"
        counts = {r.report: r.row_count for r in sales.sales_reports_job(spark, sf0001, root, cache).collect()}
        orders = shop_orders(spark, sf0001)
        con = duck(sf0001)
        assert_same(spark.read.parquet(f"{root}/country_stats"), con, sales_plans.COUNTRY_STATS_SQL)
        assert_same(spark.read.parquet(f"{root}/top_products"), con, sales_plans.TOP_PRODUCTS_SQL)
        assert_same(spark.read.parquet(f"{root}/daily_stats"), con, sales_plans.DAILY_STATS_SQL)
        assert counts == {"country_stats": sales_plans.country_stats(orders).count(),
                          "top_products": 10, "daily_stats": sales_plans.daily_stats(orders).count()}


def test_category_job_routes_by_mode_and_keeps_both(spark, odd, scratch):
    both = categories.category_report_both_modes(spark, odd, scratch)
    plain = both.where(F.col("mode") == "default").drop("mode")
    cached = both.where(F.col("mode") == "optimized").drop("mode")
    _same_rows(plain, cached)
    assert_same(spark.read.parquet(f"{scratch}/default"), duck(odd), rd.CATEGORY_STATS_SQL)
    assert_same(spark.read.parquet(f"{scratch}/optimized"), duck(odd), rd.CATEGORY_STATS_SQL)


def test_category_job_from_inferred_csv(spark, odd, scratch):
    from orderlens.sinks import write_csv
    write_csv(readings(spark, odd), f"{scratch}/csv")
    got = categories.category_report_from_csv(spark, f"{scratch}/csv", f"{scratch}/out")
    assert_same(got, duck(odd), rd.CATEGORY_STATS_SQL)


def test_csv_export_reads_back_to_the_same_rows(spark, odd, scratch):
    back = exports.orders_csv_export(spark, odd, f"{scratch}/csv")
    _same_rows(back, shop_orders(spark, odd))
    again = read_csv(spark, f"{scratch}/csv", SHOP_ORDERS_SCHEMA)
    assert again.count() == shop_orders(spark, odd).count()


def test_csv_load_equals_the_parse(spark, odd, scratch):
    loaded = exports.orders_csv_load(spark, odd, scratch)
    _same_rows(loaded, X.orders_from_exports(order_exports(spark, odd)))
    rows = loaded.count()
    again = exports.orders_csv_load(spark, odd, scratch)
    assert again.count() == rows


def test_incremental_load_takes_each_file_once(spark, odd, scratch):
    exports_df = order_exports(spark, odd)
    times = sorted(r.written_at for r in exports_df.select("written_at").distinct().collect())
    middle = times[len(times) // 2]
    exports.orders_csv_incremental_load(spark, odd, scratch, arrived_by=middle)
    exports.orders_csv_incremental_load(spark, odd, scratch, arrived_by=middle)
    final = exports.orders_csv_incremental_load(spark, odd, scratch)
    exports.orders_csv_incremental_load(spark, odd, scratch)
    _same_rows(exports.loaded_orders(spark, scratch), X.orders_from_exports(exports_df))
    assert final.count() == X.orders_from_exports(exports_df).count()


def test_incremental_load_ignores_a_run_stopped_before_its_ledger(spark, odd, scratch):
    exports_df = order_exports(spark, odd)
    # A stopped run: its rows were written but its file list never was.
    (X.orders_from_exports(exports_df).withColumn("load_id", F.lit("stopped"))
     .write.mode("append").partitionBy("load_id").parquet(f"{scratch}/data"))
    assert exports.loaded_orders(spark, scratch).count() == 0
    exports.load_new_exports(spark, exports_df, scratch)
    _same_rows(exports.loaded_orders(spark, scratch), X.orders_from_exports(exports_df))


def test_incremental_load_repeats_a_run_whose_file_list_is_not_whole(spark, odd, scratch):
    import glob
    import os
    exports_df = order_exports(spark, odd).repartition(4)
    exports.load_new_exports(spark, exports_df, scratch)
    # As if the run had stopped while its list of files was being committed.
    lists = sorted(glob.glob(f"{scratch.removeprefix('file:')}/loaded/load_id=*/*.parquet"))
    assert len(lists) > 1
    os.remove(lists[0])
    exports.load_new_exports(spark, exports_df, scratch)
    _same_rows(exports.loaded_orders(spark, scratch), X.orders_from_exports(exports_df))


def test_category_job_keeps_null_and_empty_categories_apart(spark, scratch):
    from orderlens.sinks import write_csv
    table = spark.createDataFrame([(None, "60"), ("", "70"), ("a\nb", "80"), (None, "90")], "category string, value string")
    write_csv(table, f"{scratch}/csv")
    got = categories.category_report_from_csv(spark, f"{scratch}/csv", f"{scratch}/out", multiline=True)
    assert sorted(map(tuple, got.collect()), key=str) == [("", 70.0, 1), ("a\nb", 80.0, 1), (None, 75.0, 2)]


def test_upsert_in_batches_equals_current_orders(spark, odd, scratch):
    got = sales.orders_current_upsert(spark, odd, scratch, batches=3)
    assert_same(got, duck(odd), current.CURRENT_ORDERS_SQL)
    # Applying the whole table again as one more batch changes nothing.
    sales.upsert_orders(spark, shop_orders(spark, odd), scratch, "again")
    assert_same(sales.current_table(spark, scratch), duck(odd), current.CURRENT_ORDERS_SQL)
    quarantined = sales.quarantined_orders(spark, scratch)
    assert quarantined.where(F.col("order_id").isNotNull()).count() == 0


def test_incremental_daily_report_equals_full_report(spark, odd, scratch):
    got = sales.daily_stats_incremental(spark, odd, scratch, batches=4)
    assert_same(got, duck(odd), sales_plans.DAILY_STATS_SQL, ordered=True)
    # A rerun with nothing new changes nothing.
    again = sales.daily_stats_incremental(spark, odd, scratch, batches=4)
    assert_same(again, duck(odd), sales_plans.DAILY_STATS_SQL, ordered=True)


def test_orders_by_day_split_reads_back_whole(spark, odd, scratch):
    sales.write_orders_by_day(shop_orders(spark, odd), scratch)
    back = sales.read_orders_by_day(spark, scratch)
    assert back.count() == shop_orders(spark, odd).count()


def test_run_comparison_job_and_tail_append(spark, odd, scratch):
    got = runs.run_comparison_job(spark, odd, f"{scratch}/cmp")
    assert got.count() == spark.read.parquet(f"{scratch}/cmp/comparison").count()
    first = runs.log_tail(spark, odd, f"{scratch}/tail")
    second = runs.log_tail(spark, odd, f"{scratch}/tail")
    _same_rows(first.drop("batch_id"), second.drop("batch_id"))
    assert spark.read.parquet(f"{scratch}/tail").count() == 2 * first.count()


def test_upsert_over_many_id_ranges(spark, odd, scratch):
    got = sales.orders_current_upsert(spark, odd, scratch, batches=4, id_range_width=500)
    assert_same(got, duck(odd), current.CURRENT_ORDERS_SQL)
    ranges = spark.read.parquet(f"{scratch}/current").select("id_range").distinct().count()
    assert ranges > 4


def test_upsert_retry_publishes_rows_staged_before_a_stop(spark, odd, scratch):
    from orderlens.operators import latest_per_key
    orders = shop_orders(spark, odd)
    sales.upsert_orders(spark, orders, scratch, "first")
    # A run of batch "second" that stopped after staging: its merged rows are on
    # disk (marked here so the test can tell them apart), its commit is not.
    staged = (latest_per_key(orders, "order_id", "loaded_at")
              .withColumn("country", F.lit("from-staged"))
              .withColumn("id_range", F.floor(F.col("order_id") / F.lit(sales.ID_RANGE_WIDTH)).cast("bigint")))
    staged.write.parquet(f"{scratch}/staged/batch=second")
    sales.upsert_orders(spark, orders, scratch, "second")
    now = sales.current_table(spark, scratch)
    assert now.count() == staged.count()
    assert now.where(F.col("country") != "from-staged").count() == 0
    commits = spark.read.parquet(f"{scratch}/commits")
    assert sorted(r["batch_key"] for r in commits.collect()) == ["first", "second"]
    assert commits.agg(F.max("version")).first()[0] == 1
    # A batch already in the commit log changes nothing when it is replayed.
    sales.upsert_orders(spark, orders, scratch, "first")
    assert spark.read.parquet(f"{scratch}/commits").agg(F.max("version")).first()[0] == 1
    assert sales.current_table(spark, scratch).where(F.col("country") != "from-staged").count() == 0


def test_upsert_retry_merges_again_when_staging_did_not_finish(spark, odd, scratch):
    import os
    import shutil
    from orderlens.operators import latest_per_key
    orders = shop_orders(spark, odd)
    sales.upsert_orders(spark, orders, scratch, "first")
    # Made up for the test: the data files of a staging write that stopped before
    # its job commit (marked rows, no _SUCCESS marker).
    partial = f"{scratch}/partial"
    (latest_per_key(orders, "order_id", "loaded_at")
     .withColumn("country", F.lit("partial"))
     .withColumn("id_range", F.floor(F.col("order_id") / F.lit(sales.ID_RANGE_WIDTH)).cast("bigint"))
     .write.parquet(partial))
    staged = f"{scratch}/staged/batch=second"
    os.makedirs(staged)
    for name in os.listdir(partial):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(partial, name), staged)
    sales.upsert_orders(spark, orders, scratch, "second")
    assert_same(sales.current_table(spark, scratch), duck(odd), current.CURRENT_ORDERS_SQL)


def test_upsert_leaves_no_staged_rows(spark, odd, scratch):
    import os
    sales.orders_current_upsert(spark, odd, scratch, batches=2)
    assert os.listdir(f"{scratch.removeprefix('file:')}/staged") == []
