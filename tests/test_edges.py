"""Inputs that once lost rows: other time zones, very long fields, empty tables, replays and file splits."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import exports, reports, runs, sales
from orderlens.plans import approx, current
from orderlens.plans import exports as export_plans
from orderlens.plans import sales as sales_plans
from orderlens.sinks import write_csv
from orderlens.sources import read_csv, shop_orders
from oracle import assert_same, duck


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_load_time_bounds_do_not_depend_on_the_time_zone(spark, odd, scratch, zone):
    assert_same(sales.orders_current_upsert(spark, odd, f"{scratch}/a"), duck(odd), current.CURRENT_ORDERS_SQL)
    assert_same(sales.daily_stats_incremental(spark, odd, f"{scratch}/b"), duck(odd), sales_plans.DAILY_STATS_SQL, ordered=True)
    assert_same(reports.daily_stats_as_of_many(spark, odd), duck(odd), sales_plans.DAILY_STATS_AS_OF_MANY_SQL, ordered=True)
    at = reports.daily_stats_as_of(spark, odd, datetime(2023, 10, 1))
    many = reports.daily_stats_as_of_many(spark, odd).where("cutoff = timestamp_ntz '2023-10-01'").drop("cutoff")
    assert at.count() > 0 and at.select("date", "daily_orders").exceptAll(many.select("date", "daily_orders")).isEmpty()


def test_customer_retention(spark, odd):
    assert_same(reports.customer_retention(spark, odd), duck(odd), sales_plans.CUSTOMER_RETENTION_SQL, ordered=True)


def test_very_long_quoted_field(spark):
    long = "x,\"\"" * 30_000
    text = f'h\n1,2,P1,3,10.0,0.1,"{long}",2023-01-02 03:04:05,27.0\n4,5,P2,1,1.0,0.0,USA,2023-01-02 03:04:05,1.0\n'
    got = export_plans.orders_from_exports(spark.createDataFrame([("f", text)], "file string, text string")).orderBy("order_id").collect()
    assert [r.country for r in got] == [long.replace('""', '"'), "USA"]


def test_export_summary_counts_and_reads_once(spark):
    files = [("a", f"{export_plans.STANDARD_HEADER}\n1,2\n\nx\n"), ("b", ""), ("c", None)]
    summary = export_plans.export_file_summary(spark.createDataFrame(files, "file string, text string"))
    assert sorted(map(tuple, summary.collect())) == [("a", True, 2, 1, 2), ("b", False, 0, 0, 0), ("c", False, 0, 0, 0)]


def test_sales_reports_from_csv_files(spark, odd, scratch):
    write_csv(shop_orders(spark, odd).drop("loaded_at"), f"{scratch}/csv")
    got = exports.sales_reports_from_csv_path(spark, f"{scratch}/csv", f"{scratch}/out")
    countries = got.where("report = 'country_stats'").select("group_key", "orders", "revenue", "avg_order_value", "items")
    assert_same(countries.toDF("country", "total_orders", "total_revenue", "avg_order_value", "total_items_sold"), duck(odd), sales_plans.COUNTRY_STATS_SQL)


def test_csv_with_whole_seconds(spark, scratch):
    spark.createDataFrame([("order_id,a,b,c,d,e,f,g,h",), ("1,2,P1,3,10.0,0.1,USA,2023-01-02 03:04:05,27.0",)], "value string").coalesce(1).write.text(scratch)
    assert read_csv(spark, scratch).first()["order_date"] == datetime(2023, 1, 2, 3, 4, 5)


def test_empty_tables(spark, odd, scratch):
    for name in ("shop_orders", "run_logs"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{scratch}/in/{name}.parquet")
    counts = {r.report: r.row_count for r in sales.sales_reports_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts == {"country_stats": 0, "top_products": 0, "daily_stats": 0}
    assert runs.log_tail(spark, f"{scratch}/in", f"{scratch}/tail").count() == 0


def test_empty_text_is_a_distinct_product(spark):
    orders = spark.createDataFrame([("", datetime(2023, 1, 1)), ("a", datetime(2023, 1, 1)), (None, datetime(2023, 1, 1))], "product_id string, order_date timestamp_ntz")
    assert approx.approx_distinct_products_by_day(orders).first()["distinct_products"] == 2


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    def sample(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(str, approx.sampled_country_revenue(shop_orders(spark, sf001), 0.1).select("country", "sampled_rows").collect()))
    try:
        assert sample("20k") == sample("128m")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total = shop_orders(spark, sf001).count()
    drawn = approx.sampled_country_revenue(shop_orders(spark, sf001), 0.1).agg(F.sum("sampled_rows")).first()[0]
    assert 0.08 * total < drawn < 0.12 * total


def test_normalized_reports_join_spellings(spark):
    # Made-up orders for the test.
    rows = [(1, "p1", 1, "usa", 2.0), (2, " P1", 2, " USA", 3.0), (3, "P2", 1, "China  ", 4.0)]
    orders = spark.createDataFrame(rows, "order_id long, product_id string, quantity int, country string, total_amount double")
    countries = sales_plans.country_stats_normalized(orders).collect()
    assert [(r.country, r.total_orders, r.total_revenue, r.total_items_sold) for r in countries] == [("usa", 2, 5.0, 3), ("china", 1, 4.0, 1)]
    assert {r.product_id for r in sales_plans.product_stats_normalized(orders).collect()} == {"P1", "P2"}


def test_order_value_quantiles_are_close_in_rank(spark):
    orders = spark.range(1, 2002).selectExpr("'USA' country", "cast(id as double) total_amount")
    found = approx.approx_order_value_quantiles(orders).first()
    assert abs(found.median_amount - 1001) <= 2 and abs(found.p90_amount - 1801) <= 2
