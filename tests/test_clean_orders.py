"""Clean orders, their joint release, exact sums and the monthly closing."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from orderlens.jobs import clean as jobs, reports
from orderlens.plans import clean, closing, quality, sales, scores
from orderlens.sinks import Release, read_released
from orderlens.sources import shop_orders


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001, odd):
    return odd if request.param == "odd" else sf0001


def test_clean_orders_and_rejected_rows(spark, folder, scratch):
    assert_same(jobs.orders_clean_job(spark, folder, scratch), duck(folder), clean.CLEAN_ORDERS_SQL)
    rejected = read_released(spark, scratch, "rejected_rows").select("order_id", "loaded_at", "reason")
    assert_same(rejected, duck(folder), quality.ORDERS_INVALID_ROWS_SQL)
    con = duck(folder)
    con.execute(f"CREATE TABLE clean AS {clean.CLEAN_ORDERS_SQL}")
    for name, sql in (("country_stats", sales.COUNTRY_STATS_SQL), ("top_products", sales.TOP_PRODUCTS_SQL), ("daily_stats", sales.DAILY_STATS_SQL)):
        assert_same(read_released(spark, scratch, name), con, sql.replace("FROM shop_orders", "FROM clean"))


def test_repeats_case_and_padding_change_nothing(spark, odd):
    orders = shop_orders(spark, odd)
    other = orders.union(orders).withColumns({"country": F.concat(F.lit("  "), F.upper("country")), "product_id": F.concat(F.lower("product_id"), F.lit(" "))})
    a, b = clean.clean_orders(orders), clean.clean_orders(other)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_stop_between_two_tables_leaves_the_last_release(spark, odd, scratch):
    jobs.orders_clean_job(spark, odd, scratch)
    names = ("clean_orders", "rejected_rows", "country_stats", "top_products", "daily_stats")
    before = {name: read_released(spark, scratch, name).count() for name in names}
    stopped = Release(spark, scratch)
    for name in names[:2]:
        stopped.write(name, spark.range(3))
    assert {name: read_released(spark, scratch, name).count() for name in names} == before
    for name in names[2:]:
        stopped.write(name, spark.range(3))
    stopped.publish()
    assert {read_released(spark, scratch, name).count() for name in names} == {3}
    assert read_released(spark, f"{scratch}/none", "clean_orders") is None


def test_sums_do_not_depend_on_the_split(spark, sf001, scratch):
    orders = shop_orders(spark, sf001)
    for number, split in enumerate((orders.repartition(7), orders.repartition(40, "quantity"), orders.orderBy("total_amount"))):
        split.write.parquet(f"{scratch}/{number}/shop_orders.parquet")
    for report in (reports.country_stats, reports.top_products, reports.daily_stats, jobs.monthly_close):
        assert len({str(report(spark, path).collect()) for path in (sf001, f"{scratch}/0", f"{scratch}/1", f"{scratch}/2")}) == 1


def test_monthly_close(spark, folder):
    assert_same(jobs.monthly_close(spark, folder), duck(folder), closing.MONTHLY_CLOSE_SQL, ordered=True)


def test_halves_are_rounded_away_from_zero(spark):
    row = spark.createDataFrame([(1.005, 2.675)], "price double, discount double").select(closing.two_places("price", 18), closing.two_places("discount", 5)).first()
    assert [str(x) for x in row] == ["1.01", "2.68"]


def test_customer_scores(spark, folder):
    assert_same(jobs.customer_scores(spark, folder), duck(folder), scores.CUSTOMER_SCORES_SQL)


@pytest.mark.parametrize("values", [[], [3], [1, 1, 1], list(range(5)), [7] * 9 + [1, 8], [x * x % 97 for x in range(30_000)]])
def test_scores_follow_the_rank(spark, values):
    totals = spark.createDataFrame([(i, None, v, None) for i, v in enumerate(values)], "customer_id long, last_order_at timestamp_ntz, orders long, revenue decimal(38,4)")
    ordered, n = sorted(values), len(values)
    cuts = scores.fifths(totals, "orders", n) if n else []
    found = totals.select("orders", scores.score("orders", cuts, "bigint")).distinct().collect()
    assert {tuple(r) for r in found} == {(v, 1 + 5 * bisect_left(ordered, v) // n) for v in values}
