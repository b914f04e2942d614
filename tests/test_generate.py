"""Generated orders: value ranges, weights, repeatability across partitionings, DuckDB parity of draws."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from orderlens.sources.generate import COUNTRIES, COUNTRY_WEIGHTS, ensure_orders, generate_orders


def test_ranges_and_amounts(spark):
    df = generate_orders(spark, seed=7, rows=20_000)
    r = df.agg(F.min("customer_id"), F.max("customer_id"), F.min("quantity"), F.max("quantity"),
               F.min("price"), F.max("price"), F.min("discount"), F.max("discount"),
               F.countDistinct("product_id"), F.count(F.lit(1)), F.countDistinct("order_id"),
               F.max(F.abs(F.col("total_amount") - F.col("price") * F.col("quantity") * (1 - F.col("discount"))))
               ).first()
    assert 100 <= r[0] and r[1] <= 499
    assert 1 <= r[2] and r[3] <= 9
    assert 10 <= r[4] and r[5] <= 200
    assert 0 <= r[6] and r[7] <= 0.3
    assert r[8] == 100 and r[9] == 20_000 and r[10] == 20_000 and r[11] == 0
    assert df.where(~F.col("product_id").rlike("^P[0-9]{3}$")).count() == 0


def test_country_weights(spark):
    counts = {r.country: r["count"] for r in generate_orders(spark, 1, 50_000).groupBy("country").count().collect()}
    assert set(counts) == set(COUNTRIES)
    for name, weight in zip(COUNTRIES, COUNTRY_WEIGHTS):
        assert abs(counts[name] / 50_000 - weight) < 0.01


def test_hourly_times_and_repeatability(spark):
    a = generate_orders(spark, 3, 1000)
    b = generate_orders(spark, 3, 1000).repartition(7)
    assert a.exceptAll(b).count() == 0
    first, last = a.agg(F.min("order_date"), F.max("order_date")).first()
    assert str(first) == "2023-01-01 00:00:00" and (last - first).total_seconds() == 999 * 3600
    assert generate_orders(spark, 4, 1000).exceptAll(a).count() > 0


def test_draws_match_the_same_hash_in_duckdb(spark):
    got = [r.quantity for r in generate_orders(spark, 5, 50).orderBy("order_id").collect()]
    con = duckdb.connect()
    want = [row[0] for row in con.execute(
        "SELECT CAST(1 + floor(CAST(('0x' || substr(md5('5:quantity:' || i), 1, 8)) AS UBIGINT) / 4294967296.0 * 9)"
        " AS INT) FROM range(50) t(i) ORDER BY i").fetchall()]
    assert got == want


def test_ensure_writes_only_once(spark, scratch):
    first = ensure_orders(spark, f"{scratch}/orders", seed=1, rows=100)
    again = ensure_orders(spark, f"{scratch}/orders", seed=2, rows=50)
    assert again.count() == 100
    assert first.exceptAll(again).count() == 0


def test_a_complete_table_is_kept_and_a_partial_one_replaced(spark, scratch, sf0001):
    import os
    from orderlens.jobs import exports
    first = sorted(map(str, exports.generated_orders_csv(spark, scratch, seed=1, rows=500).collect()))
    assert len(first) == 500 and sorted(map(str, exports.generated_orders_csv(spark, scratch, seed=2, rows=9).collect())) == first
    os.remove(f"{scratch.removeprefix('file:')}/_SUCCESS")
    assert exports.generated_orders_csv(spark, scratch, seed=2, rows=9).count() == 9
    assert exports.orders_generate(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
