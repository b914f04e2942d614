"""Order history, products bought together and the demand forecast."""

import datetime as dt
import itertools
import pathlib
import random
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from orderlens.jobs import products as jobs, sales
from orderlens.plans import baskets, demand, history
from orderlens.sources import shop_orders


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001, odd):
    return odd if request.param == "odd" else sf0001


def test_history(spark, folder, scratch):
    assert_same(jobs.orders_history(spark, folder, scratch), duck(folder), history.ORDER_VERSIONS_SQL)


def test_history_does_not_depend_on_batches(spark, scratch):
    # Made up for the test: one order that returns to earlier values, rows of one load time, repeats and NULLs.
    day = dt.datetime(2023, 1, 1)
    values = [(1, 1, "A"), (1, 2, "B"), (1, 3, "A"), (1, 3, None), (1, 4, "A"), (1, 5, "A"), (2, 1, None), (2, 2, None), (25, 3, "C"), (None, 1, "A")]
    rows = [(o, 7, p, None, 1.0, None, "x", None, 2.0, day + dt.timedelta(n)) for o, n, p in values]
    batches = [rows[4:], rows[:1] + rows[2:4], rows[1:2] + rows[4:6]]
    expected = {(1, "A", 1, 1, 2), (1, "B", 2, 2, 3), (1, "A", 3, 3, None), (2, None, 1, 1, None), (25, "C", 1, 3, None)}
    for number, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        for step, i in enumerate((*order, order[0])):
            batch = spark.createDataFrame(batches[i], history.SHOP_ORDERS_SCHEMA)
            found = jobs.add_to_history(spark, batch, f"{scratch}/{number}", str(step), id_range_width=10)
        got = [(r.order_id, r.product_id, r.version, (r.valid_from - day).days, r.valid_to and (r.valid_to - day).days) for r in found.collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_a_batch_is_shuffled_once(spark, sf0001, scratch, monkeypatch):
    """Rows are dealt out by order once for a batch: neither the merge nor the table written from it needs another shuffle of whole rows."""
    plans = []
    write = sales.write_table
    monkeypatch.setattr(sales, "write_table", lambda df, path: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, path))[1])
    jobs.add_to_history(spark, shop_orders(spark, sf0001), scratch, "1", id_range_width=100)
    merged = plans[0].split("InMemoryTableScan")[0]
    assert merged.count("Exchange") == 1 and "rangepartitioning(order_id" in merged
    assert len(list(pathlib.Path(scratch.removeprefix("file:")).glob("current/*/*.parquet"))) < 60


def test_bought_together(spark, folder, scratch):
    assert_same(jobs.products_bought_together(spark, folder, scratch), duck(folder), baskets.BOUGHT_TOGETHER_SQL)


def test_customers_with_many_products_are_split_without_loss(spark):
    rng = random.Random(1)
    rows = {(customer, f"P{rng.randrange(60)}") for customer in range(9) for _ in range(customer * 12)}
    bought = spark.createDataFrame(sorted(rows), "customer_id long, product_id string")
    results = [sorted(map(tuple, baskets.bought_together(bought, 5, size).collect())) for size in (1000, 7)]
    assert results[0] == results[1]
    lift = {(a, b): x for a, _, b, _, _, x in results[0]}
    assert all(lift.get((b, a), x) == x for (a, b), x in lift.items())


def test_pairs_of_products_are_counted_where_they_arise(spark):
    """Baskets are shuffled, pairs are not: there are far more of them."""
    bought = spark.createDataFrame([(c, f"P{p}") for c in range(5) for p in range(c + 1)], "customer_id long, product_id string")
    plan = baskets.bought_together(bought)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*other_product_id#\d+, \d+\), ENSURE_REQUIREMENTS.*\n.*HashAggregate\(keys=\[[^]]*product_id#\d+, other_product_id", plan)


def test_forecast_beats_the_last_period(spark, sf0001, scratch):
    """Over 200,000 orders with steady demand for each product: the error falls well below that of the last period's sales."""
    large = sf0001.replace("sf0.001", "sf0.1")
    found = jobs.product_demand_forecast(spark, large, scratch).cache()
    assert_same(found.select("product_id", "recent_items"), duck(large), demand.RECENT_ITEMS_SQL)
    cutoff = dt.datetime(2024, 12, 4)
    later = shop_orders(spark, large).withColumn("order_date", F.col("order_date") - F.lit(dt.timedelta(28)))
    sold = demand.items_by_period(later, cutoff).where("period = 0").select("product_id", "items")
    error = found.join(sold, "product_id", "left").fillna(0, ["items"]).agg(
        F.sum(F.abs(F.col("forecast_items") - F.col("items"))), F.sum(F.abs(F.col("recent_items") - F.col("items")))).first()
    assert error[0] < 0.8 * error[1]
    assert found.where("forecast_items is null or forecast_items < 0").isEmpty()


def test_forecast_ignores_rows_from_the_cutoff_on(spark, odd, scratch):
    orders, cutoff = shop_orders(spark, odd), dt.datetime(2024, 6, 3, 12, 30)
    before = orders.where(F.col("order_date") < F.lit(str(cutoff)).cast("timestamp_ntz"))
    results = []
    for name, rows in (("all", orders.repartition(5)), ("before", before)):
        rows.write.parquet(f"{scratch}/{name}/shop_orders.parquet")
        results.append(sorted(map(tuple, jobs.product_demand_forecast(spark, f"{scratch}/{name}", f"{scratch}/{name}-out", cutoff).collect())))
    assert results[0] == results[1] != []


def test_periods_end_at_the_cutoff(spark):
    cutoff = dt.datetime(2024, 3, 10, 6)
    times = [cutoff, cutoff - dt.timedelta(microseconds=1), cutoff - dt.timedelta(7), cutoff - dt.timedelta(7, 0, 1), None]
    orders = spark.createDataFrame([(" a", 1, t) for t in times] + [(None, 1, times[1]), ("b", None, times[1])],
                                   "product_id string, quantity int, order_date timestamp_ntz")
    assert sorted(map(tuple, demand.items_by_period(orders, cutoff, 7).collect())) == [("A", 0, 2, 7), ("A", 1, 1, 8), ("B", 0, 0, 1)]
    assert demand.items_by_period(orders.limit(0), cutoff).isEmpty()
    assert demand.best_factor(demand.items_by_period(orders.limit(0), cutoff)) in demand.FACTORS
